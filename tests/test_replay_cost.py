"""Tests that replaying a table splits its rows into delivery batches without sorting."""

from pyspark.sql import DataFrameWriter

from tests.builders import raw_lines
from tillroll.sources.scratch import generate_scratch_database_name
from tillroll.streaming.job import replay
from tillroll.streaming.landing import TypedIngest


def test_replay_stages_batches_without_sorting(spark, monkeypatch, tmp_path):
    table_name = generate_scratch_database_name()
    original_write = DataFrameWriter.parquet
    plans = []
    spark.sql(
        f"CREATE TABLE {table_name} (id string, part bigint) USING parquet PARTITIONED BY (part)"
    )
    explain_sql = (
        f"EXPLAIN INSERT INTO {table_name} SELECT invoice_no, delivery FROM {{rows}}"
    )

    def explain_and_write(writer, *args, **kwargs):
        if "delivery" in writer._df.columns:
            plans.extend(spark.sql(explain_sql, rows=writer._df).first())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job = TypedIngest(spark, str(tmp_path))
    replay(job, raw_lines(spark, *[{}] * 30))
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert job.result().count() == 30
