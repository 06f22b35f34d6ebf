from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import fail_once, raw_lines, typed_lines
from tests.comparison import assert_same_rows, rows_of
from tillroll.operators.features import coerce_types
from tillroll.schemas import RAW_LINES_SCHEMA
from tillroll.sources import growing
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.growing import BatchTable, MessageJournal, KeyedTable
from tillroll.sources.scratch import (
    discarding_steps,
    materialize,
    generate_scratch_database_name,
)
from tillroll.sources.tables import (
    MissingColumnsError,
    Source,
    create_small_dataframe,
    store,
)
from tillroll.sources.versioned import CommitLog, VersionedTable
from tillroll.sources.warehouse import Warehouse


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


@pytest.mark.parametrize("source_format", ["parquet", "orc", "json", "csv"])
def test_source_normalizes_column_names_and_order(spark, tmp_path, source_format):
    raw_df = raw_lines(
        spark, {"description": 'A "B", C', "quantity": "n/a"}, {"country": None}
    )
    camel_case_cols = [
        col(name).alias(name.title().replace("_", "")) for name in raw_df.columns
    ]
    path = str(tmp_path / "raw")
    export_df = raw_df.select(lit(1).alias("Extra"), *reversed(camel_case_cols))
    export_df.write.save(path, source_format, header=True, escape='"')
    assert_same_rows(Source(path, source_format).read(spark, RAW_LINES_SCHEMA), raw_df)


def test_source_reads_typed_view_with_raw_schema(spark):
    typed_lines(spark, {}).createOrReplaceTempView("typed_source")
    assert_same_rows(
        Source("typed_source", "table").read(spark, RAW_LINES_SCHEMA),
        raw_lines(spark, {}),
    )


def test_source_reads_typed_files_with_raw_schema(spark, tmp_path):
    typed_lines(spark, {}).write.parquet(str(tmp_path / "typed"))
    assert_same_rows(
        Source(str(tmp_path / "typed")).read(spark, RAW_LINES_SCHEMA),
        raw_lines(spark, {}),
    )


def test_large_doubles_and_dates_round_trip_through_strings(spark):
    edge_case = {
        "customer_id": 123456789,
        "unit_price": 12345678.91,
        "invoice_date": "2024-03-01",
    }
    lines_df = typed_lines(
        spark,
        edge_case,
        edge_case | {"unit_price": 1e-7},
        edge_case | {"unit_price": 1e300},
    )
    source_types = {"customer_id": "double", "invoice_date": "date"}
    source_df = lines_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in source_types.items()}
    )
    source_df.createOrReplaceTempView("loose_source")
    assert_same_rows(
        coerce_types(Source("loose_source", "table").read(spark, RAW_LINES_SCHEMA)),
        lines_df,
    )


def test_source_passes_options_to_reader(spark, tmp_path):
    raw_df = raw_lines(spark, {"description": "A, B"})
    path = str(tmp_path / "raw")
    raw_df.write.csv(path, sep=";", header=True)
    assert_same_rows(
        Source(path, "csv", {"sep": ";"}).read(spark, RAW_LINES_SCHEMA), raw_df
    )


def test_source_raises_on_missing_column(spark, tmp_path):
    raw_lines(spark, {}).drop("country").write.parquet(str(tmp_path / "raw"))
    with pytest.raises(MissingColumnsError, match="country"):
        Source(str(tmp_path / "raw")).read(spark, RAW_LINES_SCHEMA)


def test_store_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    store(pairs(spark, ("a", 1)), str(tmp_path / "out"))
    assert rows_of(store(pairs(spark, ("b", 2)), str(tmp_path / "out"))) == [("b", 2)]
    with pytest.raises(FileExistsError):
        store(pairs(spark, ("c", 3)), str(tmp_path))
    assert (tmp_path / "out").exists()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(pairs(spark, ("a", 1))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_failed_job_cleans_up_only_its_own_intermediate_results(spark):
    existing_df = materialize(pairs(spark, ("a", 1)))
    with pytest.raises(InterruptedError), discarding_steps(spark):
        scratch_file, *_ = materialize(existing_df).inputFiles()
        raise InterruptedError("stopped for the test")
    assert not HadoopFileSystem(spark, scratch_file).exists(scratch_file)
    assert rows_of(existing_df) == [("a", 1)]


def test_put_overwrites_part_with_same_label(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.put("one", pairs(spark, ("a", 1)), mark=1)
    table.put("two", pairs(spark, ("b", 2)))
    table.put("two", pairs(spark, ("b", 3)))
    reopened = VersionedTable(spark, str(tmp_path))
    assert sorted(rows_of(reopened.read())) == [("a", 1), ("b", 3)]
    assert (reopened.notes, reopened.changed_since(1)) == ({"mark": 1}, ["two"])


def test_uncommitted_write_is_not_visible(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path))
    table.put_partitions(col("key"), pairs(spark, ("a", 1), ("b/c", 2)), replacing=[])
    fail_once(monkeypatch, HadoopFileSystem, "rename")
    write_args = col("key"), pairs(spark, ("a", 9)), ["a", "b/c"]
    with pytest.raises(InterruptedError):
        table.put_partitions(*write_args)
    assert sorted(rows_of(table.read())) == [("a", 1), ("b/c", 2)]
    table.put_partitions(*write_args)
    assert rows_of(table.read()) == [("a", 9)]


def test_only_replaced_folders_are_reported_as_unused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.put_partitions(col("key"), pairs(spark, ("a", 1), ("b", 2)), replacing=[])
    table.put("c", pairs(spark, ("c", 3)))
    previous_parts = table.parts()
    assert table.unused_folders() == []
    table.replace(["c"], {"a": pairs(spark, ("a", 4))})
    assert table.unused_folders() == sorted(
        f"{tmp_path}/{previous_parts[label]}" for label in "ac"
    )


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.add({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        log.add({"by": "second"}, after=0)
    assert log.read() == {"by": "first"}


def test_compaction_skips_latest_batch_and_initial_load(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "PARTS_PER_MERGE", 2)
    table = BatchTable(spark, str(tmp_path))
    initial_files = table.put("booked", pairs(spark, ("booked", -1))).inputFiles()
    for batch_id in range(12):
        table.append(f"batch-{batch_id}", pairs(spark, ("first try", batch_id)))
        table.append(f"batch-{batch_id}", pairs(spark, ("retry", batch_id)))
    assert sorted(rows_of(table.read(without="booked"))) == [
        ("retry", n) for n in range(12)
    ]
    assert len(table.parts()) <= 6
    assert table.read(["booked"]).inputFiles() == initial_files


def test_journal_reads_incrementally_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "PARTS_PER_MERGE", 2)
    journal = MessageJournal(spark, str(tmp_path), "value")
    for batch in ([5, 5, 6], [6, 7], [], [1, 5, 7]):
        journal.add(pairs(spark, *[("a", message_id) for message_id in batch]))
    actual = [sorted(n for _, n in rows_of(journal.read(after))) for after in range(5)]
    assert actual == [[1, 5, 6, 7], [1, 7], [1], [1], []]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "PARTS_PER_MERGE", 3)
    table = KeyedTable(spark, str(tmp_path), key=["key"])
    table.upsert(pairs(spark, ("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(
        pairs(spark, ("a", 2), (None, 2)), delete=pairs(spark, ("a", 0), ("b", 0))
    )
    assert dict(rows_of(table.read())) == {"a": 2, "c": 1, None: 2}
    table.upsert(pairs(spark, ("d", 3)))
    table.upsert(pairs(spark, ("c", 4)))
    assert sorted(rows_of(table.read()), key=str) == [
        ("a", 2),
        ("c", 4),
        ("d", 3),
        (None, 2),
    ]


def test_load_overwrites_tables_and_skips_non_data_files(spark, tmp_path):
    source_dir = str(tmp_path / "out")
    pairs(spark, ("a", 1), ("a", 1)).write.parquet(source_dir)
    Path(source_dir, "notes.txt").write_text("not data")
    warehouse = Warehouse(
        spark, generate_scratch_database_name(), str(tmp_path / "warehouse")
    )
    warehouse.write("loaded", spark.range(5))
    assert warehouse.load([(source_dir, "loaded")]) == {"loaded": 2}
    assert warehouse.load([(source_dir, "loaded")]) == {"loaded": 2}
    assert warehouse.table("loaded").columns == ["key", "value"]


def test_new_catalog_discovers_only_committed_tables(spark, tmp_path):
    Warehouse(spark, generate_scratch_database_name(), str(tmp_path)).write(
        "whole", spark.range(3)
    )
    (tmp_path / "half_written").mkdir()
    reopened = Warehouse(spark, generate_scratch_database_name(), str(tmp_path))
    assert reopened.table("whole").count() == 3
    assert not reopened.has("half_written")


def test_warehouse_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, "two words", str(tmp_path))


def make_failing_df(spark):
    """Build a DataFrame that raises an error partway through a write."""
    failing_expr = "if(id < 500, id, raise_error('stopped for the test')) AS id"
    return spark.range(1000, numPartitions=4).selectExpr(failing_expr)


def test_failed_store_preserves_previous_output(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "out")
    store(spark.range(3), path)
    with pytest.raises(Exception, match="stopped for the test"):
        store(make_failing_df(spark), path)
    fail_once(monkeypatch, HadoopFileSystem, "rename", on_call=2)
    with pytest.raises(InterruptedError):
        store(spark.range(4), path)
    assert spark.read.parquet(path).count() == 3
    assert store(spark.read.parquet(path).filter("id > 0"), path).count() == 2


def test_failed_write_preserves_previous_table_in_current_and_new_catalogs(
    spark, tmp_path
):
    warehouse = Warehouse(spark, generate_scratch_database_name(), str(tmp_path))
    warehouse.write("numbers", spark.range(3), "The shop's numbers.")
    snapshot_df = warehouse.table("numbers")
    with pytest.raises(Exception, match="stopped for the test"):
        warehouse.write("numbers", make_failing_df(spark))
    for instance in (
        warehouse,
        Warehouse(spark.newSession(), generate_scratch_database_name(), str(tmp_path)),
    ):
        assert instance.table("numbers").count() == 3
        assert instance.description("numbers") == "The shop's numbers."

    warehouse.write("numbers", spark.range(5), "More numbers.")
    assert (warehouse.table("numbers").count(), snapshot_df.count()) == (5, 3)
    assert warehouse.description("numbers") == "More numbers."
    assert len(warehouse.unused_folders()) == 2
