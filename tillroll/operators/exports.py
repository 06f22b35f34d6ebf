"""Parse CSV exports with one record per line of text.

Spark's CSV reader silently repairs stray quotes, so records are validated with a regex instead.
Its quantifiers are possessive, so records of any length match in one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from tillroll.schemas import LINE_COLUMNS

HEADER = ",".join(LINE_COLUMNS)
POSITION_COLUMNS = ("file_name", "record_no")

_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD_PATTERN = (
    rf"^(?:{_FIELD_PATTERN},){{{len(LINE_COLUMNS) - 1}}}{_FIELD_PATTERN}\z"
)


def _drop_blanks_and_headers(records: DataFrame) -> DataFrame:
    return records.filter(~col("record_text").isin("", HEADER))


def well_formed_records(records: DataFrame) -> DataFrame:
    """Parse records with exactly eight valid fields to unquoted strings; empty fields are null."""
    text = col("record_text")
    fields = regexp_extract_all(concat(text, lit(",")), lit(f"{_FIELD_PATTERN},"))
    values = []
    for index, name in enumerate(LINE_COLUMNS):
        field = col("fields")[index]
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        value = when(field.isin("", '""'), lit(None)).when(
            field.startswith('"'), unquoted
        )
        values.append(value.otherwise(field).alias(name))
    return (
        _drop_blanks_and_headers(records)
        .filter(text.rlike(_RECORD_PATTERN))
        .withColumn("fields", fields)
        .select(*POSITION_COLUMNS, *values)
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Return malformed records with their raw text, ignoring empty lines and headers."""
    is_malformed = ~col("record_text").rlike(_RECORD_PATTERN)
    return (
        _drop_blanks_and_headers(records)
        .filter(is_malformed)
        .select(*POSITION_COLUMNS, "record_text")
    )
