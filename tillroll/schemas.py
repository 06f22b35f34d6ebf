"""Declared schemas of the input tables, and placeholder values for missing data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Used in cleaned lines when a value is missing and cannot be imputed from another line.
PLACEHOLDER_VALUES = {
    "invoice_no": "2727272727",
    "description": "Unknown",
    "invoice_date": "2227-01-01 00:00:00",
    "unit_price": 0.0,
    "customer_id": -1,
    "country": "Unknown",
}


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LINE_TYPES = {
    "invoice_no": StringType(),
    "stock_code": StringType(),
    "description": StringType(),
    "quantity": IntegerType(),
    "invoice_date": TimestampType(),
    "unit_price": DoubleType(),
    "customer_id": LongType(),
    "country": StringType(),
}
LINE_COLUMNS = tuple(LINE_TYPES)
HEADER_COLUMNS = ("invoice_no", "invoice_date", "customer_id", "country")

RAW_LINES_SCHEMA = _build_schema(**dict.fromkeys(LINE_COLUMNS, StringType()))
LEDGER_LINES_SCHEMA = _build_schema(**LINE_TYPES)
FEED_LINES_SCHEMA = _build_schema(
    line_id=LongType(), sent_at=TimestampType(), **LINE_TYPES
)
INVOICE_REVISIONS_SCHEMA = _build_schema(
    revision_id=LongType(),
    invoice_no=StringType(),
    revised_at=TimestampType(),
    change_kind=StringType(),
    invoice_date=TimestampType(),
    customer_id=LongType(),
    country=StringType(),
    new_lines=ArrayType(
        _build_schema(
            stock_code=StringType(),
            description=StringType(),
            quantity=IntegerType(),
            unit_price=DoubleType(),
        )
    ),
)
EXPORT_RECORDS_SCHEMA = _build_schema(
    file_name=StringType(), record_no=LongType(), record_text=StringType()
)
DESCRIPTION_LABELS_SCHEMA = _build_schema(
    review_id=LongType(), description=StringType(), is_remark=BooleanType()
)
REMARK_TERMS_SCHEMA = _build_schema(term=StringType(), reason=StringType())

TABLE_SCHEMAS = {
    "raw_lines": RAW_LINES_SCHEMA,
    "ledger_lines": LEDGER_LINES_SCHEMA,
    "desk_lines": LEDGER_LINES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "invoice_revisions": INVOICE_REVISIONS_SCHEMA,
    "export_records": EXPORT_RECORDS_SCHEMA,
    "description_labels": DESCRIPTION_LABELS_SCHEMA,
    "remark_terms": REMARK_TERMS_SCHEMA,
}
