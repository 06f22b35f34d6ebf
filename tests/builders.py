"""Test data builders. Tests specify only the relevant fields; the rest use default values."""

from datetime import datetime

from tillroll import schemas
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_small_dataframe

DEFAULT_LINE = {
    "invoice_no": "1",
    "stock_code": "10",
    "description": "MUG",
    "quantity": 1,
    "invoice_date": "2024-01-01 10:00:00",
    "unit_price": 2.0,
    "customer_id": 7,
    "country": "Aldermoor",
    "line_id": 1,
    "sent_at": "2024-01-01 10:05:00",
    "revision_id": 1,
    "revised_at": "2024-06-01 00:00:00",
    "change_kind": "replace",
    "new_lines": [("10", "MUG", 5, 2.0)],
}


def parse_datetime(text):
    return datetime.fromisoformat(text)


def _coerce_value(value, field):
    type_name = field.dataType.typeName()
    if value is None or type_name not in ("string", "timestamp"):
        return value
    return str(value) if type_name == "string" else parse_datetime(value)


def make_df(spark, schema, rows):
    data = [
        [_coerce_value((DEFAULT_LINE | row)[field.name], field) for field in schema]
        for row in rows
    ]
    return create_small_dataframe(spark, data, schema)


def raw_lines(spark, *rows):
    return make_df(spark, schemas.RAW_LINES_SCHEMA, rows)


def typed_lines(spark, *rows):
    return make_df(spark, schemas.LEDGER_LINES_SCHEMA, rows)


def make_feed_lines(spark, *rows):
    return make_df(spark, schemas.FEED_LINES_SCHEMA, rows)


def revisions(spark, *rows):
    return make_df(spark, schemas.INVOICE_REVISIONS_SCHEMA, rows)


def make_large_history(builder, spark, *rows):
    """Materialize lines for 100 valid invoices with the same 80 products, followed by ``rows``."""
    valid_rows = [
        {"invoice_no": invoice_no, "customer_id": invoice_no, "stock_code": stock_code}
        for invoice_no in range(100)
        for stock_code in range(80)
    ]
    return materialize(builder(spark, *valid_rows, *rows))


def fail_once(monkeypatch, target, method_name, on_call=1):
    """Simulate a job interruption by raising on call number ``on_call``, before the method runs."""
    original, calls = getattr(target, method_name), []

    def flaky_method(*args, **kwargs):
        calls.append(None)
        if len(calls) == on_call:
            raise InterruptedError("stopped for the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, flaky_method)
