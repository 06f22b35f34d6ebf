"""Row-level transformations of invoice lines: type casts, flags, amount and calendar columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, dayofweek, month

from tillroll.functions.lines import is_correction, is_special_code, sale_date
from tillroll.functions.parsing import PARSERS
from tillroll.schemas import LINE_TYPES


def coerce_types(lines: DataFrame) -> DataFrame:
    """Parse numeric and date columns. Invalid strings become null; non-string columns are cast."""
    dtypes = dict(lines.dtypes)
    typed_columns = {
        name: (
            parse(col(name))
            if dtypes[name] == "string"
            else col(name).cast(LINE_TYPES[name])
        )
        for name, parse in PARSERS.items()
    }
    return lines.withColumns(typed_columns)


def add_flags(lines: DataFrame) -> DataFrame:
    """Flag special-code lines (shipping and discounts) and credit note lines."""
    return lines.withColumns(
        {"is_special_code": is_special_code(), "is_correction": is_correction()}
    )


def add_sales_features(lines: DataFrame) -> DataFrame:
    """Add the unrounded amount, the date, time of day, month and weekday (1 is Sunday)."""
    return lines.withColumns(
        {
            "sales_date": sale_date(),
            "sales_time": date_format("invoice_date", "HH:mm:ss"),
            "sales_amount": col("quantity") * col("unit_price"),
            "sales_month": month("invoice_date"),
            "sales_day_of_week": dayofweek("invoice_date"),
        }
    )


def line_features(lines: DataFrame) -> DataFrame:
    """Add all derived columns of the cleaned table to typed lines."""
    return add_sales_features(add_flags(lines))
