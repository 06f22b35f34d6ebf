"""Column expressions for classifying invoice lines and deriving their sale dates."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_format, lit, to_date

from tillroll.schemas import LINE_TYPES, PLACEHOLDER_VALUES

# Stock codes for shipping charges and discounts rather than products.
SPECIAL_CODES = ("DOT", "POST", "D")
# Invoice number prefix that identifies a credit note.
CORRECTION_PREFIX = "C"


def timestamp(text: str) -> Column:
    """Return a UTC timestamp literal from a date or timestamp string."""
    return lit(text).cast("timestamp")


def sentinel_for(col_name: str) -> Column:
    """Return the column's missing-value sentinel, cast to the column's type."""
    return lit(PLACEHOLDER_VALUES[col_name]).cast(LINE_TYPES[col_name].simpleString())


def fill_with_sentinel(col_name: str) -> Column:
    """Replace nulls in the column with its sentinel value."""
    return coalesce(col_name, sentinel_for(col_name))


def is_known(col_name: str) -> Column:
    """Check whether the column's value is neither null nor its sentinel."""
    return col(col_name) != sentinel_for(col_name)


def has_valid_date() -> Column:
    """Check whether the invoice date is valid, meaning earlier than the sentinel date."""
    return col("invoice_date") < sentinel_for("invoice_date")


def is_dated_before(cutoff: str) -> Column:
    """Check whether the invoice date is strictly before the given UTC date or timestamp."""
    return col("invoice_date") < timestamp(cutoff)


def is_special_code() -> Column:
    """Check whether the line is a shipping charge or discount. False if the stock code is null."""
    return col("stock_code").isNotNull() & col("stock_code").isin(*SPECIAL_CODES)


def is_product() -> Column:
    """Check whether the line has a non-null stock code that is not in ``SPECIAL_CODES``."""
    return col("stock_code").isNotNull() & ~col("stock_code").isin(*SPECIAL_CODES)


def is_correction() -> Column:
    """Check whether the line belongs to a credit note. False if the invoice number is null."""
    return col("invoice_no").isNotNull() & col("invoice_no").startswith(
        CORRECTION_PREFIX
    )


def is_purchase() -> Column:
    """Check for a valid date and a positive quantity and price, excluding credit notes."""
    return (
        has_valid_date()
        & (col("quantity") > 0)
        & (col("unit_price") > 0)
        & ~is_correction()
    )


def sale_date() -> Column:
    """Return the date part of the invoice timestamp."""
    return to_date("invoice_date")


def sale_month(date_col: str = "invoice_date") -> Column:
    """Format a date or timestamp column as 'yyyy-MM'."""
    return date_format(date_col, "yyyy-MM")
