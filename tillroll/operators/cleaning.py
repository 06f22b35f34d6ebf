"""End-to-end cleaning of raw invoice lines.

The rules apply in this order: types, special-code flag, customer, country, date, price,
description repair, description, invoice number, correction flag.

Applying them sequentially to the lines would shuffle the full history seven times. However, each
rule depends only on a line's item (code, description, price) or its header (invoice, date,
customer, country). The rules therefore run on the much smaller sets of distinct items and headers,
and only the changes are joined back to the lines. This takes three scans in total, and no lines are
shuffled as long as the changes can be broadcast. If many invoices share a timestamp and customer, a
fourth scan fetches their lines to spread the fan-out across all tasks. Changes too large to
broadcast take up to three more scans to isolate potentially affected lines; only those are shuffled.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from tillroll.functions.lines import (
    is_correction,
    is_special_code,
    fill_with_sentinel,
    sentinel_for,
)
from tillroll.functions.money import sum_or_zero
from tillroll.functions.text import (
    REMARK_KEYWORDS,
    extract_digits,
    is_coded_as,
    is_problematic,
)
from tillroll.operators import fills
from tillroll.operators.descriptions import (
    NO_DESCRIPTION,
    apply_repairs,
    repair_targets,
)
from tillroll.operators.features import add_sales_features, coerce_types
from tillroll.scaling.joins import lookup_join, sample_for_key_counts, sparse_join
from tillroll.scaling.sieve import split_by_bloom_filter
from tillroll.scaling.sizes import materialize_and_check_broadcast
from tillroll.schemas import HEADER_COLUMNS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_small_dataframe

AUDIT_SCHEMA = "step_no int, step string, rows_in bigint, rows_out bigint, from_donor bigint, defaulted bigint"


def _header_struct() -> Column:
    """Pack the header columns into a struct for use as a null-safe join key."""
    return struct(*HEADER_COLUMNS)


def _distinct_headers(lines: DataFrame, *measures: Column) -> DataFrame:
    return materialize(
        lines.groupBy(*HEADER_COLUMNS).agg(count("*").alias("lines"), *measures)
    )


def _fill_headers_by_invoice(headers: DataFrame) -> DataFrame:
    """Fill customer and date on distinct headers, keeping the original values in ``header``."""
    keyed = headers.withColumn("header", _header_struct())
    return fills.trace_fill(keyed, fills.CUSTOMER_FILL, fills.DATE_FILL, within=headers)


def _materialize_headers(filled: DataFrame) -> DataFrame:
    """Materialize filled headers, storing the original ``header`` only where it differs."""
    stored = materialize(
        filled.withColumn("header", nullif("header", _header_struct()))
    )
    return stored.withColumn("header", coalesce("header", _header_struct()))


class _HeaderChanges:
    """Header changes that go beyond replacing nulls in the ``filled`` columns with sentinels."""

    def __init__(
        self, numbering: fills.Numbering, filled: Sequence[str] = HEADER_COLUMNS
    ):
        original = {name: col(f"header.{name}") for name in HEADER_COLUMNS}
        original |= {
            name: coalesce(original[name], sentinel_for(name)).alias(name)
            for name in filled
        }
        is_changed = (_header_struct() != struct(*original.values())) | col(
            "is_multiplied"
        )
        self._changes = materialize(
            numbering.traced.filter(is_changed).select(
                "header",
                _header_struct().alias("filled"),
                "copies",
                "invoice_no_source",
            )
        )
        self._numbering = numbering
        self.headers = self._changes.select("header.*")
        self.is_small = materialize_and_check_broadcast(self._changes)[1]
        self.stand_ins = {name: fill_with_sentinel(name) for name in filled}

    def apply(self, lines: DataFrame, tally: DataFrame | None = None) -> DataFrame:
        """Replace each line's header with its filled version, emitting one row per filled header."""
        keyed = lines.withColumn("header", _header_struct())
        tally = None if tally is None else tally.withColumn("header", _header_struct())
        filled = {name: coalesce(f"filled.{name}", name) for name in HEADER_COLUMNS}
        return self._numbering.expand(
            lookup_join(keyed, self._changes, ["header"], tally=tally)
            .withColumns(filled | {"copies": coalesce("copies", lit(1))})
            .withColumns(self.stand_ins)
            .select(*lines.columns, "copies", "invoice_no_source")
        )


def _fill_counts(column: str, line_count: Column) -> Column:
    """Aggregate a traced fill's audit counts, weighting each summary row by ``line_count``."""
    source = col(f"{column}_source")
    return struct(
        sum_or_zero(line_count).alias("rows_out"),
        sum_or_zero(when(source == fills.DONOR, line_count)).alias("from_donor"),
        sum_or_zero(when(source == fills.DEFAULT, line_count)).alias("defaulted"),
    )


def fill_invoice_headers(lines: DataFrame) -> DataFrame:
    """Fill only the customer, date and invoice number of typed lines, in that order."""
    headers = _materialize_headers(_fill_headers_by_invoice(_distinct_headers(lines)))
    numbering = fills.InvoiceNumbering(headers, within=headers)
    changes = _HeaderChanges(numbering, filled=("invoice_no", *fills.INVOICE_MATCH_KEY))
    if changes.is_small:
        return changes.apply(lines)
    candidates, unaffected = split_by_bloom_filter(lines, changes.headers)
    return changes.apply(materialize(candidates)).unionByName(
        unaffected.withColumns(changes.stand_ins)
    )


class CleaningRun:
    """A cleaning run over raw or typed lines, exposing cleaned rows, dropped rows and an audit.

    With ``strict``, filling invoice numbers never duplicates lines, and the special-code flag is
    based on the repaired stock code instead of the original.
    """

    def __init__(
        self,
        raw: DataFrame,
        keywords: Sequence[str] = REMARK_KEYWORDS,
        strict: bool = False,
    ):
        self._raw = raw
        self._keywords = keywords
        self._strict = strict

    def lines(self) -> DataFrame:
        """Return cleaned lines with special-code and correction flags. Extra columns pass through."""
        typed = coerce_types(self._raw).withColumn("is_special_code", is_special_code())
        described = typed.filter(isnotnull("description"))
        changes = _HeaderChanges(self._numbering)
        if changes.is_small and materialize_and_check_broadcast(self._verdicts)[1]:
            cleaned = changes.apply(self._repaired(described))
        else:
            is_invalid = isnotnull("new_code") | isnotnull("drop_reason")
            invalid = self._verdicts.filter(is_invalid).select("description")
            is_unpriced = isnull("unit_price")
            candidates, unaffected = split_by_bloom_filter(
                described, invalid, changes.headers, also=is_unpriced
            )
            candidates = materialize(candidates)
            to_repair, header_only = split_by_bloom_filter(
                candidates, invalid, also=is_unpriced
            )
            changed = changes.apply(
                self._repaired(to_repair).union(header_only),
                sample_for_key_counts(candidates),
            )
            cleaned = changed.unionByName(unaffected.withColumns(changes.stand_ins))
        return cleaned.withColumn("is_correction", is_correction())

    def dropped(self) -> DataFrame:
        """Return the dropped input rows with their original values and a ``reason`` column."""
        return (
            self._with_drop_reason()
            .filter(isnotnull("drop_reason"))
            .select(*self._raw.columns, col("drop_reason").alias("reason"))
        )

    def audit(self) -> DataFrame:
        """Return per-rule counts of input rows, output rows, donor fills and default fills."""
        line_count = col("lines")
        kept_lines = when(col("drop_reason").isNull(), line_count)
        customer, country, date = self._filled_headers.agg(
            *[
                _fill_counts(column, line_count)
                for column in ("customer_id", "country", "invoice_date")
            ]
        ).first()
        price, description, rows_repaired = self._descriptions.agg(
            _fill_counts("unit_price", col("unpriced")),
            _fill_counts("description", kept_lines),
            sum_or_zero(when(col("is_repaired"), line_count)),
        ).first()
        (invoice,) = self._numbering.traced.agg(
            _fill_counts("invoice_no", col("kept_lines") * col("copies"))
        ).first()
        rows_read = customer.rows_out
        rows_kept = description.rows_out
        steps = [
            (1, "fill_customer_id", rows_read, *customer),
            (2, "fill_country", rows_read, *country),
            (3, "fill_invoice_date", rows_read, *date),
            (
                4,
                "fill_unit_price",
                rows_read,
                rows_read,
                price.from_donor,
                price.defaulted,
            ),
            (5, "repair_descriptions", rows_read, rows_kept, rows_repaired, 0),
            (6, "fill_description", rows_kept, *description),
            (7, "fill_invoice_no", rows_kept, *invoice),
        ]
        return create_small_dataframe(self._raw.sparkSession, steps, AUDIT_SCHEMA)

    def coincidences(self) -> DataFrame:
        """Report each timestamp and customer shared by multiple invoices, and the rows it would add.

        The fan-out is quadratic in the number of invoices. It is computed without expanding any
        rows, so it shows in advance whether a dataset can only be cleaned with ``strict``.
        """
        headers = self._filled_headers.filter(col("kept_lines") > 0)
        invoice_count = col("invoices")
        return (
            fills.invoice_match_keys(headers)
            .unionByName(
                headers.select(*fills.INVOICE_MATCH_KEY, "kept_lines"),
                allowMissingColumns=True,
            )
            .groupBy(*fills.INVOICE_MATCH_KEY)
            .agg(
                count("invoice_no").alias("invoices"),
                F.sum("kept_lines").alias("line_count"),
            )
            .filter(invoice_count > 1)
            .withColumn("added_rows", col("line_count") * (invoice_count - 1))
        )

    @cached_property
    def _keyed_items(self) -> DataFrame:
        """The distinct items as originally entered. Only each item's minimum price is needed."""
        return materialize(
            coerce_types(self._raw)
            .groupBy(
                "stock_code", "description", isnull("unit_price").alias("lacks_price")
            )
            .agg(F.min("unit_price").alias("unit_price"), count("*").alias("lines"))
        )

    @cached_property
    def _descriptions(self) -> DataFrame:
        """The results of the three item rules, which depend only on the original description.

        ``unit_price`` is the fill value for ``unpriced`` lines; ``stock_code`` is set if it changes.
        """
        items = self._keyed_items
        description = col("description")
        line_count = col("lines")
        descriptions = items.groupBy(description).agg(
            F.sum(line_count).alias("lines"),
            sum_or_zero(when(col("lacks_price"), line_count)).alias("unpriced"),
            F.min(when(description.isNotNull(), col("unit_price"))).alias(
                "donor_price"
            ),
            when(
                is_problematic(description, self._keywords), extract_digits(description)
            ).alias("extracted_code"),
            is_coded_as(description).alias("is_coded_as"),
            description.alias("keyed_as"),
            lit(None).alias("stock_code"),
            lit(None).alias("unit_price"),
        )
        targets = repair_targets(items, self._keywords)
        is_invalid = isnotnull("extracted_code")
        joined = lookup_join(
            descriptions, targets, ["extracted_code"], only=is_invalid, within=items
        )
        return apply_repairs(joined).withColumns(
            fills.fill_from_donor("unit_price", "donor_price")
            | fills.fill_from_donor("description", "donor_description")
        )

    @cached_property
    def _verdicts(self) -> DataFrame:
        """A lookup table of the changes made by the item rules, keyed by original description."""
        is_repaired = col("is_repaired")
        is_changed = (col("unpriced") > 0) | isnotnull("extracted_code")
        return materialize(
            self._descriptions.filter(is_changed).select(
                col("keyed_as").alias("description"),
                when(is_repaired, col("stock_code")).alias("new_code"),
                when(is_repaired, col("description")).alias("new_description"),
                "drop_reason",
                col("unit_price").alias("donor_price"),
            )
        )

    def _repaired(self, lines: DataFrame) -> DataFrame:
        """Apply the three item rules to typed lines with a non-null description."""
        repaired = (
            lookup_join(lines, self._verdicts, ["description"])
            .filter(isnull("drop_reason"))
            .withColumns(
                {
                    "stock_code": coalesce("new_code", "stock_code"),
                    "description": coalesce("new_description", "description"),
                    "unit_price": coalesce("unit_price", "donor_price"),
                }
            )
            .select(*lines.columns)
        )
        if self._strict:
            return repaired.withColumn("is_special_code", is_special_code())
        return repaired

    def _with_drop_reason(self) -> DataFrame:
        drop_reasons = self._verdicts.select("description", "drop_reason").dropna()
        joined = sparse_join(
            self._raw, drop_reasons, ["description"], within=self._verdicts
        )
        reason = when(isnull("description"), NO_DESCRIPTION).otherwise(
            col("drop_reason")
        )
        return joined.withColumn("drop_reason", reason)

    @cached_property
    def _filled_headers(self) -> DataFrame:
        """Distinct headers with customer, date and country filled. Donors include dropped lines."""
        kept_lines = count_if(isnull("drop_reason")).alias("kept_lines")
        headers = _distinct_headers(coerce_types(self._with_drop_reason()), kept_lines)
        by_invoice = _fill_headers_by_invoice(headers)
        return _materialize_headers(
            fills.trace_fill(by_invoice, fills.COUNTRY_FILL, within=headers)
        )

    @cached_property
    def _numbering(self) -> fills.Numbering:
        """The invoice numbering for headers with at least one remaining line."""
        headers = self._filled_headers.filter(col("kept_lines") > 0)
        if self._strict:
            return fills.StrictInvoiceNumbering(headers)
        return fills.InvoiceNumbering(headers, within=self._filled_headers)


def clean_lines(raw: DataFrame, keywords: Sequence[str] = REMARK_KEYWORDS) -> DataFrame:
    """Clean raw lines and add sales features to produce the rows of the cleaned table."""
    return add_sales_features(CleaningRun(raw, keywords).lines())
