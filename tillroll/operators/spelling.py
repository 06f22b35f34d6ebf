"""Fuzzy matching of manually entered descriptions to canonical product names.

If a name is split into ``max_edits + 1`` segments, any text within ``max_edits`` edits contains at
least one of them unchanged, shifted by at most the number of preceding edits (Li et al., 2011).
Candidate pairs therefore come from an equi-join on segments, and only those pairs are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    length,
    levenshtein,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.functions.money import sum_or_zero
from tillroll.functions.text import is_digits_only, normalize_text
from tillroll.operators.descriptions import canonical_descriptions
from tillroll.scaling.joins import lookup_join
from tillroll.scaling.pairs import pair_join
from tillroll.sources.scratch import materialize


def _segment_hash(
    text_col: str, name_length: Column, index: int, num_segments: int, shift: int = 0
) -> Column:
    """Hash the substring at segment ``index`` of a name of ``name_length``, offset by ``shift``."""
    start, end = (
        (name_length * boundary / num_segments).cast("int")
        for boundary in (index, index + 1)
    )
    return xxhash64(
        name_length, lit(index), substring(text_col, start + 1 + shift, end - start)
    )


def nearest_names(
    texts: DataFrame, canonical_names: DataFrame, max_edits: int
) -> DataFrame:
    """Return the best ``match`` in ``canonical_descriptions`` for each distinct ``text``.

    Matches are ranked by lowest edit distance, then highest line count, then lowest stock code.
    Unmatched texts are omitted.
    """
    num_segments = max_edits + 1
    offsets = range(-max_edits, max_edits + 1)
    name_col = "canonical_description"
    name_hashes = [
        _segment_hash(name_col, length(name_col), index, num_segments)
        for index in range(num_segments)
    ]
    # Limit the shifts to probe: at least one unchanged segment is preceded by no more edits than
    # segments, and likewise followed by no more edits than segments.
    probe_hashes = [
        _segment_hash("text", length("text") - length_diff, index, num_segments, shift)
        for length_diff in offsets
        for index in range(num_segments)
        for shift in offsets
        if abs(shift) <= index and abs(length_diff - shift) <= max_edits - index
    ]
    name_segments = canonical_names.withColumn("piece", explode(array(*name_hashes)))
    text_segments = texts.select(
        "text", explode(array_distinct(array(*probe_hashes))).alias("piece")
    )
    edit_distance = levenshtein("text", name_col, max_edits).alias("edits")
    return (
        pair_join(materialize(text_segments), materialize(name_segments), ["piece"])
        .filter(edit_distance >= 0)
        .groupBy("text")
        .agg(
            F.min(
                struct(edit_distance, -col("line_count"), "stock_code", name_col)
            ).alias("match")
        )
    )


def match_product_names(lines: DataFrame, max_edits: int = 2) -> DataFrame:
    """Match each description to the closest canonical product name within ``max_edits`` edits.

    ``uncoded_lines`` counts lines whose missing stock code could be filled from the match.
    ``other_code_lines`` counts lines whose stock code differs from the matched one.
    """
    description_counts = materialize(
        lines.dropna(subset=["description"])
        .groupBy("description", "stock_code")
        .count()
        .withColumn("text", normalize_text(col("description")))
    )
    text = col("text")
    code = col("stock_code")
    count = col("count")
    texts = (
        description_counts.select(text)
        .filter((text != "") & ~is_digits_only(text))
        .distinct()
    )
    return (
        lookup_join(
            description_counts,
            nearest_names(texts, canonical_descriptions(lines), max_edits),
            ["text"],
        )
        .groupBy(
            "description",
            col("match.stock_code").alias("matched_code"),
            col("match.canonical_description").alias("matched_name"),
            col("match.edits").alias("edits"),
        )
        .agg(
            F.sum(count).alias("line_count"),
            sum_or_zero(when(code.isNull(), count)).alias("uncoded_lines"),
            sum_or_zero(when(code != col("match.stock_code"), count)).alias(
                "other_code_lines"
            ),
        )
    )
