"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-graph candidates.

1. Documents with identical shingle sets are collapsed into one representative.
2. Sets whose signatures match in a band share a bucket. Instead of generating all pairs, each
   bucket generates a star graph that pairs every member with the member that has the smallest id.
3. A member that does not match the centre may still match other members, so each member outside
   its bucket's largest component becomes the centre of its own star. Bitmaps prune pairs that
   cannot reach the threshold, and one pair per component is verified before the rest.

Every edge is verified on the full shingle sets, and the components are the same as an all-pairs
comparison within each bucket would produce. Only texts that share a bucket are stored and compared.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillroll.llm.arrays import iter_chunks
from tillroll.llm.components import connected_components
from tillroll.llm.shingles import Bitmap, Shingling
from tillroll.llm.tables import max_per_id, join_by_id, deduplicate_texts_by_id
from tillroll.scaling.joins import lookup_join
from tillroll.sources.scratch import materialize, materialize_job

# Buckets are searched in tiles of roughly TILE centres by TILE members.
TILE = 128

_SKETCHES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
)
_CANDIDATES_SCHEMA = "doc_id bigint, text binary, size bigint, bits binary"


def find_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents whose sets of ``words``-word shingles overlap by at least ``percent``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id in its connected component) and ``kept`` (whether that id is its own). There are no false
    positives, and LSH misses a pair exactly at the threshold about once in 100,000 times.

    Null texts and texts without words have no shingles and match nothing. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the text that sorts last.
    """
    shingling = Shingling(words, percent)
    return materialize_job(
        docs.sparkSession,
        lambda: _find_duplicate_groups(deduplicate_texts_by_id(docs), shingling),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicates``, with its columns unchanged."""
    duplicate_ids = (
        find_near_duplicates(docs, words, percent).filter(~col("kept")).select("doc_id")
    )
    by_text = struct("text", struct("*").alias("row")).alias("by_text")
    unique_docs = max_per_id(docs.select("doc_id", by_text), "by_text")
    return join_by_id(unique_docs, duplicate_ids, "doc_id", "left_anti").select(
        "by_text.row.*"
    )


def _find_duplicate_groups(texts: DataFrame, shingling: Shingling) -> DataFrame:
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, shingling), _SKETCHES_SCHEMA)
    )
    distinct_sets = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets"))
    )
    star_edges = _build_star_edges(
        distinct_sets.select("doc_id", explode("buckets").alias("bucket"))
    )
    candidate_ids = star_edges.select(
        explode(array("doc_id", "centre")).alias("doc_id")
    ).distinct()
    candidates = join_by_id(texts, candidate_ids, "doc_id", "left_semi")
    candidates = materialize(
        candidates.mapInArrow(partial(_with_bitmaps, shingling), _CANDIDATES_SCHEMA)
    )
    verify = partial(_verify_candidates, candidates.select("doc_id", "text"), shingling)
    components = connected_components(verify(star_edges))

    members = _with_component_id(
        star_edges.select("bucket", "doc_id"), components, "doc_id", "component_id"
    )
    cross_candidates = materialize(
        _find_cross_group_candidates(members, candidates.drop("text"), shingling)
    )
    cross_candidates = cross_candidates.withColumn("doc_id", col("partners")[0])
    components = _merge_components(components, verify(cross_candidates))
    unresolved = _with_component_id(
        cross_candidates.filter(array_size("partners") > 1),
        components,
        "doc_id",
        "theirs",
    )
    unresolved = _with_component_id(unresolved, components, "centre", "own").filter(
        "own <> theirs"
    )
    components = _merge_components(
        components, verify(unresolved.withColumn("doc_id", explode("partners")))
    )

    labels = _with_component_id(
        distinct_sets.select("digest", "doc_id"), components, "doc_id", "label"
    ).drop("doc_id")
    component_id = coalesce("label", "doc_id")
    return lookup_join(sketches.drop("buckets"), labels, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    shingling: Shingling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = shingling.hashed_sets(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "buckets": list(shingling.buckets(shingle_sets)),
            }
        )


def _with_bitmaps(
    shingling: Shingling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = shingling.hashed_sets(chunk["text"])
        with_size = chunk.append_column("size", pa.array(map(len, shingle_sets)))
        yield with_size.append_column(
            "bits", pa.array(map(Bitmap.data_of, shingle_sets))
        )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each bucket's smallest doc_id, its ``centre``, with every other member."""
    centres = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), F.count("*").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    return materialize(
        lookup_join(members, centres, ["bucket"], "inner").filter("doc_id <> centre")
    )


def _verify_candidates(
    texts: DataFrame, shingling: Shingling, rays: DataFrame
) -> DataFrame:
    """Return the distinct (doc_id, centre) pairs whose exact similarity meets the threshold."""

    @arrow_udf("boolean")
    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(shingling.exact_set)
        pairs = (
            (get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(left, right)
        )
        return pa.array([shingling.are_alike(*pair) for pair in pairs], pa.bool_())

    pairs = materialize(rays.select("doc_id", "centre").distinct())
    if pairs.isEmpty():
        return pairs
    return materialize(
        lookup_join(pairs, texts.toDF("centre", "centre_text"), ["centre"], "inner")
        .join(texts.hint("merge"), "doc_id")
        .filter(are_similar("text", "centre_text"))
        .select("doc_id", "centre")
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _with_component_id(
    rows: DataFrame, components: DataFrame, id_column: str, label: str
) -> DataFrame:
    """Look up each ``id_column`` value's component and add its smallest id as column ``label``."""
    joined = rows.join(components.toDF(id_column, label), id_column, "left")
    return joined.withColumn(label, coalesce(label, id_column))


def _find_cross_group_candidates(
    members: DataFrame, bitmaps: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return candidate ``partners`` per ``centre`` and other component, best candidate first."""
    bucket_size = F.sum("count")
    largest = F.max(struct("count", "component_id"))
    mixed_buckets = (
        members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            largest["component_id"].alias("main"),
            ceil((bucket_size - largest["count"]) / TILE).alias("rows"),
            ceil(bucket_size / TILE).alias("columns"),
        )
        .filter(col("rows") > 0)
    )
    is_outside = col("component_id") != col("main")
    tile_row, tile_column = (
        pmod(xxhash64("doc_id"), count) for count in ("rows", "columns")
    )

    def make_tile(row_index: Column, column_index: Column) -> Column:
        return struct(row_index.alias("row"), column_index.alias("column"))

    member_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda i: make_tile(i, tile_column)
    )
    centre_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda i: make_tile(tile_row, i)
    )
    tiles = when(is_outside, array_union(member_tiles, centre_tiles)).otherwise(
        member_tiles
    )
    entry = struct(
        "doc_id",
        "component_id",
        "size",
        "bits",
        is_outside.alias("is_outside"),
        (is_outside & (col("tile.row") == tile_row)).alias("is_centre"),
        (col("tile.column") == tile_column).alias("is_member"),
    )
    return (
        lookup_join(members, mixed_buckets, ["bucket"], "inner")
        .join(bitmaps, "doc_id")
        .withColumn("tile", explode(tiles))
        .groupBy("bucket", "tile")
        .agg(collect_list(entry).alias("entries"))
        .mapInArrow(
            partial(_search_tiles, shingling), "centre bigint, partners array<bigint>"
        )
    )


def _search_tiles(
    shingling: Shingling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = (entries.values.to_pylist() for entries in batch["entries"])
        if candidates := [
            row for entries in tiles for row in _find_likely_edges(shingling, entries)
        ]:
            yield pa.RecordBatch.from_pylist(candidates)


def _find_likely_edges(shingling: Shingling, entries: list[dict]) -> Iterator[dict]:
    bitmaps = [Bitmap(entry["size"], entry["bits"]) for entry in entries]
    members = [
        (entry, bitmap) for entry, bitmap in zip(entries, bitmaps) if entry["is_member"]
    ]
    for centre, centre_bitmap in zip(entries, bitmaps):
        if not centre["is_centre"]:
            continue
        by_component = defaultdict(list)
        for member, bitmap in members:
            # If both are outside the largest component, the higher component id acts as the centre.
            if (
                member["is_outside"]
                and member["component_id"] >= centre["component_id"]
            ):
                continue
            if upper_bound := shingling.may_be_alike(centre_bitmap, bitmap):
                by_component[member["component_id"]].append(
                    (-upper_bound, member["doc_id"])
                )
        for candidates in by_component.values():
            yield {
                "centre": centre["doc_id"],
                "partners": [doc_id for _, doc_id in sorted(candidates)],
            }
