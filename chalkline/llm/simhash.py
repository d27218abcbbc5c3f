"""Near-duplicate detection with SimHash fingerprints, matched by deletion variants (Zhang et al., SSDBM 2013).

When split into ``distance // 2 + 1`` segments, two fingerprints within Hamming distance ``distance`` have a segment
that differs in at most one bit. Masking that bit makes the segments equal, so an equi-join finds the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.frames import (
    settle,
    text_hash,
    unwrap_rows,
    with_text_analysis,
    wrap_rows,
)
from chalkline.operators.components import connected_components
from chalkline.operators.joins import selective_salted_join
from chalkline.operators.survivors import deduplicate_by_order

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(data: bytes, shingle_size: int) -> int:
    """Compute the signed 64-bit SimHash of a text, setting each bit that is set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than ``shingle_size``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _extract_bits(low: int, high: int) -> Column:
    """Extract bits ``[low, high)`` of the ``rest`` column."""
    return F.shiftrightunsigned("rest", low).bitwiseAND(
        (1 << (high - low)) - 1 if high - low < 64 else -1
    )


def _explode_segments(
    members_df: DataFrame, width: int, num_segments: int
) -> DataFrame:
    """Explode each fingerprint into one row per segment of its remaining bits (``rest``).

    A ``cell`` identifies the fingerprints in a candidate bucket (``meeting``) that share a segment value.
    """
    segment_structs = [
        F.struct(
            F.xxhash64("meeting", F.lit(low)).alias("segment"),
            F.lit(high - low).alias("width"),
            _extract_bits(low, high).alias("value"),
            _extract_bits(0, low)
            .bitwiseOR(F.shiftleft(_extract_bits(high, width), low))
            .alias("rest"),
        )
        for low, high in pairwise(
            width * i // num_segments for i in range(num_segments + 1)
        )
    ]
    return members_df.select(
        "fingerprint", F.inline(F.array(*segment_structs))
    ).withColumn("cell", F.xxhash64("segment", "value"))


def _build_candidate_buckets(cells: DataFrame) -> DataFrame:
    """Map each ``cell`` to its candidate buckets (``meeting``) and their ``size``.

    A bucket holds either a single cell or two cells that differ by one bit. Variants are generated from distinct
    segment values, so at most two rows share a signature, regardless of how many fingerprints they represent.
    """
    cell_sizes = cells.groupBy("cell", "segment", "width", "value").agg(
        F.count("*").alias("size")
    )

    def build_variants(bit_value: int, side: str) -> DataFrame:
        exploded_df = cell_sizes.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
        )
        signature = F.xxhash64("segment", "bit", F.expr("value | shiftleft(1L, bit)"))
        return exploded_df.filter(F.getbit("value", "bit") == bit_value).select(
            signature.alias("meeting"),
            F.col("cell").alias(side),
            F.col("size").alias(f"{side}_size"),
        )

    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast all variants.
    cell_pairs = build_variants(0, "zero").join(
        build_variants(1, "one").hint("merge"), "meeting"
    )
    pair_buckets = cell_pairs.selectExpr(
        "explode(array(zero, one)) AS cell", "meeting", "zero_size + one_size AS size"
    )
    return pair_buckets.union(
        cell_sizes.filter("size > 1").select("cell", "cell", "size")
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest for each candidate bucket, connecting fingerprints within Hamming ``distance``."""
    for batch in batches:
        edges = []
        for unvisited in batch["fingerprints"].to_pylist():
            stack = []
            while unvisited:
                current = stack.pop() if stack else unvisited.pop()
                neighbours = {
                    other
                    for other in unvisited
                    if ((current ^ other) % (1 << 64)).bit_count() <= distance
                }
                edges += [(current, other) for other in neighbours]
                stack += neighbours
                unvisited = (
                    [other for other in unvisited if other not in neighbours]
                    if neighbours
                    else unvisited
                )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, distance: int, crowd: int
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within ``distance`` bits.

    Candidate buckets with more than ``crowd`` fingerprints are not compared pairwise. They are split recursively on
    the bits outside their segment, until they are small enough or too few bits remain for many distinct values.
    """
    num_segments = distance // 2 + 1
    width = 64
    edge_dfs = []
    members_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .selectExpr("*", "fingerprint AS rest", "0L AS meeting")
    )
    while True:
        cells = _explode_segments(members_df, width, num_segments)
        width -= width // num_segments
        candidates_df = selective_salted_join(
            cells.select("fingerprint", "rest", "cell"),
            _build_candidate_buckets(cells),
            ["cell"],
            ["rest"],
            "inner",
        )
        candidates_df = settle(candidates_df.drop("cell"))
        is_oversized = (F.col("size") > crowd) & F.lit(width >= max(num_segments, 8))
        buckets_df = (
            candidates_df.filter(~is_oversized)
            .groupBy("meeting")
            .agg(F.collect_list("fingerprint").alias("fingerprints"))
        )
        edge_dfs.append(
            buckets_df.mapInArrow(
                partial(_find_spanning_edges, distance=distance), "a long, b long"
            )
        )
        members_df = candidates_df.filter(is_oversized)
        if members_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs)


def _assign_groups(
    docs: DataFrame, shingle_size: int, distance: int, crowd: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``variant`` (text hash), ``fingerprint`` and ``group`` (a representative fingerprint)."""
    if shingle_size < 1 or not 0 <= distance < 64:
        raise ValueError(
            "a shingle needs a word, and the distance must be between 0 and 63"
        )

    def compute_fingerprints(texts: pa.Array) -> Iterator[tuple]:
        return ((fingerprint(data, shingle_size),) for data in texts.to_pylist())

    fingerprints_df = with_text_analysis(
        docs.select("doc_id", "text"), compute_fingerprints, "fingerprint long"
    )
    fingerprints_df = settle(
        fingerprints_df.select("doc_id", text_hash().alias("variant"), "fingerprint")
    )
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, distance, crowd)
    ).toDF("fingerprint", "group")
    grouped_df = selective_salted_join(
        fingerprints_df, components_df, ["fingerprint"], ["doc_id"]
    )
    return grouped_df.withColumn("group", F.coalesce("group", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, distance: int = 3, crowd: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if they differ in at most ``distance`` bits. ``crowd`` is the bucket size threshold;
    it controls task size and does not affect the result. Null and blank texts have fingerprint 0 and are matched
    like any other. Each input row produces one output row, even if its id is duplicated or null. A group with only
    null ids has a null ``component_id``. Other columns are ignored.
    """
    grouped_df = settle(
        _assign_groups(docs, shingle_size, distance, crowd).drop("variant")
    )
    min_ids_df = grouped_df.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return selective_salted_join(grouped_df, min_ids_df, ["group"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, distance: int = 3, crowd: int = 256
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text.
    """

    def build_join_key(variant: Column | str) -> Column:
        return F.concat_ws(" ", "doc_id", variant).alias("key")

    representatives_df = deduplicate_by_order(
        _assign_groups(docs, shingle_size, distance, crowd),
        ["group"],
        ["doc_id", "variant"],
    )
    distinct_df = deduplicate_by_order(
        wrap_rows(docs, build_join_key(text_hash())), ["key"], ["key"]
    )
    # An inner join on a single plain column reuses the existing partitioning, so the texts are shuffled only once.
    return unwrap_rows(
        distinct_df.join(
            settle(representatives_df.select(build_join_key("variant"))).hint("merge"),
            "key",
        )
    )
