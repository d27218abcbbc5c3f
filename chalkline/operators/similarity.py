"""Exact similarity self-join for strings within edit distance 2, without an all-pairs comparison.

Extends the partition filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2011). Each string is split into
segments, of which two edits can change at most two. Omitting each pair of segments yields its signatures. A similar
string must contain one of them, at positions shifted by no more than the edits allow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.joins import NUM_SALT_BUCKETS, broadcast_if_small
from chalkline.session import get_shuffle_partitions
from chalkline.storage import set_down

MAX_DISTANCE = 2

_SEGMENTS_BY_PASS = (3, 8, 20)


def _generate_alignments(num_segments: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield the possible alignments of a string with a similar string of equal or shorter length.

    Each holds the two omitted segments, the length difference, and the shift of the substring between those
    segments. That substring is empty for adjacent segments, which also cover both edits falling in one segment.
    """
    for first, second in combinations(range(num_segments), 2):
        for length_diff in range(MAX_DISTANCE + 1):
            shifts = (
                [0]
                if second == first + 1
                else [shift for shift in (-1, 0, 1) if abs(length_diff - shift) <= 1]
            )
            yield from ((first, second, length_diff, shift) for shift in shifts)


def _build_signatures(
    df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    num_segments: int,
    alignments: Sequence[tuple[int, ...]],
) -> DataFrame:
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    aligned_df = df.withColumn("_length", F.length(text_col)).select(
        "*",
        F.inline(F.expr(f"array({alignments_sql})")).alias(
            "_first", "_second", "_extra", "_shift"
        ),
    )
    first = F.col("_first")
    second = F.col("_second")
    length = F.col("_length") - F.col("_extra")

    def slice_segments(
        from_segment: Column, to_segment: Column, shift: Column
    ) -> Column:
        start, end = (
            (segment * length / num_segments).cast("int")
            for segment in (from_segment, to_segment)
        )
        return F.substring(text_col, start + shift + 1, end - start)

    substrings = [
        slice_segments(F.lit(0), first, F.lit(0)),
        slice_segments(first + 1, second, F.col("_shift")),
        slice_segments(second + 1, F.lit(num_segments), F.col("_extra")),
    ]
    signature = F.xxhash64(*block_keys, length, first, second, *substrings)
    return aligned_df.filter(length >= 0).select(
        signature.alias("_signature"), *block_keys, text_col
    )


def _verify_candidates(
    index_df: DataFrame,
    probe_df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    num_salts: int = 1,
) -> DataFrame:
    """Compare strings that share a signature, over ``num_salts`` salts. Deduplication reuses the join's shuffle."""
    join_keys = ["_signature", "_salt", *block_keys]
    salted_df = index_df.withColumn(
        "_salt", F.pmod(F.hash(text_col), F.lit(num_salts))
    ).withColumnRenamed(text_col, "text_a")
    replicated_df = probe_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    ).withColumnRenamed(text_col, "text_b")
    shorter_df, longer_df = (
        side.repartition(*join_keys).distinct() for side in (salted_df, replicated_df)
    )
    return (
        shorter_df.join(longer_df, join_keys)
        .filter(
            (F.length("text_a") < F.length("text_b"))
            | (F.col("text_a") < F.col("text_b"))
        )
        .select(
            *block_keys,
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", MAX_DISTANCE).alias("distance"),
        )
        .filter("distance > 0")
    )


def _distinct_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Set the partition count explicitly, because each short string will explode into many signatures.
    return set_down(
        df.select(*columns)
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(df.sparkSession))
    )


def _find_skewed_signatures(
    index_df: DataFrame, skew_threshold: int
) -> DataFrame | None:
    """Return the signatures shared by more than ``skew_threshold`` strings, or ``None`` if there are none."""
    skewed_keys = set_down(
        index_df.groupBy("_signature")
        .count()
        .filter(F.col("count") > skew_threshold)
        .drop("count")
    )
    return None if skewed_keys.isEmpty() else broadcast_if_small(skewed_keys)


def find_similar_pairs(
    df: DataFrame, block_keys: Sequence[str], text_col: str, skew_threshold: int = 64
) -> DataFrame:
    """Return each pair of distinct strings in a block within edit distance 2, once: ``text_a``, ``text_b``, ``distance``.

    A signature shared by more than ``skew_threshold`` strings, as with a common surname, is left out of the join.
    Its strings go to another pass with more segments, whose longer signatures are more selective. Signatures that
    are still skewed in the last pass use a salted join.
    """
    remaining_df = _distinct_texts(df, [*block_keys, text_col])
    pair_dfs = []
    for num_segments in _SEGMENTS_BY_PASS:
        alignments = list(_generate_alignments(num_segments))
        probe_df = _build_signatures(
            remaining_df, block_keys, text_col, num_segments, alignments
        )
        index_df = _build_signatures(
            remaining_df,
            block_keys,
            text_col,
            num_segments,
            [a for a in alignments if a[2:] == (0, 0)],
        )
        skewed_keys = _find_skewed_signatures(index_df, skew_threshold)
        if skewed_keys is None:
            pair_dfs.append(
                _verify_candidates(index_df, probe_df, block_keys, text_col)
            )
            break
        unskewed_dfs = (
            side.join(skewed_keys, "_signature", "left_anti")
            for side in (index_df, probe_df)
        )
        pair_dfs.append(_verify_candidates(*unskewed_dfs, block_keys, text_col))
        index_df, probe_df = (
            side.join(skewed_keys, "_signature", "left_semi")
            for side in (index_df, probe_df)
        )
        if num_segments == _SEGMENTS_BY_PASS[-1]:
            pair_dfs.append(
                _verify_candidates(
                    index_df, probe_df, block_keys, text_col, NUM_SALT_BUCKETS
                )
            )
        else:
            remaining_df = _distinct_texts(probe_df, [*block_keys, text_col])
    return reduce(lambda left, right: left.union(right), pair_dfs).distinct()
