from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm import simhash
from chalkline.llm.queries import simhash_groups
from chalkline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def is_within_hamming_distance(a: int, b: int, distance: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= distance


@given(st.text("aB É\t\n\x0b\x1c\u00a0"))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_fingerprint_counts_every_shingle_of_long_text():
    text = "a b c " * 24_000 + "d " * 80_000
    assert fingerprint(text.encode(), 3) == fingerprint(b"d d d", 3)


@pytest.mark.parametrize(
    ("distance", "crowd"), [(3, 256), (3, 12), (0, 256), (1, 256), (4, 100)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance, crowd):
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1, 2**63}
    for mutable_bits, size in [(range(64), 6)] * 40 + [
        (range(32), 150),
        (range(40, 52), 60),
    ]:
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            cluster.append(
                rng.choice(cluster)
                ^ sum(1 << bit for bit in rng.sample(mutable_bits, rng.randint(1, 5)))
            )
        fingerprints.update(cluster)
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, crowd).collect()

    close_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if is_within_hamming_distance(a, b, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_handles_edge_case_rows_large_group_and_conflicting_columns(spark):
    long_text = generate_text(1, 3000)
    duplicates = [
        (doc_id, long_text + " x" * (doc_id % 2)) for doc_id in range(100, 140)
    ]
    docs_df = make_documents_df(
        spark,
        EDGE_CASE_ROWS + duplicates,
        ["fingerprint", "group", "variant", "key", "row", "_rank", "_salt"],
    )

    expected = [
        (doc_id, doc_id if text and text.strip() else 9001)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    assert_same_rows(actual, expected + [(doc_id, 100) for doc_id, _ in duplicates])

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    retained_rows = {row for row in EDGE_CASE_ROWS if row[1] and row[1].strip()} | {
        (9001, None),
        duplicates[0],
    }
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), retained_rows)


def test_drop_near_duplicates_shuffles_text_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        drop_near_duplicates(
            make_documents_df(spark, [(1, "a b c"), (2, "a b c"), (3, "d e f")])
        )
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sorted(
        "row#" in columns or "text#" in columns for columns in exchange_inputs
    ) == [False, True]


def test_variants_and_retained_rows_are_not_broadcast(spark, monkeypatch):
    plans, original_settle = [], simhash.settle
    monkeypatch.setattr(
        simhash,
        "settle",
        lambda df: plans.append(get_physical_plan(df)) or original_settle(df),
    )
    plans.append(
        get_physical_plan(
            drop_near_duplicates(
                make_documents_df(spark, [(1, "a b c"), (2, "a b c"), (3, "d e f")])
            )
        )
    )
    joins = re.findall(
        r"\) (\w+Join)\nLeft keys \[1\]: \[(meeting|key)#", "".join(plans)
    )
    assert set(joins) == {("SortMergeJoin", "meeting"), ("SortMergeJoin", "key")}


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_corpus_groups_match_brute_force(spark, small):
    docs = pq.read_table(f"{small}/documents.parquet").to_pylist()
    hashes = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    labels = reference_connected_components(
        hashes,
        [
            (a, b)
            for a in hashes
            for b in hashes
            if is_within_hamming_distance(hashes[a], hashes[b], 3)
        ],
    )
    assert collect_rows(simhash_groups(spark, small)) == [
        (doc_id, f"{hashes[doc_id]:016x}", labels[doc_id]) for doc_id in sorted(hashes)
    ]
