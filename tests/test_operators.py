"""Test the operators against brute-force results on small, skewed data where one key has at least a third of the rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chalkline.operators import components, day_sets, joins, ordering
from chalkline.operators.columns import (
    conform_to_schema,
    with_columns_no_pushdown,
    with_defaults,
)
from chalkline.operators.components import connected_components
from chalkline.operators.integrity import count_rows_and_keys, find_orphans
from chalkline.operators.layout import forward_fill, drop_footer_rows
from chalkline.operators.ordering import (
    running_count,
    running_max,
    running_sum,
    serial_number,
    with_running_aggregates,
)
from chalkline.operators.sampling import stratified_sample
from chalkline.operators.sessions import with_session_start
from chalkline.operators.similarity import find_similar_pairs
from chalkline.operators.stacking import aggregate_grouping_sets
from chalkline.operators.survivors import deduplicate_by_order
from tests.support import get_physical_plan, collect_rows, collect_values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, str(n % 40)]), n, rng.choice([None, 1, 5, -2]))
        for n in range(900)
    ]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, place bigint, amount bigint"
    )


def test_serial_numbers_have_no_gaps_and_put_nulls_last(skewed):
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(collect_rows(skewed), start=1)
    ]
    assert (
        collect_rows(serial_number(skewed.repartition(5), "id", ["key", "place"]))
        == expected
    )
    assert serial_number(skewed.limit(0), "id", ["place"]).count() == 0


@pytest.mark.parametrize("block", [None, "floor(place / 70)"])
def test_running_aggregates_match_plain_window(skewed, block):
    running_window = Window.partitionBy("key").orderBy("place")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    running_total = F.sum(F.coalesce("amount", F.lit(0))).over(running_window)
    expected_df = skewed.select(
        "*",
        F.row_number().over(running_window),
        running_total,
        F.max("amount").over(preceding_window),
    )
    aggregates = {
        "n": running_count(),
        "total": running_sum("amount"),
        "top": running_max("amount", False),
    }
    assert collect_rows(
        with_running_aggregates(
            skewed, ["key"], ["place"], block and F.expr(block), **aggregates
        )
    ) == collect_rows(expected_df)


def test_hot_key_is_numbered_across_multiple_partitions(skewed):
    numbered_df = serial_number(skewed, "n", ["place"], within=["key"]).filter(
        "key = 'hot'"
    )
    assert len(numbered_df.groupBy(F.spark_partition_id()).max("n").collect()) > 1


def test_deduplication_prunes_rows_before_shuffle(skewed):
    deduplicated_df = deduplicate_by_order(skewed, ["key"], ["amount", "place"])
    first_row_by_key = {}
    for key, amount, position in collect_rows(skewed, "key", "amount", "place"):
        first_row_by_key.setdefault(key, (key, position, amount))
    assert collect_rows(deduplicated_df) == list(first_row_by_key.values())
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_adaptive_execution_splits_skewed_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).select(
        "id", F.expr("if(id % 20 = 0, id, 1)").alias("key")
    )
    joined_df = joins.adaptive_skew_join(
        facts_df, facts_df.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, how):
    lookup_df = skewed.filter("key != '3'").groupBy("key").count()
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_rows(
        joins.salted_join(skewed, lookup_df, ["key"], ["place"], how)
    ) == collect_rows(expected_df)


def test_broadcasts_only_when_measured_size_is_within_limit(
    skewed, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys_df = skewed.select("key").distinct()
    assert "Broadcast" in get_physical_plan(
        skewed.join(joins.broadcast_if_small(keys_df), "key")
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        skewed.join(joins.broadcast_if_small(keys_df), "key")
    )


def test_updates_write_nulls_and_never_insert(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, value string"
    )
    updates_df = spark.createDataFrame(
        [(1, None), (9, "z"), (None, "z")], target_df.schema
    )
    result_df = joins.update_by_key(target_df, updates_df, ["key"], "patched")
    assert collect_rows(result_df) == [
        (1, None, True),
        (2, "b", False),
        (None, "c", False),
    ]


def test_orphans_are_found_despite_null_parent_key(spark):
    child_df, parent_df = (
        spark.createDataFrame(keys, "key int")
        for keys in ([(1,), (2,)], [(1,), (None,)])
    )
    assert collect_values(find_orphans(child_df, parent_df, ["key"]), "key") == [2]


@pytest.mark.parametrize(
    "last",
    [
        "amount",
        "place - 450",
        "date_add(DATE '1969-01-01', int(place / 2))",
        "key || 'x'",
    ],
)
def test_distinct_key_count_is_exact(skewed, last):
    keys_df = skewed.select("key", F.expr(last).alias("last"))
    assert count_rows_and_keys(keys_df, keys_df.columns) == (
        900,
        len(set(keys_df.collect())),
    )


def test_footer_rows_are_dropped_per_source(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 5), (1, 90), (1, 91), (2, 4)], "sheet int, row_no int"
    )
    assert collect_rows(drop_footer_rows(df, "sheet", 2)) == [(1, 1), (1, 5)]


def test_headings_are_forward_filled_in_long_sources(spark):
    rows = [
        (1, 1, None),
        (1, 2, "Z"),
        (1, 9000, None),
        (1, 20000, "A"),
        (1, 90000, None),
        (2, 90001, None),
    ]
    df = spark.createDataFrame(rows, "sheet int, row_no int, text string")
    filled_rows = collect_rows(
        forward_fill(df, "sheet", "heading", F.col("text"), "first")
    )
    assert [row[-1] for row in filled_rows] == ["first", "Z", "Z", "A", "A", "first"]


def test_grouping_sets_distinguish_subtotal_from_null_group(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, None), (1, None)], "school int, kind string"
    )
    totals_df = aggregate_grouping_sets(
        df, ["school"], {"kind": ["kind"], "all": []}, F.count("*").alias("n")
    )
    assert collect_rows(totals_df, "grain", "kind", "n") == [
        ("all", None, 3),
        ("kind", "a", 1),
        ("kind", None, 2),
    ]


def test_conform_to_schema_adds_drops_and_casts_columns(spark):
    df = spark.createDataFrame([("x", "7")], "extra string, n string")
    schema = spark.createDataFrame([], "missing date, n int").schema
    assert collect_rows(conform_to_schema(df, schema)) == [(None, 7)]


def test_conform_to_schema_applies_defaults_and_tolerates_invalid_values(spark):
    df = spark.createDataFrame(
        [("7", "7"), ("1,200", "junk"), (None, None)], "paid string, n string"
    )
    schema = spark.createDataFrame(
        [], "fine decimal(9,2), paid decimal(9,2), n int"
    ).schema
    assert collect_rows(
        conform_to_schema(df, with_defaults(schema, {"fine": 0, "paid": 1}))
    ) == [*[(0, 1, None)] * 2, (0, 7, 7)]


def test_skew_aware_running_aggregates_handle_large_and_small_groups(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", 5)
    df = spark.range(40).selectExpr("if(id < 30, NULL, id div 5) AS key", "id")
    numbered_df = ordering.with_skew_aware_running_aggregates(
        df, ["key"], ["id"], among=df, place=running_count()
    )
    assert [position for _, position in collect_rows(numbered_df, "id", "place")] == [
        *range(1, 31),
        *range(1, 6),
        *range(1, 6),
    ]


def test_filter_does_not_recompute_expensive_column(skewed):
    filtered_df = with_columns_no_pushdown(skewed, {"digest": F.md5("key")}).filter(
        "digest > '1' AND digest < 'a'"
    )
    assert get_physical_plan(filtered_df).count("md5(") == 1


def test_day_bitmasks_round_trip_and_match_row_aggregates(spark):
    days = [date(1969, 10, 1) + timedelta(n) for n in range(200)] + [
        date(26, 7, 1),
        date(9999, 12, 31),
    ]
    rows = [(1, day) for day in days * 2] + [(2, day) for day in days[5:150:7]]
    df = spark.createDataFrame(rows, "key int, day date")
    packed_df = day_sets.pack_days(df, ["key"], "day", {"days": F.lit(True)})
    assert collect_rows(
        day_sets.unpack_days(packed_df, "days", "day"), "key", "day"
    ) == collect_rows(df.distinct())

    cutoff_date = F.lit(date(1970, 1, 20))
    actual_df = packed_df.groupBy("key").agg(
        F.min(day_sets.first_day("days")),
        F.max(day_sets.last_day("days")),
        day_sets.count_days(
            day_sets.mask_intersection("days", day_sets.mask_before(cutoff_date))
        ),
    )
    expected_df = (
        df.distinct()
        .groupBy("key")
        .agg(F.min("day"), F.max("day"), F.count_if(F.col("day") < cutoff_date))
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_sessions_end_after_inactivity_gap(spark):
    timestamps = sorted(random.Random(2).choices(range(-3000, 3000), k=300))
    expected_starts = [timestamps[0]]
    for previous_ts, ts in zip(timestamps, timestamps[1:]):
        expected_starts.append(expected_starts[-1] if ts - previous_ts <= 30 else ts)
    events_df = spark.createDataFrame(
        [(1, ts) for ts in timestamps], "key int, second bigint"
    )
    sessions_df = with_session_start(events_df, ["key"], "second", 30)
    assert collect_rows(sessions_df, "second", "session_start") == [
        *zip(timestamps, expected_starts)
    ]


def test_stratified_sample_is_exact_and_deterministic(skewed):
    df = skewed.dropna(subset="key")
    stratum_sizes = Counter(collect_values(df, "key"))
    sample = collect_rows(stratified_sample(df, ["key"], ["place"], 0.1, seed=1))
    assert Counter((row[0], row[-1]) for row in sample) == {
        (key, size): -(-size // 10) for key, size in stratum_sizes.items()
    }
    assert (
        collect_rows(
            stratified_sample(df.repartition(3), ["key"], ["place"], 0.1, seed=1)
        )
        == sample
    )
    assert (
        collect_rows(stratified_sample(df, ["key"], ["place"], 0.1, seed=2)) != sample
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_sample(df, ["key"], ["place"], 2, seed=1)


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    chain_edges = [(n, n + 1) for n in range(120)]
    star_edges = [(1000, n) for n in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (-1, -2), (-2, -1), (500, 500)],
        "a bigint, b bigint",
    )
    members_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    assert collect_values(members_df, "nodes") == [
        [-2, -1],
        list(range(121)),
        list(range(1000, 1200)),
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right, start=1):
            costs.append(
                min(
                    previous_costs[column] + 1,
                    costs[-1] + 1,
                    previous_costs[column - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [2, 1000])
def test_finds_all_pairs_within_max_edit_distance(spark, crowd):
    rng, texts = random.Random(3), set()
    for length in (1, 2, 3, 5, 8, 13, 21, 47):
        base_chars = rng.choices("AB😀É", k=length)
        for _ in range(25):
            chars = list(base_chars)
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(chars) + 1)
                chars[position : position + rng.randrange(2)] = rng.choice(
                    ["", "A", "😀"]
                )
            texts.add("".join(chars))
    df = spark.createDataFrame(
        [(1, text) for text in texts] + [(2, "A"), (1, None)], "block int, text string"
    )
    distances = (
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(texts), 2)
    )
    similar_pairs = find_similar_pairs(df, ["block"], "text", crowd).collect()
    assert sorted((*sorted(row[1:3]), row.distance) for row in similar_pairs) == [
        pair for pair in distances if pair[2] <= 2
    ]


@pytest.mark.parametrize(("how", "n_rows"), [("inner", 150), ("left", 200)])
def test_selective_salted_join_does_not_broadcast_underestimated_inputs(
    spark, how, n_rows
):
    facts_df = spark.range(2).withColumn(
        "key", F.explode(F.sequence(F.lit(1), F.lit(100)))
    )
    lookup_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(75))).alias("key")
    )
    joined_df = joins.selective_salted_join(facts_df, lookup_df, ["key"], ["id"], how)
    assert len(joined_df.collect()) == n_rows
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_connected_components_does_not_broadcast(spark, monkeypatch):
    plans, original_set_down = [], components.set_down
    monkeypatch.setattr(
        components,
        "set_down",
        lambda df: plans.append(get_physical_plan(df)) or original_set_down(df),
    )
    components_df = connected_components(
        spark.range(8).selectExpr("id AS a", "id + 1 AS b")
    )
    assert list(Counter(collect_values(components_df, "component")).values()) == [9]
    assert "Broadcast" not in "".join([*plans, get_physical_plan(components_df)])
