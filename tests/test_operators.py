"""Tests that compare the skew-safe operators with brute-force reference implementations."""

import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tenura.history.erasure import mark_erased_rows
from tenura.operators.in_place import (
    BITMAP_SLOTS,
    deduplicate_with_bitmap,
    latest_in_place,
)
from tenura.operators.joins import null_safe_join, salted_join
from tenura.operators.ranking import GROUP_LIMIT_SETTING, latest_per_key, top_per_group
from tenura.operators.relations import local_table
from tenura.operators.running import with_running_total
from tenura.operators.timelines import Timeline, collapse_runs, with_next_event_time
from tenura.storage.scratch import materialize
from tenura.storage.tables import UpsertTable
from tests.builders import START
from tests.compare import physical_plan, values

SCHEMA = "key string, time timestamp, serial bigint, state int"


def generate_state_histories(seed):
    """Return sorted rows for a frequently changing key, a rarely changing key, a single-timestamp key and small keys."""
    rng, rows = random.Random(seed), []
    for serial in rng.sample(range(-500, 5000), 900):
        key = rng.choice(["flicker", "steady", "instant", f"small{rng.randrange(60)}"])
        time = START + timedelta(seconds=0 if key == "instant" else rng.randrange(40))
        state = (
            rng.choice([0, 1, None]) if key == "flicker" or rng.random() < 0.02 else 0
        )
        rows.append((key, time, serial, state))
    return sorted(rows)


@pytest.fixture(
    params=[(1, 8), (2, 40), (3, 10_000)],
    ids=["tiny chunks", "small chunks", "no cuts"],
)
def history(request, spark):
    seed, chunk_rows = request.param
    rows = generate_state_histories(seed)
    df = local_table(spark, rows, SCHEMA)
    timeline = Timeline.measure(df, "key", "time", "serial", chunk_rows)
    assert bool(timeline.hot_keys) == (chunk_rows < len(rows))
    return rows, df, timeline


def test_collapse_runs_is_independent_of_duplicates_and_chunk_boundaries(history):
    rows, df, timeline = history
    runs = [list(run) for _, run in groupby(rows, key=lambda row: (row[0], row[3]))]
    expected = [
        (
            run[0][2],
            len(run),
            next_run[0][2] if next_run and next_run[0][0] == run[0][0] else None,
        )
        for run, next_run in zip(runs, [*runs[1:], None], strict=True)
    ]
    result_df = collapse_runs(
        df.union(df.filter("serial % 3 = 0")), timeline, ["state"]
    )
    assert values(
        result_df.selectExpr("serial", "run_rows", "next_run.serial AS next")
    ) == sorted(expected)


def test_next_event_time_is_independent_of_chunk_boundaries(history):
    rows, df, timeline = history
    expected = [
        (
            serial,
            min(
                (
                    ts
                    for k, ts, _, state in rows
                    if k == key and state == 1 and ts >= time
                ),
                default=None,
            ),
        )
        for key, time, serial, _ in rows
    ]
    result_df = with_next_event_time(df, timeline, F.col("state") == 1, "next")
    assert values(result_df, "serial", "next") == sorted(expected)


def test_runs_are_merged_across_single_row_chunks(spark):
    rows = [
        ("hot", START, serial, state)
        for serial, state in enumerate([0, 0, 1, 1, 1, None, None, 0])
    ]
    boundaries = tuple(
        (int(START.timestamp()) * 10**6, serial) for serial in range(len(rows))
    )
    timeline = replace(
        Timeline("key", "time", "serial"), hot_keys=("hot",), cuts=boundaries
    )
    runs_df = collapse_runs(local_table(spark, rows, SCHEMA), timeline, ["state"])
    assert values(runs_df, "serial", "run_rows") == [(0, 2), (2, 3), (5, 2), (7, 1)]


def test_hot_key_with_identical_timestamps_is_chunked_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id div 5)) AS key",
        "timestamp_seconds(0) AS time",
        "id AS serial",
    )
    timeline = Timeline.measure(df, "key", "time", "serial", chunk_rows=1_000)
    assert timeline.hot_keys == ("hot",)
    chunk_sizes = Counter(
        values(df.filter(timeline.is_hot()).select(timeline.chunk().alias("chunk")))
    )
    assert max(chunk_sizes.values()) < 3_000


def test_running_totals_accumulate_across_buckets(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["a", None]), position, rng.randrange(5))
        for position in rng.sample(range(1000), 200)
    ]
    df = local_table(spark, rows, "key string, position int, weight int")
    result_df = with_running_total(
        df, ["key"], ["position"], F.expr("position div 70"), F.col("weight")
    )
    assert values(result_df, "position", "weight_before", "group_weight") == sorted(
        (
            position,
            sum(w for k, p, w in rows if k == key and p < position),
            sum(w for k, _, w in rows if k == key),
        )
        for key, position, _ in rows
    )


@pytest.mark.parametrize("longest_short_list", ["1000", "2"])
def test_returns_top_n_rows_per_group(spark, configure, longest_short_list):
    configure({GROUP_LIMIT_SETTING: longest_short_list})
    df = spark.range(100, numPartitions=7).selectExpr("nullif(id % 2, 0) AS key", "id")
    result_df = top_per_group(df, ["key"], [F.desc("id")], 3, "place")
    assert values(result_df) == [
        (1, 95, 3),
        (1, 97, 2),
        (1, 99, 1),
        (None, 94, 3),
        (None, 96, 2),
        (None, 98, 1),
    ]


def test_latest_per_key_applies_partial_group_limit_before_shuffle(spark):
    plan = physical_plan(
        latest_per_key(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        )
    )
    assert "row_number(), 1, Partial" in plan.split("Exchange")[1]


def test_in_place_operators_handle_duplicates_and_bitmap_collisions(spark):
    rng = random.Random(3)
    rows = [
        ("no serial", None, None, 0),
        ("limits", 1, -(2**63), 0),
        ("limits", 1, 2**63 - 1, 0),
    ]
    for i in range(-600, 600):
        for serial in [i, i + BITMAP_SLOTS][: rng.choice([1, 1, 1, 2])]:
            row = (
                rng.choice([None, "hot", *map(str, range(300))]),
                rng.choice([None, 0, 1, 2]),
                serial,
                i,
            )
            rows += [row] * rng.choices([1, 2, 3, 4], [300, 30 * (i < 0), 1, 1])[0]
    df = local_table(spark, rows, "key string, time int, serial bigint, state int")
    expected_latest = values(latest_per_key(df, ["key"], ["time", "serial"]))
    assert values(latest_in_place(df, ["key"], ["time", "serial"])) == expected_latest
    assert Counter(values(deduplicate_with_bitmap(df, "serial"))) == Counter(set(rows))


def test_collapse_runs_scans_once_and_deduplicates_hot_key_before_shuffle(spark):
    df = spark.range(3000).selectExpr(
        "'hot' AS key", "timestamp_seconds(0) AS time", "greatest(id, 1000) AS serial"
    )
    df = materialize(df.withColumn("state", F.lit(1)), "test")
    runs_df = collapse_runs(
        df, Timeline.measure(df, "key", "time", "serial", chunk_rows=100), ["state"]
    )
    plan = physical_plan(runs_df)
    assert (
        plan.count("FileScan") == 1
        and "HashAggregate" in plan.rpartition("Exchange")[2]
    )
    assert values(runs_df, "run_rows") == [(2000,)]


@pytest.fixture
def small_partitions(configure):
    """Scale AQE skew join handling down to test data and disable the forced split set by `create_session`."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


@pytest.fixture(params=["'hot'", "NULL"])
def skewed(request, spark, small_partitions):
    df = spark.range(200_000, numPartitions=8)
    return df.selectExpr(
        f"if(id % 10 > 0, {request.param}, string(id)) AS customerid", "id"
    )


def get_total_and_skew_flag(df, column):
    total_df = df.agg(F.sum(column))
    return total_df.collect()[0][0], "skew=true" in physical_plan(total_df)


def test_skew_join_splits_hot_key_when_joining_its_own_aggregate(skewed):
    joined_df = null_safe_join(
        skewed, skewed.groupBy("customerid").count(), ["customerid"]
    )
    assert get_total_and_skew_flag(joined_df, F.col("count") + F.col("id")) == (
        180_000**2 + 20_000 + sum(range(200_000)),
        True,
    )


def test_skew_join_splits_hot_key_when_marking_erased_rows(spark, skewed):
    marked_df = mark_erased_rows(
        skewed, local_table(spark, [("10",), ("20",)], "customerid string")
    )
    assert get_total_and_skew_flag(marked_df.filter("erased_id IS NULL"), "id") == (
        sum(range(200_000)) - 30,
        True,
    )


def test_skew_join_splits_hot_key_when_merging_upsert_batches(spark, skewed, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["customerid"])
    table.merge(skewed)
    table.merge(local_table(spark, [("10", 0)], "customerid string, id bigint"))
    assert get_total_and_skew_flag(table.read(), "id") == (
        sum(range(200_000)) - 10,
        True,
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    lookup_df = local_table(
        spark, [("hot", 1), ("10", 1)], "customerid string, known int"
    )
    joined_df = salted_join(
        skewed.withColumn("_salt", F.lit("mine")), lookup_df, ["customerid"], ["id"]
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("_salt"), F.count("known"))
        .collect()
    )
    assert (
        max(size for _, size, _ in partition_counts) < 40_000
        and sum(size for _, size, _ in partition_counts) == 200_000
    )
    assert (
        sum(matches for _, _, matches in partition_counts)
        == skewed.filter("customerid IN ('hot', '10')").count()
    )
