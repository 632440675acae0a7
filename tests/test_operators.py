"""Compare the generic operators with brute-force implementations on random data with nulls, ties and a hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.as_of import as_of_join
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.history import scd2_backfill, scd2_snapshot
from ledgerlake.operators.incremental import (
    filter_incremental_rows,
    exclude_existing_rows,
    upsert,
)
from ledgerlake.operators.latest import (
    get_superseded_rows,
    get_latest_per_key,
    build_sort_key,
)
from ledgerlake.operators.previous import with_previous_row
from ledgerlake.operators.ranking import weighted_rank, with_rank
from ledgerlake.operators.running import day_bucket_order, with_running_aggregates
from ledgerlake.sources.scratch import Scratch
from tests.support import assert_same_rows, make_df, sort_rows, collect_rows

KEYS = ["hot", "hot", "hot", "a", "b", "c", "d", None]


def day(offset: int | None) -> datetime | None:
    return (
        None if offset is None else datetime(2026, 3, 1, 2, 30) + timedelta(days=offset)
    )


def nulls_last_key(*values) -> list:
    return [(value is None, value) for value in values]


def test_splits_input_into_latest_and_superseded_rows(spark):
    rng = random.Random(1)
    times = [1, 2, 3] * 9 + [None]
    rows = [
        (rng.choice(KEYS), rng.choice(["x", "y", None]), rng.choice(times))
        for _ in range(200)
    ]
    df = make_df(spark, "key string, value string, time int", rows).repartition(5)
    latest_rows = [
        max(
            (row for row in rows if row[0] == key),
            key=lambda row: nulls_last_key(row[2], row[1]),
        )
        for key in set(KEYS)
    ]

    assert collect_rows(get_latest_per_key(df, ["key"], ["time"])) == sort_rows(
        latest_rows
    )
    assert collect_rows(get_superseded_rows(df, ["key"], ["time"])) == sort_rows(
        (Counter(rows) - Counter(latest_rows)).elements()
    )
    max_per_key_df = df.groupBy("key").agg(
        F.max(build_sort_key(["time", "value"])).alias("row")
    )
    assert collect_rows(
        max_per_key_df.select("key", "row.value", "row.time")
    ) == sort_rows(latest_rows)


def test_finds_previous_row_within_and_across_days(spark):
    rng = random.Random(5)
    events = {
        (rng.choice(KEYS), day(0) + timedelta(hours=rng.randrange(500)))
        for _ in range(300)
    }
    rows = [(*event, rng.choice([1, 2, 3, None])) for event in sort_rows(events)]

    def find_previous_row(key, time) -> tuple:
        return max(
            ((t, value) for k, t, value in rows if k == key and t < time),
            default=(None, None),
        )

    df = make_df(spark, "key string, time timestamp_ntz, value int", rows).repartition(
        5
    )
    result_df = with_previous_row(df, "key", "time", ["time", "value"])
    result_df = result_df.selectExpr(
        "key",
        "time",
        "value",
        "previous.time AS last_time",
        "previous.value AS last_value",
    )
    assert collect_rows(result_df) == sort_rows(
        (*row, *find_previous_row(*row[:2])) for row in rows
    )


def test_ranks_by_descending_amount(spark):
    rng = random.Random(2)
    amounts = [None, 0, 0, "0.01", "-0.01", "999.99", 1000, "1000.01", -1000, "1e25"]
    amounts += rng.choices(range(-5000, 5000), k=30)
    schema = "key string, amount decimal(28,2), weight int"
    input_rows = [
        (rng.choice(KEYS), rng.choice(amounts), rng.randint(1, 3)) for _ in range(300)
    ]
    df = make_df(spark, schema, input_rows)
    rows = collect_rows(df)

    def get_higher_ranked_weights(key, amount) -> list[int]:
        return [
            w
            for k, other, w in rows
            if k == key and nulls_last_key(other) > nulls_last_key(amount)
        ]

    ranked_df = with_rank(df, ["key"], "amount", "rank")
    assert collect_rows(ranked_df) == sort_rows(
        (*row, 1 + len(get_higher_ranked_weights(*row[:2]))) for row in rows
    )

    weighted_df = df.withColumn("rank", weighted_rank(["key"], "amount", "weight"))
    assert collect_rows(weighted_df) == sort_rows(
        (*row, 1 + sum(get_higher_ranked_weights(*row[:2]))) for row in rows
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_totals_accumulate_across_days(spark, strictly_before):
    rng = random.Random(6)
    times = [
        day(0) + timedelta(hours=rng.randrange(300), microseconds=rng.randrange(2))
        for _ in range(400)
    ]
    rows = [(rng.choice(KEYS), time, rng.randrange(1, 9)) for time in times]

    def compute_running_total(key, time) -> int | None:
        return (
            sum(
                n
                for k, t, n in rows
                if k == key and (t < time or t == time and not strictly_before)
            )
            or None
        )

    df = make_df(spark, "key string, time timestamp_ntz, n int", rows)
    result_df = with_running_aggregates(
        df, ["key"], day_bucket_order("time"), {"n": F.sum}, strictly_before
    )
    assert collect_rows(result_df) == sort_rows(
        (key, time, compute_running_total(key, time)) for key, time, _ in rows
    )


def test_scd2_backfill_and_as_of_join_handle_hot_key_with_100k_versions(spark):
    time_expr = "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, int(id) * 7)"
    ledger_df = spark.range(200_000).selectExpr(
        "'hot' AS key", "id DIV 2 AS score", "id", f"{time_expr} AS time"
    )
    history_df = scd2_backfill(
        ledger_df, "key", ["key", "score"], ["score"], ["id"], "time"
    )
    history_df = Scratch(spark, "test").keep(history_df)
    duration_counts_df = history_df.groupBy(F.expr("valid_to - valid_from")).count()
    assert collect_rows(duration_counts_df) == [
        (None, 1),
        (timedelta(minutes=14), 99_999),
    ]
    assert (
        as_of_join(ledger_df, history_df, "key", "time", ["score"])
        .filter("version.score = score")
        .count()
        == 200_000
    )


@pytest.mark.parametrize("seed", [7, 1000])
def test_as_of_join_selects_latest_version_valid_at_event_time(spark, seed):
    rng = random.Random(seed)
    starts = {(rng.choice(KEYS[:-2]), rng.randrange(100)) for _ in range(90)}

    def generate_valid_to(start: int) -> datetime | None:
        return rng.choices(
            [day(start + rng.randint(-1, 4)), day(start + 25), None], [20, 3, 1]
        )[0]

    history = [
        (key, day(start), generate_valid_to(start), start)
        for key, start in sorted(starts)
    ]
    events = [(key, day(offset)) for key in KEYS for offset in [None, *range(-1, 130)]]

    def find_version(key, time) -> int | None:
        candidates = [
            (end, number)
            for k, start, end, number in history
            if k == key and time and start <= time
        ]
        valid_versions = [number for end, number in candidates if not end or time < end]
        return max(valid_versions, default=None)

    joined_df = as_of_join(
        make_df(spark, "key string, time timestamp_ntz", events),
        make_df(
            spark,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, number int",
            history,
        ),
        "key",
        "time",
        ["number"],
    )
    expected = sort_rows((*event, find_version(*event)) for event in events)
    assert collect_rows(joined_df.select("key", "time", "version.number")) == expected


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = [f"n{number:03}" for number in range(400)]
    random.Random(3).shuffle(nodes)
    chain, star, ring, (isolated_node,) = (
        nodes[:250],
        nodes[250:380],
        nodes[380:399],
        nodes[399:],
    )
    edges = [*zip(chain, chain[1:]), *[(max(star), node) for node in star]]
    edges += [*zip(ring, ring[1:] + ring[:1]), (isolated_node, isolated_node)]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert collect_rows(
        connected_components(make_df(spark, "one string, other string", edges * 2))
    ) == sort_rows(expected)


def test_scd2_backfill_matches_sequential_snapshots(spark, warehouse):
    rng = random.Random(4)
    rows = [
        (
            *map(rng.choice, (KEYS[:-1], "xy", [1, 2, None])),
            run * 2 + rng.randrange(6),
            day(run),
        )
        for run in range(5)
        for _ in range(12)
    ]
    ledger_df = make_df(
        spark, "key string, name string, score int, time int, run timestamp_ntz", rows
    )
    history = warehouse.history
    for run in range(5):
        loaded_df = make_df(spark, ledger_df.schema, rows[: 12 * (run + 1)]).drop("run")
        current_df = get_latest_per_key(loaded_df, ["key"], ["time"]).drop("time")
        history.replace(
            scd2_snapshot(
                history.read_if_exists(), current_df, "key", ["score"], day(run)
            )
        )

    assert history.read().count() > 5
    assert_same_rows(
        scd2_backfill(
            ledger_df, "key", ["key", "name", "score"], ["score"], ["time"], "run"
        ),
        history.read(),
    )
    assert_same_rows(
        scd2_snapshot(history.read(), current_df, "key", ["score"], day(9)),
        history.read(),
    )


def test_watermark_is_exclusive(spark):
    times = [datetime(1900, 1, 1), day(0), day(1), day(2), None]
    source_df = make_df(spark, "loaded_at timestamp_ntz", [(time,) for time in times])
    assert collect_rows(
        filter_incremental_rows(
            source_df, make_df(spark, source_df.schema, [(day(0),), (day(1),)])
        )
    ) == [(day(2),)]
    assert collect_rows(filter_incremental_rows(source_df, source_df.limit(0))) == [
        (day(0),),
        (day(1),),
        (day(2),),
    ]
    assert filter_incremental_rows(source_df, None).count() == len(times)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target_df = make_df(
        spark, "key string, value int", [("kept", 1), ("replaced", 2), ("same", None)]
    )
    updates_df = make_df(
        spark, target_df.schema, [("replaced", None), ("added", 3), ("same", None)]
    )
    merged_df = upsert(target_df, updates_df, ["key"])
    assert collect_rows(merged_df) == [
        ("added", 3),
        ("kept", 1),
        ("replaced", None),
        ("same", None),
    ]
    assert_same_rows(upsert(merged_df, updates_df, ["key"]), merged_df)
    assert collect_rows(exclude_existing_rows(updates_df, target_df)) == [
        ("added", 3),
        ("replaced", None),
    ]


def test_upsert_rejects_duplicate_keys_in_updates(spark):
    target_df = make_df(spark, "key string, value int", [("a", 1)])
    with pytest.raises(Exception, match="repeats the key a"):
        collect_rows(
            upsert(
                target_df,
                make_df(spark, target_df.schema, [("a", 2), ("a", 3)]),
                ["key"],
            )
        )
