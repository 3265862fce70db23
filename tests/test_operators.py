"""Test the generic operators against brute-force reference implementations on skewed random data."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from weirflow.operators import running, skew
from weirflow.operators.chains import resolve_chain_origins
from weirflow.operators.expectations import Expectation, apply_expectations
from weirflow.operators.interval_join import (
    Interval,
    count_matches,
    interval_join,
    join_latest_match,
    prune_redundant_rows,
)
from weirflow.operators.lookup import lookup
from weirflow.operators.packing import BatchLimits, batch_spans, pack_batches

SKEWED_KEYS = ["hot"] * 6 + [None] * 3 + ["a", "b", "c"]


@pytest.fixture
def rng():
    return random.Random(7)


def test_only_hot_keys_are_split_into_balanced_ranges(spark):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )

    split_points = skew.find_skew_split_points(df, ["key"], ["id"])

    range_id = skew.range_number([skew.group_hash(["key"]), F.col("id")], split_points)
    range_counts = collect_sorted_rows(
        df.filter(skew.is_hot_key(["key"], split_points))
        .groupBy("key", range_id.alias("piece"))
        .count()
    )
    assert {key for key, _, _ in range_counts} == {-1}
    assert max(size for _, _, size in range_counts) < 30_000 / 8


def test_running_aggregates_are_correct_across_split_points(spark, rng):
    rows = [
        (rng.choice(SKEWED_KEYS), order * 7 - 500, rng.choice([None, *range(-5, 9)]))
        for order in range(200)
    ]
    value = F.col("value")
    first_stage = {
        "n": running.running_count(),
        "sum": running.running_sum(value),
        "max": running.max_before(value),
    }
    second_stage = {"next_null": running.min_after(F.when(value.isNull(), F.col("n")))}

    df = create_df(
        spark, "key string, position bigint, value bigint", rng.sample(rows, len(rows))
    )
    result_df = running.with_running_aggregates(
        df, ["key"], ["position"], first_stage, second_stage
    )

    expected = set()
    for key in set(SKEWED_KEYS):
        group = [row for row in rows if row[0] == key]
        values = [row[2] for row in group]
        for index, row in enumerate(group):
            preceding, inclusive = (
                [v for v in values[:end] if v is not None] for end in (index, index + 1)
            )
            next_null = next(
                (n + 1 for n in range(index + 1, len(group)) if values[n] is None), None
            )
            expected.add(
                (
                    *row,
                    index + 1,
                    sum(inclusive) if inclusive else None,
                    max(preceding, default=None),
                    next_null,
                )
            )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)
    assert "_carried" in get_physical_plan(result_df)


class TestLookup:
    @pytest.fixture
    def joined(self, spark, rng):
        keys = [rng.choice([1] * 6 + [None] * 3 + [2, 3, 404]) for _ in range(300)]
        names = {1: "one", 2: None, 3: "three", 4: "unused"}
        df = create_df(
            spark,
            "key bigint, place int",
            [(key, index % 50) for index, key in enumerate(keys)],
        )
        lookup_df = create_df(spark, "key int, name string", names.items())

        def check_lookup_and_get_plan():
            result_df = lookup(df, lookup_df, ["key"])
            assert Counter(collect_sorted_rows(result_df)) == Counter(
                (key, n % 50, names.get(key)) for n, key in enumerate(keys)
            )
            return get_physical_plan(result_df)

        return check_lookup_and_get_plan

    def test_small_lookup_table_is_broadcast(self, joined):
        assert "BroadcastHashJoin" in joined()

    @pytest.mark.usefixtures("without_broadcasts")
    def test_large_lookup_table_uses_salted_join(self, joined):
        plan = joined()
        assert "Broadcast" not in plan
        assert "_salt" in plan


@pytest.mark.parametrize(("before", "after"), [(30, 30), (0, 45), (0, 0)])
def test_interval_operators_match_brute_force_join(spark, rng, before, after):
    def generate_rows(count):
        timestamps = [
            None,
            *(
                timestamp_at(step * 15 + jitter)
                for step in range(-12, 12)
                for jitter in (0, 1e-6)
            ),
        ]
        return [
            (rng.choice(SKEWED_KEYS), rng.choice(timestamps), index % 40)
            for index in range(count)
        ]

    def find_matches(row):
        candidates = [
            right_row
            for right_row in right_rows
            if row[0] and row[1] and right_row[1] and right_row[0] == row[0]
        ]
        return [
            right_row[1:]
            for right_row in candidates
            if -before <= (right_row[1] - row[1]).total_seconds() <= after
        ]

    left_rows = generate_rows(60) * 2
    right_rows = generate_rows(120)
    left_df = create_df(spark, "key string, left_ts timestamp, left_no int", left_rows)
    right_df = create_df(
        spark, "key string, right_ts timestamp, right_no int", right_rows
    )
    interval = Interval("key", "left_ts", "right_ts", before, after)
    unmatched = (None, None)

    expected_pairs = Counter(
        row + match for row in left_rows for match in find_matches(row) or [unmatched]
    )
    assert (
        Counter(collect_sorted_rows(interval_join(left_df, right_df, interval)))
        == expected_pairs
    )
    expected_counts = Counter((*row, len(find_matches(row))) for row in left_rows)
    assert (
        Counter(
            collect_sorted_rows(count_matches(left_df, right_df, {"matches": interval}))
        )
        == expected_counts
    )
    expected_latest = Counter(
        row + max(find_matches(row), default=unmatched) for row in left_rows
    )
    assert (
        Counter(
            collect_sorted_rows(
                join_latest_match(left_df, right_df, interval, ["right_no"])
            )
        )
        == expected_latest
    )
    matched_df = interval_join(
        left_df, prune_redundant_rows(right_df, interval, []), interval, "inner"
    ).select(*left_df.columns)
    assert set(collect_sorted_rows(matched_df)) == {
        row for row in left_rows if find_matches(row)
    }


def pack_batches_sequentially(records, limits):
    """Greedily pack ``(order, size, arrival in microseconds)`` records into batches."""
    batches = []
    for record in records:
        batch = batches[-1] if batches else None
        fits = (
            batch
            and len(batch) < limits.max_records
            and sum(r[1] for r in batch) + record[1] <= limits.max_bytes
        )
        if fits and (
            limits.max_delay_ms is None
            or record[2] - batch[0][2] < limits.max_delay_ms * 1000
        ):
            batch.append(record)
        else:
            batches.append([record])
    return batches


@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 5).map(lambda n: n * 500))),
    st.integers(1, 6),
)
def test_batch_boundaries_match_greedy_packing(records, max_records):
    limits = BatchLimits(max_records, max_bytes=25, max_delay_ms=1)
    sizes, arrivals = np.array(records, dtype=np.int64).reshape(-1, 2).T

    spans = batch_spans(limits.ends(sizes, arrivals), 0, len(records))

    batches = pack_batches_sequentially(
        [(index, *record) for index, record in enumerate(records)], limits
    )
    assert list(spans) == [(batch[0][0], batch[-1][0] + 1) for batch in batches]


@pytest.mark.parametrize(
    "limits",
    [BatchLimits(5, 100, 10), BatchLimits(3, 1_000, None), BatchLimits(7, 1_000, None)],
)
def test_blockwise_packing_matches_sequential_packing(spark, rng, limits):
    sizes = [1, 10, 30, 101]
    records = [
        (rng.choice("aaaab"), seq, rng.choice(sizes), seq * 900 + rng.randrange(9000))
        for seq in range(300)
    ]
    records.append(("alone", 0, 5, 0))
    rows = [
        (slot, seq, size, timestamp_at(arrival / 1e6))
        for slot, seq, size, arrival in records
    ]
    df = create_df(
        spark, "slot string, seq bigint, size bigint, arrival timestamp", rows
    )

    batches_df = pack_batches(
        df, "slot", "seq", "size", "arrival", limits, block_rows=7
    )

    assert collect_sorted_rows(batches_df) == [
        (
            slot,
            batch_number,
            batch[0][0],
            batch[-1][0],
            len(batch),
            sum(record[1] for record in batch),
        )
        for slot, slot_records in groupby(sorted(records), key=lambda record: record[0])
        for batch_number, batch in enumerate(
            pack_batches_sequentially([record[1:] for record in slot_records], limits),
            1,
        )
    ]


def test_chains_resolve_to_their_origin(spark):
    edges = [(node, node - 1 if node else None, f"key{node}") for node in range(19)] + [
        (100, None, "alone")
    ]

    resolved_df = resolve_chain_origins(
        create_df(spark, "node int, parent int, origin string", edges)
    )

    assert collect_sorted_rows(resolved_df) == [
        (node, "key0", node + 1) for node in range(19)
    ] + [(100, "alone", 1)]


def test_expectations_count_null_as_failure_and_filter_only_on_drop_rules(spark):
    df = create_df(
        spark, "id int, amount int", [(1, 5), (2, -1), (3, None), (None, -1)]
    )
    expectations = [
        Expectation("has_id", "id IS NOT NULL", "drop"),
        Expectation("not_negative", "amount >= 0"),
    ]
    observation = Observation()

    assert collect_sorted_rows(
        apply_expectations(df, expectations, observation).select("id")
    ) == [(1,), (2,), (3,)]
    assert observation.get == {"rows_checked": 4, "has_id": 1, "not_negative": 3}


@pytest.mark.parametrize(
    "build",
    [
        lambda: Expectation("rule", "true", "ignore"),
        lambda: Interval("key", "left", "right", -1, 0),
        lambda: BatchLimits(max_records=501),
        lambda: BatchLimits(max_bytes=0),
        lambda: BatchLimits(max_delay_ms=0),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_lookup_and_latest_match_join_support_map_columns(spark):
    df = create_df(
        spark,
        "key string, time timestamp, notes map<string,int>",
        [("hot", timestamp_at(0), {"a": 1})] * 20,
    )
    lookup_df = create_df(
        spark, "key string, seen timestamp", [("hot", timestamp_at(0))]
    )

    enriched_df = lookup(df, lookup_df, ["key"])
    matched_df = join_latest_match(
        df, lookup_df, Interval("key", "time", "seen", 0, 0), []
    )

    assert (
        collect_sorted_rows(enriched_df)
        == collect_sorted_rows(matched_df)
        == [("hot", timestamp_at(0), [("a", 1)], timestamp_at(0))] * 20
    )
