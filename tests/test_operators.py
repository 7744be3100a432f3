"""Tests of generic operators against brute-force results, with null keys, ties and one hot key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkflow.operators import checks, joins, ranking, timeline
from linkflow.operators.components import connected_components
from linkflow.operators.inversions import count_inversions
from linkflow.operators.running import compute_running_aggregates, with_running_totals
from tests.compare import collect_sorted_rows
from tests.samples import create_df

WINDOW = 5


def events(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "cold", None]),
            rng.choice([0, None, *range(-70, 70)]),
            number,
        )
        for number in range(150)
    ]


LEFT_ROWS = events(1)
RIGHT_ROWS = [(key, at_us, number // 6) for key, at_us, number in events(2)] + [
    ("hot", 0, 7)
] * 50


def partners(key, at_us) -> list[tuple[int, int]]:
    candidates = [
        row[1:] for row in RIGHT_ROWS if row[0] == key and None not in (at_us, row[1])
    ]
    return sorted(
        (abs(at_us - right_us), right_id)
        for right_us, right_id in candidates
        if abs(at_us - right_us) <= WINDOW
    )


@pytest.fixture(scope="module")
def left(spark):
    return create_df(spark, LEFT_ROWS, key="string", at_us="bigint", number="bigint")


@pytest.fixture(scope="module")
def right(spark):
    return create_df(spark, RIGHT_ROWS, key="string", at_us="bigint", other="bigint")


def test_nearest_picks_smallest_gap_and_breaks_ties_by_id(left, right):
    result_df = timeline.nearest(left, right, ["key"], WINDOW, "other")
    expected = [
        (n, *candidates[0], len(candidates))
        for key, at_us, n in LEFT_ROWS
        if (candidates := partners(key, at_us))
    ]
    assert (
        collect_sorted_rows(result_df, "number", "gap_us", "other", "candidates")
        == expected
    )


def test_pairs_within_returns_each_pair_once_and_skips_null_keys(left, right):
    result_df = timeline.pairs_within(left, right, ["key"], WINDOW, "other")
    expected = [
        (n, *candidate)
        for key, at_us, n in LEFT_ROWS
        if key
        for candidate in partners(key, at_us)
    ]
    assert collect_sorted_rows(result_df, "number", "gap_us", "other") == expected


def test_count_distinct_within_counts_each_id_once(left, right):
    result_df = timeline.count_distinct_within(left, right, ["key"], WINDOW, "other")
    expected = [
        (n, len({right_id for _, right_id in partners(key, at_us)}))
        for key, at_us, n in LEFT_ROWS
        if at_us is not None
    ]
    assert collect_sorted_rows(result_df, "number", "partners") == expected


def test_running_totals_carry_across_time_slices(left, right):
    result_df = with_running_totals(
        left.dropna(subset="at_us"), right, ["key"], slice_width=7
    )
    timestamped_rows = [row for row in RIGHT_ROWS if row[1] is not None]
    expected = [
        (
            n,
            sum(
                row[2] for row in timestamped_rows if row[0] == key and row[1] <= at_us
            ),
        )
        for key, at_us, n in LEFT_ROWS
        if at_us is not None
    ]
    assert collect_sorted_rows(result_df, "number", "other") == expected


def test_running_aggregates_exclude_current_timestamp(right):
    result_df = compute_running_aggregates(
        right, ["key"], {"other": F.max}, slice_width=7
    ).where("key = 'hot'")
    hot_rows = [row[1:] for row in RIGHT_ROWS if row[0] == "hot" and row[1] is not None]
    expected = {
        (at_us, max((n for event_us, n in hot_rows if event_us < at_us), default=None))
        for at_us, _ in hot_rows
    }
    assert collect_sorted_rows(result_df, "at_us", "other_before") == sorted(expected)


@pytest.mark.parametrize("task_rows", [10, 60, 1000])
def test_row_numbers_are_independent_of_partitioning(with_task_rows, task_rows):
    df = create_df(
        with_task_rows(task_rows),
        RIGHT_ROWS,
        key="string",
        at_us="bigint",
        other="bigint",
    )
    result_df = ranking.with_row_number(df, ["key"], [F.desc("other")], size="rows")
    expected = Counter()
    for key in {row[0] for row in RIGHT_ROWS}:
        group = sorted((row[2] for row in RIGHT_ROWS if row[0] == key), reverse=True)
        expected.update(
            (key, right_id, position, len(group))
            for position, right_id in enumerate(group, 1)
        )
    assert (
        Counter(collect_sorted_rows(result_df, "key", "other", "position", "rows"))
        == expected
    )


def test_anti_join_is_null_safe(spark):
    df = create_df(spark, [(1,), (2,), (None,)], key="int")
    assert collect_sorted_rows(joins.anti_join(df, df.where("key = 2"), ["key"])) == [
        (1,),
        (None,),
    ]
    assert collect_sorted_rows(
        joins.anti_join(df, df.where("NOT key <=> 1"), ["key"])
    ) == [(1,)]


@pytest.mark.parametrize("task_rows", [1_000, 5], ids=["in one task", "by contraction"])
def test_connected_components_handle_chain_and_star_graphs(with_task_rows, task_rows):
    spark = with_task_rows(task_rows)
    chain = [(node, node + 1) for node in range(60)]
    star = [(100, node) for node in range(101, 160)] * 2
    edges_df = create_df(
        spark, [*chain, *star, (200, 200), (-1, -2)], a="bigint", b="bigint"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(F.collect_set("node"))
    )
    actual = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert actual == [[-2, -1], list(range(61)), list(range(100, 160))]


def test_pairs_within_spreads_hot_key_at_one_timestamp_across_partitions(
    with_task_rows,
):
    rows = [("hot", 0, number) for number in range(60)] + [
        ("cold", 0, 60),
        (None, 0, 61),
    ]
    left_df = create_df(
        with_task_rows(100), rows, key="string", at_us="bigint", left_id="bigint"
    )
    right_df = left_df.withColumnRenamed("left_id", "right_id")
    pairs_df = timeline.pairs_within(left_df, right_df, ["key"], WINDOW, "right_id")
    actual = collect_sorted_rows(
        pairs_df, "left_id", "right_id", F.spark_partition_id()
    )
    assert [row[:2] for row in actual] == [
        (a, b) for a in range(60) for b in range(60)
    ] + [(60, 60)]
    assert max(Counter(row[2] for row in actual).values()) < 600


@pytest.mark.parametrize("task_rows", [1_000, 9], ids=["whole", "in strips"])
def test_count_inversions_matches_brute_force(with_task_rows, task_rows):
    rng = random.Random(3)
    coordinates = {
        (rng.choice("aaab"), rng.randrange(15), rng.randrange(15)) for _ in range(120)
    }
    points = [(*coordinate, rng.randrange(4)) for coordinate in sorted(coordinates)]

    def sum_inversion_weights(key: str, x: int, y: int, direction: int) -> int:
        return sum(
            w
            for k, a, b, w in points
            if k == key and direction * (a - x) > 0 > direction * (b - y)
        )

    points_df = create_df(
        with_task_rows(task_rows), points, key="string", x="int", y="int", w="bigint"
    )
    expected = [
        (
            *point[:3],
            sum_inversion_weights(*point[:3], -1),
            sum_inversion_weights(*point[:3], 1),
        )
        for point in points
    ]
    assert (
        collect_sorted_rows(count_inversions(points_df, ["key"], "x", "y", ["w"]))
        == expected
    )


def test_checks_detect_duplicate_keys_and_row_or_schema_mismatches(spark):
    df = create_df(spark, [(1,), (None,), (None,)], key="int")
    checks.require_same_rows(df, df.repartition(2), "copy")
    with pytest.raises(checks.DataQualityError, match="1 rows differ"):
        checks.require_same_rows(df, df.distinct(), "copy")
    with pytest.raises(checks.DataQualityError, match="columns differ"):
        checks.require_same_rows(df, df.selectExpr("bigint(key)"), "copy")
    with pytest.raises(checks.DataQualityError, match="must be unique"):
        checks.require_unique(df, ["key"], "keys")
