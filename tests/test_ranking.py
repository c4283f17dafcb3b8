import random

import pytest
from pyspark.sql import functions as F

from steplens.analysis.staff import nth_highest_paid
from steplens.operators.ranking import number_rows, get_top_k_per_group, get_top_k_rows
from tests.samples import make_df
from tests.support import assert_rows


@pytest.fixture(scope="module")
def durations(spark):
    values = (10, 20, 30, 40, 50, 50, 60, None)
    return make_df(
        spark,
        "step string, run string, ms int",
        [("A", f"r{n}", value) for n, value in enumerate(values)],
    )


@pytest.mark.parametrize(
    ("direction", "keep_nulls", "expected"),
    [
        ("fastest", False, [(10, 1), (20, 2), (30, 3), (40, 4), (50, 5), (50, 5)]),
        ("fastest", True, [(None, 1), (10, 2), (20, 3), (30, 4), (40, 5)]),
        ("slowest", False, [(60, 1), (50, 2), (50, 2), (40, 4), (30, 5)]),
    ],
)
def test_ties_share_a_rank(durations, direction, keep_nulls, expected):
    assert_rows(
        get_top_k_per_group(
            durations, "step", "ms", [direction], keep_nulls=keep_nulls
        ).select("ms", "rank"),
        expected,
    )


def test_top_k_per_group_keeps_all_tied_rows(spark):
    df = spark.range(30_000).selectExpr("'A' AS step", "greatest(id, 9999) AS ms")
    assert get_top_k_per_group(df, "step", "ms", ["fastest"]).groupBy(
        "rank"
    ).count().collect() == [(1, 10_000)]


def test_top_k_rows_breaks_ties_by_id(durations):
    assert_rows(
        get_top_k_rows(durations, "ms", ["run"], k=2).select(
            "direction", "place", "run"
        ),
        [
            ("slowest", 1, "r6"),
            ("slowest", 2, "r4"),
            ("fastest", 1, "r0"),
            ("fastest", 2, "r1"),
        ],
    )


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    rows = [(rng.choice([0, 0, rng.randrange(50)]), str(i)) for i in range(2_000)]
    numbered_df = number_rows(
        make_df(spark, "pay int, id string", rows), [F.desc("pay"), "id"], "place"
    )
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(expected, start=1)],
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 8


@pytest.mark.parametrize(
    ("salaries", "strict", "expected"),
    [
        ([90, 90, 90, 10], False, ["e2"]),
        ([None, 5, 7, 9], False, ["e1"]),
        ([None, 5], False, ["e0"]),
        ([None, 5], True, []),
    ],
)
def test_nth_highest_paid_counts_rows_not_distinct_salaries(
    spark, salaries, strict, expected
):
    employee_rows = [
        (f"e{i}", "name", "d1", "boss", salary) for i, salary in enumerate(salaries)
    ]
    employees_df = make_df(
        spark, "employees", [*employee_rows, ("boss", "Unlisted", "d9", None, 1_000)]
    )
    actual = nth_highest_paid(
        employees_df,
        make_df(spark, "divisions", [("d1", "Sales", "North")]),
        strict=strict,
    ).collect()
    assert [(row.employee_id, row.manager_name) for row in actual] == [
        (employee_id, "Unlisted") for employee_id in expected
    ]
