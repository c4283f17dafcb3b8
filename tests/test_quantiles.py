import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from steplens.operators.quantiles import compute_distribution
from tests.samples import make_df

PERCENTILES = (0, 1, 10, 50, 90, 99, 100)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    samplers = [
        lambda: rng.randrange(-3, 4),
        lambda: int(rng.lognormvariate(8, 3)),
        lambda: rng.choice([0, 0, 0, rng.randrange(10**12)]),
        lambda: rng.randrange(-(2**63), 2**63),
    ]
    samples = {
        f"{i}-{size}": [sampler() for _ in range(size)]
        for i, sampler in enumerate(samplers)
        for size in range(1, 42)
    }
    return samples | {None: [samplers[1]() for _ in range(3_000)]}


def check(rows, groups):
    assert {row.name for row in rows} == set(groups)
    for row in rows:
        values = sorted(groups[row.name])
        assert (row["count"], row["min"], row["max"]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.mean == pytest.approx(sum(values) / len(values))
        for percent in PERCENTILES:
            position = Fraction(percent * (len(values) - 1), 100)
            low = values[math.floor(position)]
            high = values[math.ceil(position)]
            interpolated = low + (high - low) * (position % 1)
            assert row[f"percentile{percent}"] == float(interpolated)
            assert row[f"ceil{percent}"] == math.ceil(interpolated)
            assert (
                row[f"nearest{percent}"]
                == values[max(0, math.ceil(Fraction(percent * len(values), 100)) - 1)]
            )


@pytest.mark.parametrize("few_groups", [False, True])
def test_percentiles_are_exact(spark, groups, few_groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("only null", None)]
    values_df = make_df(spark, "name string, value bigint", rows).repartition(5)
    check(
        compute_distribution(
            values_df, ["name"], "value", PERCENTILES, few_groups=few_groups
        ).collect(),
        groups,
    )


def test_weights_are_equivalent_to_repeated_rows(spark, groups):
    rows = [
        (name, *value_count)
        for name, values in groups.items()
        for value_count in Counter(values).items()
    ]
    counts_df = make_df(spark, "name string, value bigint, times bigint", rows)
    check(
        compute_distribution(
            counts_df, ["name"], "value", PERCENTILES, weight="times"
        ).collect(),
        groups,
    )


def test_ungrouped_percentiles_match_known_values(spark):
    values_df = make_df(
        spark, "value int", [(value,) for value in (10, 20, 30, 40, 50, 50, 60, None)]
    )
    (row,) = compute_distribution(values_df, [], "value").collect()
    assert (row.percentile10, row.percentile50, row.percentile90) == (16.0, 40.0, 54.0)


def test_rejects_fractional_percentiles(spark):
    with pytest.raises(ValueError, match="whole numbers"):
        compute_distribution(spark.range(1), [], "id", [0.5])
