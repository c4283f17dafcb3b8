"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Among all sampling rates that give each source its target word count, those closest in relative entropy to sampling
every document once are ``min(max_copies, exp(tilt * size))``, with one dual variable ``tilt`` per source. Newton's
method solves for the tilts from corpus aggregates, and the rates are then rounded to integer copy counts. The
iteration state has one row per source, and no step collects a source's documents in one place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steplens.llm.documents import text_or_empty, word_count
from steplens.operators.joins import lookup
from steplens.operators.ranking import number_rows
from steplens.sources.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_PRIORITY_BITS = 40
_BITS_PER_PASS = 10
_RESULT_COLUMNS = ("size", "source_size", "target", "rate", "copies", "taken")


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``pattern`` over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "place")
        weights = F.array(*(F.lit(float(weight)) for weight in pattern))
        return numbered.withColumn(
            "weight", weights[((F.col("place") - 1) % len(pattern)).cast("int")]
        )

    return assign_weights


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a weight function that looks up sources by name, using ``default`` for unlisted and null sources."""
    cases = [
        F.when(F.col("source") == source, float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size, source_size, target, rate, copies, taken`` to documents with ``doc_id``, ``source`` and ``text``.

    Sizes are word counts. A budget of ``volume`` times the corpus size is allocated to the sources by weight. Each
    ``target`` is capped at ``max_copies`` times its source's size, and the excess is redistributed. ``copies`` is
    ``rate`` rounded down or up so that a source's total ``taken`` is within half a document of its target.

    Null is treated as a separate source. Documents with no words or from a zero-weight source get no copies. Rounding
    is deterministic given ``seed``, id and size, and rows with the same id and size are rounded as one document.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            f"Cannot mix a volume of {volume} from at most {max_copies} copies"
        )
    # Use a non-null join key so that equi-joins preserve the null source.
    join_key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key")
    size = word_count(text_or_empty()).alias("size")
    docs_with_size = docs.select(
        join_key, "source", "doc_id", size, F.struct("*").alias("row")
    )
    doc_sizes = materialize(docs_with_size.drop("row"))
    histogram = materialize(
        doc_sizes.groupBy("key", "source", "size").agg(F.sum("size").alias("words"))
    )

    tilts = _solve_tilts(
        histogram,
        _allocate_targets(histogram, weight_fn, volume, max_copies),
        max_copies,
    )
    cutoffs = _find_cutoffs(_with_rate_and_priority(doc_sizes, tilts, max_copies, seed))
    source_params = materialize(tilts.join(cutoffs, "key", "left"))

    rounded_up = F.coalesce(F.col("priority") < F.col("cutoff"), F.lit(False))
    mix_plan = (
        _with_rate_and_priority(docs_with_size, source_params, max_copies, seed)
        .withColumn("copies", (F.floor("rate") + rounded_up.cast("int")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _RESULT_COLUMNS
    ]
    return mix_plan.select(*passthrough_cols, *_RESULT_COLUMNS)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_mix` into one row per copy, with a 1-based ``copy`` index."""
    return mix_plan.withColumn(
        "copy", F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and reruns produce identical tilts."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _allocate_targets(
    histogram: DataFrame, weight_fn: WeightFunction, volume: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    totals = histogram.groupBy("key", "source").agg(F.sum("words").alias("source_size"))
    sources = materialize(weight_fn(totals).select("key", "source_size", "weight"))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_budget = volume * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        new_scale = sources.agg(
            F.try_divide(
                remaining_budget, _deterministic_sum(F.when(~is_capped, weight))
            )
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            return sources.select(
                "key",
                "source_size",
                F.least(cap.cast("double"), weight * scale).alias("target"),
            )
        scale = new_scale


def _sampling_rate(max_copies: int) -> Column:
    """Return the tilted sampling rate. Zero and capped targets imply an infinite tilt, so are handled explicitly."""
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(F.col("target") >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(
            F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))
        )
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual for all sources at once with Newton's method, and return ``key, source_size, target, tilt``.

    The gradient is the expected word count minus the target, and the Hessian is diagonal. Capping the rates makes the
    gradient non-smooth, so a step that falls outside the interval bracketing the root is replaced by bisection.
    """
    rate = _sampling_rate(max_copies)
    tilt = F.col("tilt")
    gradient = F.col("gradient")
    lower_bound = F.least(F.ln(F.try_divide("target", "source_size")), F.lit(0.0)) - 1
    duals = targets.withColumns(
        {"tilt": F.lit(0.0), "lower": lower_bound, "upper": F.lit(math.log(max_copies))}
    )
    state_cols = duals.columns

    newton_tilt = tilt - F.try_divide(gradient, "hessian")
    next_tilt = F.when(
        (newton_tilt > F.col("lower")) & (newton_tilt < F.col("upper")), newton_tilt
    )
    next_tilt = next_tilt.otherwise((F.col("lower") + F.col("upper")) / 2)
    for _ in range(_MAX_NEWTON_STEPS):
        duals = materialize(
            histogram.join(duals, "key")
            .groupBy(*state_cols)
            .agg(
                (_deterministic_sum(F.col("words") * rate) - F.col("target")).alias(
                    "gradient"
                ),
                _deterministic_sum(
                    F.when(rate < max_copies, F.col("words") * rate * F.col("size"))
                ).alias("hessian"),
            )
            .withColumns(
                {
                    "settled": F.abs(gradient)
                    <= _TOLERANCE * F.greatest("target", F.lit(1.0)),
                    "lower": F.when(gradient < 0, tilt).otherwise(F.col("lower")),
                    "upper": F.when(gradient > 0, tilt).otherwise(F.col("upper")),
                }
            )
            .withColumn("tilt", F.when(F.col("settled"), tilt).otherwise(next_tilt))
        )
        if duals.filter("NOT settled").isEmpty():
            return duals.select("key", "source_size", "target", "tilt")
    raise RuntimeError(
        f"The mixing rates have not settled after {_MAX_NEWTON_STEPS} Newton steps"
    )


def _with_rate_and_priority(
    doc_sizes: DataFrame, source_params: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add each document's sampling ``rate`` and its ``priority`` for rounding up, which is null for integer rates.

    Priorities follow Pareto sampling (Rosen, 1997): selecting in ascending order rounds a document up with a
    probability close to the fractional part of its rate.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 12) + 0.5
    ) / 2**52
    pareto_score = (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + fraction * (1 - uniform))
    )
    return (
        lookup(doc_sizes, source_params, ["key"], spread_by="doc_id", how="inner")
        .withColumn("rate", _sampling_rate(max_copies))
        .withColumn(
            "priority",
            F.when(fraction > 0, F.floor(pareto_score * (2**_PRIORITY_BITS - 1))),
        )
    )


def _find_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """Return ``key, cutoff``, where rounding up priorities below ``cutoff`` brings each source closest to its target.

    Each pass sums the word counts in 1,024 priority bins, then narrows the search to the bin that reaches the target.
    """
    doc_rates = materialize(
        doc_rates.select(
            "key", "size", "target", F.floor("rate").alias("whole"), "priority"
        )
    )
    shortfall = F.first("target") - F.sum(F.col("whole") * F.col("size"))
    state = materialize(
        doc_rates.groupBy("key").agg(
            shortfall.alias("owed"), F.lit(0).cast("bigint").alias("bin")
        )
    )
    preceding_bins = (
        Window.partitionBy("key")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for shift in range(_PRIORITY_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        state = materialize(
            lookup(
                doc_rates.dropna(),
                state.select("key", "owed", "bin"),
                ["key"],
                spread_by="priority",
                how="inner",
            )
            .filter(F.shiftright("priority", shift + _BITS_PER_PASS) == F.col("bin"))
            .groupBy("key", "owed", F.shiftright("priority", shift).alias("bin"))
            .agg(
                F.sum("size").alias("words"),
                F.min("priority").alias("first"),
                F.max("priority").alias("last"),
            )
            .withColumn(
                "owed",
                F.greatest("owed", F.lit(0.0))
                - F.zeroifnull(F.sum("words").over(preceding_bins)),
            )
            .filter("owed >= 0")
            .groupBy("key")
            .agg(
                F.max(F.struct("bin", "owed", "words", "first", "last")).alias(
                    "reached"
                )
            )
            .select("key", "reached.*")
        )
        if state.filter("first < last").isEmpty():
            break
    return state.selectExpr("key", "if(2 * owed > words, last + 1, first) AS cutoff")
