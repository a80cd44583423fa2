"""Resample sources to target weights by entropy balancing, using only Spark SQL functions.

Each document gets the sampling rate closest, in relative entropy, to taking every document once,
subject to each source's expected word count matching its target and no rate exceeding
``max_copies``. The solution is ``min(max_copies, exp(tilt * size))`` with one multiplier per source,
so long documents deviate more from one copy than short ones. The multipliers minimise a convex
dual, whose gradient and curvature take one Spark aggregation per Newton step (Hainmueller, "Entropy
balancing for causal effects", Political Analysis 2012).

Each document is emitted ``floor(rate)`` times. Extra copies are sampled in a deterministic random
order that favours large fractional parts, until the source is closest to its target.

Texts are never shuffled; only per-task partial sums for each source are.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    from_json,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from newsloom.llm.columns import word_count
from newsloom.sources.scratch import materialize

# Weights by source, or a function from all source names (code point order, null last) to weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Maximum number of sources in a mix. One row per source is collected and broadcast.
MAX_SOURCES = 100_000

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6
# Bit width of the sampling priority for extra copies, and the bits resolved per radix search pass.
_PRIORITY_BITS = 48
_DIGIT_BITS = 8


@dataclass
class _SourcePlan:
    name: str | None
    source_size: int
    target: float = 0.0
    tilt: float = 0.0
    # Documents whose sampling priority (the ``place`` column) is below this get an extra copy.
    cutoff: int = 0


_SOURCES_SCHEMA = "array<struct<name string, source_size long, target double, tilt double, cutoff long>>"


def plan_mix(
    docs: DataFrame, weights: Weights, volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, rate, copies`` for each row.

    Sizes are word counts. A budget of ``volume`` times the total word count is split across sources
    by weight. Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed to the other sources. Each source ends within half a document of its target.

    A null source is treated as its own source, and missing weights default to 0. A text that is
    null or has no words gets one copy. Rows with the same id and text get the same number of copies
    and count as one document in the bound above. Columns other than ``doc_id, source, text`` are
    ignored.
    """
    doc_sizes_df = materialize(docs.select("doc_id", *_sampling_columns()))
    plans = _plan_sources(doc_sizes_df, weights, volume, max_copies)
    return _with_copies(doc_sizes_df, plans, max_copies).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: Weights, volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Emit each row, unchanged, as many times as :func:`plan_mix` specifies. Reads ``docs`` twice."""
    plans = _plan_sources(
        materialize(docs.select(*_sampling_columns())), weights, volume, max_copies
    )
    planned_df = _with_copies(
        docs.select(struct("*").alias("doc"), *_sampling_columns()), plans, max_copies
    )
    return planned_df.select("doc", explode(array_repeat(lit(0), "copies"))).select(
        "doc.*"
    )


def allocate_capped_targets(
    capacities: Sequence[float], weights: Sequence[float], total: float
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, capping each share at its capacity."""
    targets = [0.0] * len(capacities)
    active_indices = [i for i, weight in enumerate(weights) if weight > 0]
    remaining_weight = math.fsum(weights[i] for i in active_indices)
    for i in sorted(active_indices, key=lambda i: capacities[i] / weights[i]):
        share = total * weights[i] / max(remaining_weight, weights[i])
        targets[i] = float(min(capacities[i], share))
        total -= targets[i]
        remaining_weight -= weights[i]
    return targets


def _sampling_columns() -> list[Column]:
    draw = (shiftrightunsigned(xxhash64("doc_id", "text"), 16) + 0.5) / 2**48
    return [col("source"), word_count("text").alias("size"), draw.alias("draw")]


def _plan_sources(
    doc_sizes_df: DataFrame, weights: Weights, volume: float, max_copies: int
) -> list[_SourcePlan]:
    if volume < 0 or max_copies < 1:
        raise ValueError("The volume cannot be negative, and one copy must be allowed.")
    # Documents with the same source and size share a rate, so the solver only needs their totals.
    size_groups_df = materialize(
        doc_sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    source_sizes = dict(
        size_groups_df.groupBy("source").agg(F.sum("words")).take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources.")

    names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    capacities = [max_copies * source_sizes[name] for name in names]
    targets = allocate_capped_targets(
        capacities, source_weights, volume * sum(source_sizes.values())
    )
    plans = [
        _SourcePlan(name, source_sizes[name], target)
        for name, target in zip(names, targets)
    ]
    _solve_tilts(size_groups_df, plans, max_copies)
    _find_cutoffs(doc_sizes_df, plans, max_copies)
    return plans


def _solve_tilts(
    size_groups_df: DataFrame, plans: list[_SourcePlan], max_copies: int
) -> None:
    """Set each plan's tilt by Newton's method, bisecting when a step would leave the bracket."""
    brackets = {}
    for plan in plans:
        if plan.target <= 0:
            plan.tilt = -1000.0
        elif plan.target >= max_copies * plan.source_size:
            plan.tilt = float(max_copies)
        else:
            lower_bound = min(0.0, math.log(plan.target / plan.source_size))
            brackets[plan.name] = (lower_bound, math.log(max_copies))

    def deterministic_sum(term: Column) -> Column:
        # Unlike doubles, decimals sum to the same value in any order, so reruns are reproducible.
        return F.sum(term.cast("decimal(38,9)")).cast("double")

    expected_words = col("words") * _sampling_rate(max_copies)
    is_uncapped = col("tilt") * col("size") <= math.log(max_copies)
    moments = deterministic_sum(expected_words), deterministic_sum(
        when(is_uncapped, expected_words * col("size")).otherwise(0)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        unconverged = {plan.name: plan for plan in plans if plan.name in brackets}
        if not unconverged:
            return
        moments_df = (
            _join_source_plans(size_groups_df, list(unconverged.values()))
            .groupBy("source")
            .agg(*moments)
        )
        for name, words, curvature in moments_df.collect():
            plan, (low, high) = unconverged[name], brackets.pop(name)
            gradient = words - plan.target
            if abs(gradient) > max(_TOLERANCE * plan.target, 0.01):
                low, high = (low, plan.tilt) if gradient > 0 else (plan.tilt, high)
                next_tilt = plan.tilt - gradient / curvature if curvature else math.inf
                plan.tilt = next_tilt if low < next_tilt < high else (low + high) / 2
                brackets[name] = (low, high)
    raise ArithmeticError(f"The rates of {list(brackets)} did not converge.")


def _find_cutoffs(
    doc_sizes_df: DataFrame, plans: list[_SourcePlan], max_copies: int
) -> None:
    """Set each plan's cutoff by radix search to the priority where the source reaches its target."""
    pending = {p.name: p for p in plans if 0 < p.target < max_copies * p.source_size}
    cumulative_window = Window.partitionBy("source").orderBy("digit")
    for shift in range(_PRIORITY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        if not pending:
            return
        planned_df = _with_copies(doc_sizes_df, list(pending.values()), max_copies)
        digit = shiftright(col("place") - col("cutoff"), shift)
        in_range = digit.between(0, 2**_DIGIT_BITS - 1)
        histogram_df = planned_df.groupBy(
            "source", "target", when(in_range, digit).alias("digit")
        ).agg(
            F.sum(col("copies") * col("size")).alias("sure"),
            F.sum(when(in_range, col("size"))).alias("open"),
            (F.min("place") == F.max("place")).alias("is_one_place"),
        )
        cumulative_words = F.sum("sure").over(Window.partitionBy("source")) + F.sum(
            "open"
        ).over(cumulative_window)
        cutoff_buckets_df = (
            histogram_df.withColumn("excess", cumulative_words - col("target"))
            .filter(col("digit").isNotNull())
            .withColumn("step", struct("digit", "open", "excess", "is_one_place"))
            .groupBy("source")
            .agg(coalesce(F.min(when(col("excess") >= 0, col("step"))), F.max("step")))
        )
        current_plans, pending = pending, {}
        for name, bucket in cutoff_buckets_df.collect():
            current_plans[name].cutoff += bucket.digit << shift
            if not bucket.is_one_place:
                pending[name] = current_plans[name]
            elif bucket.excess <= bucket.open / 2:
                current_plans[name].cutoff += 1 << shift


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _join_source_plans(df: DataFrame, plans: list[_SourcePlan]) -> DataFrame:
    plans_array = from_json(
        lit(json.dumps([asdict(plan) for plan in plans])), _SOURCES_SCHEMA
    )
    plans_df = df.sparkSession.range(1, numPartitions=1).select(inline(plans_array))
    return df.join(broadcast(plans_df), col("source").eqNullSafe(col("name")))


def _with_copies(df: DataFrame, plans: list[_SourcePlan], max_copies: int) -> DataFrame:
    """Add ``rate``, ``copies`` and ``place``, the Pareto sampling priority (null for integer rates)."""
    fraction, draw = col("rate") % 1, col("draw")
    pareto_rank = (
        draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))
    )
    priority = when(fraction > 0, floor(pareto_rank * (2**_PRIORITY_BITS - 1)))
    extra_copy = when(col("place") < col("cutoff"), 1).otherwise(0)
    return (
        _join_source_plans(df, plans)
        .withColumn("rate", _sampling_rate(max_copies))
        .withColumn("place", priority)
        .withColumn("copies", floor("rate").cast("int") + extra_copy)
    )
