"""Resample sources to target mixture weights using entropy balancing (Hainmueller).

Each document gets a sampling rate: its expected number of copies. Among all rates that meet each
source's target token count, entropy balancing picks those closest to one copy per document in
relative entropy. They have the form min(cap, exp(tilt * size)), with one exponential tilt parameter
per source, found by minimising the convex dual. As a result, a source is upsampled or downsampled
mostly through its long documents, and as few documents as possible are affected.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from farelake.llm.columns import PassthroughColumns, column
from farelake.llm.tasks import Tasks
from farelake.operators.joins import LookupTable, join_null_safe
from farelake.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

# A mix lists each source explicitly. Totals are collected to the driver and tilts are broadcast.
MAX_SOURCES = 100_000

_STRATUM_KEY = ["source", "size"]
_RESULT_COLUMNS = ["source_size", "target", "rate", "copies"]
_MAX_STEPS = 200
_TOLERANCE = 1e-7

# Split each (source, size) stratum into 2**10 hash ranges to avoid ranking it in a single task.
_RANGE_BITS = 10


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_epochs: float
) -> dict[Source, float]:
    """Allocate `budget` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed. A source without a weight gets zero. If every weighted source hits
    its cap, the targets sum to less than `budget`.
    """
    if not all(0 <= weight < inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(share, max_epochs * sizes[source]))
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    epochs: float = 1.0,
    max_copies: int = 2,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Plan a mix of `epochs` times the corpus's tokens. Adds source_size, target, rate and copies.

    `weights` may be a callable that takes the sources, sorted by code point with null last. A
    document's copy count is its rate rounded down or up, capped at `max_copies`. Rounding error is
    carried over to the source's smaller documents, keeping its token count close to the target.
    Among documents of equal size, a hash of the ID and `seed` deterministically selects which are
    rounded up. That step shuffles only sources, sizes and these hashes. Raises an error if there
    are more than `MAX_SOURCES` sources.

    Null is treated as a separate source. A null or negative size counts as 0, and such a document
    keeps one copy unless its whole source is excluded. Rows with the same ID, source and size get
    the same copy count, even if the ID is null. Empty input returns no rows.
    """
    if epochs < 0 or max_copies < 1:
        raise ValueError(
            "epochs must not be negative, and max_copies must be 1 or more"
        )
    passthrough = PassthroughColumns(docs, _RESULT_COLUMNS)
    source = column(source_col).cast("string")
    size = greatest(column(size_col).cast("long"), lit(0))
    draw = xxhash64(lit(seed), column(id_col), source, size)
    keyed_docs = docs.select(
        source.alias("source"),
        size.alias("size"),
        draw.alias("draw"),
        *passthrough.hidden,
    )
    draws = materialize(keyed_docs.select(*_STRATUM_KEY, "draw"))
    tasks = Tasks.for_rows(draws)
    strata = tasks.store(draws.groupBy(*_STRATUM_KEY).count())

    sizes = _collect_source_sizes(strata)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, weights, epochs * sum(sizes.values()), max_copies
    )
    duals = {
        name: _Dual.start(sizes[name], targets[name], max_copies) for name in sizes
    }
    _solve_duals(strata, duals, max_copies)

    stratum_rates = _with_sampling_rates(strata, duals, max_copies)
    schema = stratum_rates.withColumn("rounded_up", col("count")).schema.toNullable()
    quotas = stratum_rates.groupBy("source").applyInArrow(
        _allocate_round_up_quotas, schema
    )
    sampling_plan = tasks.store(_with_draw_cutoffs(tasks.run(quotas), draws, tasks))
    is_rounded_up = coalesce(col("draw") <= col("last_draw"), lit(False))
    mixed = LookupTable(sampling_plan, _STRATUM_KEY).join(keyed_docs, key_counts=strata)
    return mixed.withColumn(
        "copies", floor("rate") + is_rounded_up.cast("long")
    ).select(*passthrough.restored, *_RESULT_COLUMNS)


def repeat_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row `copies_col` times, adding a 1-based `copy` index."""
    copies = column(copies_col)
    return df.withColumn("copy", explode(when(copies > 0, sequence(lit(1), copies))))


@dataclass
class _Dual:
    """One source's term of the dual objective. Its gradient is expected minus target tokens."""

    size: int
    target: float
    tilt: float
    low: float
    high: float

    @classmethod
    def start(cls, size: int, target: float, cap: int) -> "_Dual":
        """Initialise at zero tilt, bracketed by the tilt that documents of size 1 would need."""
        if target == size:
            return cls(size, target, 0.0, 0.0, 0.0)
        if not 0 < target < cap * size:
            tilt = log(cap) if target else -inf
            return cls(size, target, tilt, tilt, tilt)
        return cls(size, target, 0.0, *sorted([0.0, log(target / size)]))

    @property
    def is_solved(self) -> bool:
        return self.low == self.high

    def step(self, expected_tokens: float, hessian: float) -> None:
        """Take a Newton step, falling back to bisection if it would leave the bracket."""
        gradient = expected_tokens - self.target
        if abs(gradient) <= _TOLERANCE * self.target:
            self.low = self.high = self.tilt
            return
        self.low, self.high = (
            (self.low, self.tilt) if gradient > 0 else (self.tilt, self.high)
        )
        next_tilt = self.tilt - gradient / hessian if hessian else inf
        self.tilt = (
            next_tilt
            if self.low < next_tilt < self.high
            else (self.low + self.high) / 2
        )


def _collect_source_sizes(cells: DataFrame) -> dict[Source, int]:
    totals = cells.groupBy("source").agg(expr("sum(size * count)"))
    sizes = dict(
        totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES} sources at most; group them first"
        )
    return sizes


def _solve_duals(cells: DataFrame, duals: dict[Source, _Dual], cap: int) -> None:
    """Solve in place, using one aggregation per step for the gradient and diagonal Hessian."""
    for _ in range(_MAX_STEPS):
        unsolved = {
            source: dual for source, dual in duals.items() if not dual.is_solved
        }
        if not unsolved:
            return
        tokens = col("rate") * col("count") * col("size")
        hessian_agg = F.sum(when(col("rate") < cap, tokens * col("size")))
        totals = (
            _with_sampling_rates(cells, unsolved, cap)
            .groupBy("source")
            .agg(F.sum(tokens), hessian_agg)
        )
        for source, expected_tokens, hessian in totals.coalesce(1).collect():
            duals[source].step(expected_tokens, hessian)
    raise ArithmeticError(f"Entropy balancing did not converge in {_MAX_STEPS} steps")


def _with_sampling_rates(
    cells: DataFrame, duals: dict[Source, _Dual], cap: int
) -> DataFrame:
    tilts = pa.table(
        {
            "source": pa.array(duals, pa.string()),
            "source_size": pa.array([dual.size for dual in duals.values()], pa.int64()),
            "target": pa.array([dual.target for dual in duals.values()], pa.float64()),
            "tilt": pa.array([dual.tilt for dual in duals.values()], pa.float64()),
        }
    )
    tilt_lookup = broadcast(cells.sparkSession.createDataFrame(tilts))
    joined = join_null_safe(cells, tilt_lookup, ["source"])
    exponent = col("tilt") * col("size")
    rate = when(col("tilt") == -inf, 0.0).when(exponent >= log(cap), cap)
    return joined.withColumn("rate", rate.otherwise(exp(exponent))).drop("tilt")


def _allocate_round_up_quotas(cells: pa.Table) -> pa.Table:
    """Compute how many documents to round up in each stratum of one source, largest size first.

    A source with n tokens has fewer than sqrt(2n) + 1 distinct sizes, so the group is small.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, counts, rates = (
        cells[name].to_numpy() for name in ("size", "count", "rate")
    )
    counts = counts * (rates % 1 > 0)
    demand = sizes * counts * (rates % 1)
    capacity = sizes * counts
    remaining_demand, remaining_capacity = (
        x.sum() - np.cumsum(x) for x in (demand, capacity)
    )
    quotas = np.zeros(len(cells), np.int64)
    deficit = demand.sum()
    for i in np.flatnonzero(capacity):
        floor_quota = (deficit - remaining_demand[i]) // sizes[i]
        candidates = np.clip([floor_quota, floor_quota + 1], 0, counts[i])
        residuals = deficit - candidates * sizes[i]
        # Minimise the error that smaller documents cannot absorb, then break ties by nearest quota.
        unrecoverable_error = np.abs(
            residuals - residuals.clip(0, remaining_capacity[i])
        )
        best = np.lexsort(
            (np.abs(residuals - remaining_demand[i]), unrecoverable_error)
        )[0]
        quotas[i], deficit = candidates[best], residuals[best]
    return cells.append_column("rounded_up", pa.array(quotas))


def _with_draw_cutoffs(quotas: DataFrame, draws: DataFrame, tasks: Tasks) -> DataFrame:
    """Convert each stratum's quota to the highest draw to round up, or null if there is none.

    Cumulative counts per hash range locate the cutoff, so only the range containing it is ranked.
    """
    draws = draws.withColumn("range", shiftright("draw", 64 - _RANGE_BITS))
    running_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEY).orderBy("range")
    )
    range_counts = tasks.run(draws.groupBy(*_STRATUM_KEY, "range").count()).withColumn(
        "so_far", running_count
    )
    cutoff_ranges = (
        join_null_safe(tasks.run(range_counts), quotas.drop("count"), _STRATUM_KEY)
        .filter("greatest(rounded_up, 1) BETWEEN so_far - count + 1 AND so_far")
        .withColumn("left", expr("rounded_up - (so_far - count)"))
    )
    tie_counts = tasks.run(
        draws.groupBy(*_STRATUM_KEY, "range", "draw").agg(count("*").alias("ties"))
    )
    midrank = (
        F.sum("ties").over(Window.partitionBy(*_STRATUM_KEY).orderBy("draw"))
        - col("ties") / 2
    )
    prev_range_end = (
        f"IF(so_far > count, shiftleft(range, {64 - _RANGE_BITS}) - 1, NULL)"
    )
    return (
        tasks.run(
            join_null_safe(
                tie_counts, tasks.run(cutoff_ranges), [*_STRATUM_KEY, "range"]
            )
        )
        .withColumn("middle", midrank)
        .groupBy(*_STRATUM_KEY, "source_size", "target", "rate")
        .agg(expr(f"max(IF(middle < left, draw, {prev_range_end})) AS last_draw"))
    )
