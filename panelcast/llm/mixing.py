"""Resample sources to target mixture weights using pivotal sampling (dependent rounding).

All documents in a source have the same, possibly fractional, expected number of copies. Each pivot
step randomly shifts mass between the fractional parts of two documents until one is 0 or 1. A step
preserves each document's expected copies and the pair's total word count. Groups of bounded size
are reduced to one residual each, and the residuals are combined by tree reduction.
``RoundingOptions`` controls how very long documents and each source's final residual are rounded.

See the package documentation for how invalid rows are handled. A null source is treated like any
other source. Documents without words are never sampled. Random draws are seeded hashes of the ids,
so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from panelcast.llm.corpus import WORD_PATTERN, select_texts, join_doc_results
from panelcast.llm.shuffles import salted_lookup
from panelcast.operators.ranking import with_running_totals
from panelcast.runtime.workspace import stage

MAX_COPIES = 3
GROUP_DOCUMENTS = 512
# A document's fraction follows a random walk over the pivot steps. It is likely to reach 0 or 1 if
# the other documents' squared sizes sum to this multiple of its own squared size.
SETTLING_VARIANCE = 16
FRACTIONS_SCHEMA = "doc_id long, source string, size long, fraction double, node long"


@dataclass(frozen=True)
class RoundingOptions:
    """Two adjustments to standard pivotal sampling that bring a source closer to its target.

    With ``settle_long_first``, a document too long to be rounded pairwise is pivoted against the
    rest of its group combined, which preserves all expected values. With ``round_last_to_nearest``,
    a source misses its target by at most half the size of its final residual document; otherwise
    that residual is rounded at random, which keeps it unbiased too.
    """

    settle_long_first: bool = True
    round_last_to_nearest: bool = True


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (word count), scanning the texts only once."""
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    return stage(
        select_texts(docs, "source").select("doc_id", "source", size), "document-sizes"
    )


def assign_round_robin_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources ordered by name, nulls last."""
    order = [col("source").asc_nulls_last()]
    ranked = with_running_totals(sizes.select("source").distinct(), [], order, lit(1))
    cycle_index = (col("weight_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def _source_key() -> Column:
    """Build a null-safe join key by wrapping the source in an array."""
    return array("source").alias("source_key")


def source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Compute each source's ``documents`` count, and its ``source_size`` and ``target`` in words.

    A budget of ``share`` times the total word count is allocated in proportion to ``weight``;
    sources without a positive weight get none. Each target is capped at ``max_copies`` times the
    source's size, and the excess is redistributed among the other sources.
    """
    totals = sizes.groupBy(_source_key()).agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    weighted = totals.join(source_weights, "source_key", "left").withColumn(
        "weight", weight
    )
    sources = stage(weighted, "sources")

    # The scale (words per unit of weight) never falls, so each pass caps more sources or converges.
    max_target = max_copies * col("source_size")
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= max_target
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        )
        scale, previous_scale = max(next_scale.first()[0] or 0.0, scale), scale
        if scale == previous_scale:
            return sources.withColumn(
                "target", least(col("weight") * scale, max_target)
            )


def pivot(
    sizes: Sequence[int], fractions: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one fraction to 0 or 1, preserving ``sum(size * fraction)``."""
    masses = [size * fraction for size, fraction in zip(sizes, fractions)]
    residual_idx = 0
    for i in range(1, len(masses)):
        pair_total = masses[residual_idx] + masses[i]
        upper = min(pair_total, sizes[residual_idx])
        other_upper = min(pair_total, sizes[i])
        lower = pair_total - other_upper
        if draws[i] * (upper - lower) < masses[residual_idx] - lower:
            masses[residual_idx], masses[i] = upper, pair_total - upper
        else:
            masses[residual_idx], masses[i] = lower, other_upper
        if not 0 < masses[residual_idx] < sizes[residual_idx]:
            residual_idx = i
    return [min(mass / size, 1.0) for mass, size in zip(masses, sizes)]


def round_group(
    sizes: Sequence[int], fractions: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Apply ``pivot`` to documents sorted by descending size, leaving a short one as the residual.

    A document too long to be rounded pairwise is pivoted against all remaining documents as a
    single unit, which keeps their fractions equal.
    """
    fractions, start = list(fractions), 0
    while len(set(fractions[start:])) == 1 and 0 < fractions[start] < 1:
        size, tail_sizes = sizes[start], sizes[start + 1 :]
        if not tail_sizes or SETTLING_VARIANCE * size**2 <= sum(
            other**2 for other in tail_sizes
        ):
            break
        head_fraction, tail_fraction = pivot(
            [size, sum(tail_sizes)], [fractions[start]] * 2, [draws[start]] * 2
        )
        fractions[start:] = [head_fraction] + [tail_fraction] * len(tail_sizes)
        start += 1
    return fractions[:start] + pivot(sizes[start:], fractions[start:], draws[start:])


def _round_group(group: pa.Table, rounding: RoundingOptions) -> pa.Table:
    group = group.sort_by([("size", "descending"), ("doc_id", "ascending")])
    round_fn = round_group if rounding.settle_long_first else pivot
    rounded = round_fn(
        *(group[name].to_pylist() for name in ("size", "fraction", "draw"))
    )
    group = group.drop_columns("draw")
    return group.set_column(
        group.column_names.index("fraction"), "fraction", [np.array(rounded)]
    )


def _select_rounded_up_ids(
    fractions: DataFrame,
    num_nodes: int,
    fan_in: int,
    seed: int,
    rounding: RoundingOptions,
) -> DataFrame:
    """Return the ids rounded up to 1 by a tree reduction of up to ``num_nodes`` leaves per source."""

    def draw_uniform(level: int) -> Column:
        return (
            shiftrightunsigned(xxhash64(lit(seed), lit(level), "doc_id"), 11) / 2.0**53
        )

    groups = fractions.withColumn("draw", draw_uniform(num_nodes)).groupBy(
        "source", "node"
    )
    reduced = groups.applyInArrow(
        lambda group: _round_group(group, rounding), FRACTIONS_SCHEMA
    )
    if num_nodes <= 1:
        fraction = col("fraction")
        is_rounded_up = (
            fraction >= 0.5
            if rounding.round_last_to_nearest
            else fraction > draw_uniform(0)
        )
        return reduced.filter(is_rounded_up).select("doc_id")
    reduced = stage(reduced, "pivots")
    residuals = reduced.filter("fraction > 0 AND fraction < 1")
    parents = residuals.withColumn("node", expr(f"node DIV {fan_in}"))
    upper_level_ids = _select_rounded_up_ids(
        parents, -(-num_nodes // fan_in), fan_in, seed, rounding
    )
    return reduced.filter("fraction >= 1").select("doc_id").union(upper_level_ids)


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    group_documents: int = GROUP_DOCUMENTS,
    rounding: RoundingOptions = RoundingOptions(),
) -> DataFrame:
    """Add ``source_size``, ``target`` and integer ``copies`` to the ``document_sizes`` output."""
    if group_documents < 2:
        raise ValueError("documents trade in groups of at least two")
    targets = source_targets(sizes, weights, share, max_copies)
    num_leaves = ceil(col("documents") / group_documents)
    expected_copies = when(
        col("size") > 0, try_divide("target", "source_size")
    ).otherwise(0.0)
    base_plan = stage(
        salted_lookup(
            sizes.select("*", _source_key()), targets, "source_key", "doc_id"
        ).select(
            *sizes.columns,
            "source_size",
            "target",
            floor(expected_copies).alias("copies"),
            (expected_copies - floor(expected_copies)).alias("fraction"),
            pmod(xxhash64(lit(seed), "doc_id"), num_leaves).alias("node"),
        ),
        "copies-due",
    )
    fractions = base_plan.filter("fraction > 0").select(
        "doc_id", "source", "size", "fraction", "node"
    )
    max_leaves = targets.agg(F.max(num_leaves)).first()[0] or 1
    rounded_up_ids = _select_rounded_up_ids(
        fractions, max_leaves, group_documents, seed, rounding
    )
    return (
        base_plan.join(rounded_up_ids.withColumn("extra", lit(1)), "doc_id", "left")
        .withColumn("copies", (col("copies") + coalesce("extra", lit(0))).cast("int"))
        .drop("fraction", "node", "extra")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document's row according to its ``copies`` in ``plan``."""
    copy_counts = stage(plan.filter("copies > 0").select("doc_id", "copies"), "copies")
    copy_index = explode(sequence(lit(1), "copies"))
    return join_doc_results(docs, copy_counts).select("doc", copy_index).select("doc.*")
