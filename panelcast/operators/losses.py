"""Loss curves and early stopping points, computed from a log of training batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag

from panelcast.spec import TRAIN, VAL

# Decimal places of a double in scientific notation, and extra precision for computing the mean.
DIGITS, GUARD_DIGITS = 16, 6


def _aggregate_phase_losses(batch_losses: DataFrame) -> DataFrame:
    """Return each phase's batch count and ``mean`` loss (null if there are no losses or any is NaN).

    Early stopping checks for a strict increase in the mean, but floating-point sums depend on row
    order. Each loss is therefore split into a decimal mantissa and exponent, and the mantissas are
    summed as integers, which is deterministic for any row order and magnitude.
    """
    group_cols = ["run_id", "epoch_no", "phase"]
    integer_type = "decimal(37, 0)"
    is_finite = "abs(loss) < double('inf')"
    loss_parts = f"if({is_finite} AND loss != 0, split(format_string('%.{DIGITS}e', loss), 'e'), NULL)"
    exponent_shift = f"greatest(part.exponent - top + {GUARD_DIGITS}, -38)"
    merge_expr = f"cast(total + cast(concat(part.digits, 'E', {exponent_shift}) AS {integer_type}) AS {integer_type})"
    mantissa_sum = (
        f"aggregate(parts, cast(0 AS {integer_type}), (total, part) -> {merge_expr})"
    )
    mean_mantissa = f"cast(try_divide({mantissa_sum}, losses) AS {integer_type})"
    mean = f"double(concat({mean_mantissa}, 'E', top - {DIGITS + GUARD_DIGITS}))"
    return (
        batch_losses.withColumn("written", expr(loss_parts))
        .groupBy(*group_cols, expr("int(written[1]) AS exponent"))
        .agg(
            expr("sum(cast(replace(written[0], '.') AS decimal(20, 0))) AS digits"),
            expr(f"sum(loss) FILTER (WHERE NOT {is_finite}) AS not_finite"),
            expr("count(loss) AS losses"),
            expr("count(*) AS batches"),
        )
        .groupBy(*group_cols)
        .agg(
            expr(
                "collect_list(struct(exponent, digits)) FILTER (WHERE digits != 0) AS parts"
            ),
            expr("coalesce(max(exponent), 0) AS top"),
            *(F.sum(name).alias(name) for name in ("not_finite", "losses", "batches")),
        )
        .selectExpr(
            *group_cols, f"nanvl(coalesce(not_finite, {mean}), NULL) AS mean", "batches"
        )
    )


def compute_loss_curves(batches: DataFrame) -> DataFrame:
    """Deduplicate the batch log and return the mean train and validation loss per run and epoch."""
    batch_losses = batches.select(
        "run_id", "epoch_no", "phase", "batch_no", "loss"
    ).distinct()
    phase_filters = {name: f"phase = '{name}'" for name in (TRAIN, VAL)}
    means = (
        f"max(mean) FILTER (WHERE {predicate}) AS {name}_loss"
        for name, predicate in phase_filters.items()
    )
    counts = (
        f"sum(if({predicate}, batches, 0)) AS {name}_batches"
        for name, predicate in phase_filters.items()
    )
    return (
        _aggregate_phase_losses(batch_losses)
        .groupBy("run_id", "epoch_no")
        .agg(*map(expr, [*means, *counts]))
    )


def find_stopping_points(curves: DataFrame, patience: int) -> DataFrame:
    """Find where each run would stop after ``patience`` consecutive increases in validation loss.

    An increase is measured against the previous epoch, not the best one. The best epoch up to the
    stopping point is also reported, to show the cost of keeping the final weights.
    """
    if patience < 1:
        raise ValueError("patience must be at least one epoch")
    run_window = Window.partitionBy("run_id")
    epoch_window = run_window.orderBy("epoch_no")
    increase_count = count_if("rose").over(epoch_window.rowsBetween(1 - patience, 0))
    best_epoch = "min_by(epoch_no, struct(val_loss, epoch_no)) FILTER (WHERE val_loss IS NOT NULL)"
    return (
        curves.withColumn("rose", col("val_loss") > lag("val_loss").over(epoch_window))
        .withColumn("stops", increase_count == patience)
        .withColumn(
            "first_stop", F.min(expr("if(stops, epoch_no, NULL)")).over(run_window)
        )
        .filter("first_stop IS NULL OR epoch_no <= first_stop")
        .groupBy("run_id")
        .agg(
            expr("max(epoch_no) AS stop_epoch"),
            expr("bool_or(stops) AS stopped"),
            expr("max_by(val_loss, epoch_no) AS final_val_loss"),
            expr(f"{best_epoch} AS best_epoch"),
            expr("min(val_loss) AS best_val_loss"),
        )
    )
