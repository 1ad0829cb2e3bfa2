"""Deduplication to the latest row per customer and day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def is_run_start(column: pa.Array) -> np.ndarray:
    """Flag the start of each run of equal values. The column must not be empty."""
    return np.append(
        True, pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    )


def get_latest_daily_rows(
    batch: pa.RecordBatch, customer_col: str, max_days: int | None
) -> pa.RecordBatch:
    """Return the latest ``row`` by ``stamp`` for each customer and ``day``, most recent day first.

    An existing row takes precedence over an identical one marked ``is_new``, so replays are
    idempotent.
    """
    descending_keys = [(name, "descending") for name in ("day", "stamp", "row")]
    order = pc.sort_indices(
        batch, [(customer_col, "ascending"), *descending_keys, ("is_new", "ascending")]
    )
    is_customer_start, is_day_start = (
        is_run_start(batch[name].take(order)) for name in (customer_col, "day")
    )
    keep_mask = is_customer_start | is_day_start
    if max_days is not None:
        day_no = keep_mask.cumsum()
        keep_mask &= (
            day_no - np.maximum.accumulate(day_no * is_customer_start) < max_days
        )
    return batch.take(order.filter(keep_mask))


def get_changed_customers(batch: pa.RecordBatch, customer_col: str) -> pa.RecordBatch:
    """Return each customer that has a new row, with all of their rows collected into ``rows``.

    Expects the output of ``get_latest_daily_rows``.
    """
    starts = np.flatnonzero(is_run_start(batch[customer_col]))
    rows = pa.ListArray.from_arrays(
        np.append(starts, len(batch)).astype(np.int32), batch["row"]
    )
    has_new_rows = np.logical_or.reduceat(
        batch["is_new"].to_numpy(zero_copy_only=False), starts
    )
    return pa.record_batch(
        {customer_col: batch[customer_col].take(starts), "rows": rows}
    ).filter(has_new_rows)
