"""Batch small per-word records into messages to shuffle them without Spark's per-row overhead.

A message is one row holding all the records that a slice of text sends to the same ``address``.
Each field is a binary column: hashes take eight bytes each, and counts are base-128 varints.
Messages can therefore be merged by concatenating their fields.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    column_bytes,
    run_offsets,
)


def message_schema(*fields: str) -> str:
    return ", ".join(["address long", *(f"{field} binary" for field in fields)])


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map hashes to equal-width range partitions, so that sorted hashes have sorted addresses."""
    return ((hashes >> 32) * np.uint64(num_partitions) >> 32).view(np.int64)


def to_messages(address: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Build one message per run of equal addresses. uint64 fields are hashes; others are counts."""
    bounds = run_offsets(address)
    columns = {
        name: (binary_column if values.dtype == np.uint64 else varint_column)(
            values, bounds
        )
        for name, values in fields.items()
    }
    return pa.table({"address": address[bounds[:-1]].astype(np.int64), **columns})


def route_by_hash(
    routing_hashes: np.ndarray, num_partitions: int, **fields: np.ndarray
) -> pa.Table:
    """Partition unsorted records by ``routing_hashes`` and batch them with ``to_messages``."""
    address = hash_to_partition(routing_hashes, num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(address, kind="stable")
    return to_messages(
        address[order], **{name: values[order] for name, values in fields.items()}
    )


def with_senders(
    messages: pa.Table, sender: int, record_counts: np.ndarray
) -> pa.Table:
    """Add a ``senders`` field of (sender, record count) pairs that survives merging messages."""
    pairs = np.column_stack(
        [np.full(len(record_counts), sender), record_counts]
    ).ravel()
    return messages.append_column(
        "senders", varint_column(pairs, 2 * np.arange(len(record_counts) + 1))
    )


def varint_column(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    byte_lengths = np.ones(len(counts), np.uint8)
    for bits in range(7, int(counts.max(initial=0)).bit_length(), 7):
        byte_lengths += counts >= 1 << bits
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(counts):
        continuation_idx = np.flatnonzero(counts > 127)
        data[positions] = counts.astype(np.uint8)
        data[positions[continuation_idx]] |= 128
        positions = positions[continuation_idx] + 1
        counts = counts[continuation_idx] >> 7
    return binary_column(data, offsets[bounds])


def read_hashes(column: pa.ChunkedArray) -> np.ndarray:
    return column_bytes(column)[0].view(np.uint64)


def read_senders(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the senders and record counts added by ``with_senders``, in record order."""
    pairs = read_counts(messages["senders"])
    return pairs[::2], pairs[1::2]


def read_counts(column: pa.ChunkedArray) -> np.ndarray:
    data = column_bytes(column)[0]
    positions = np.flatnonzero(data < 128)
    counts = data[positions].astype(np.int64)
    pending_idx = np.arange(len(positions))
    while len(positions):
        continuation_idx = np.flatnonzero(data[positions - 1] > 127)
        positions = positions[continuation_idx] - 1
        pending_idx = pending_idx[continuation_idx]
        counts[pending_idx] = counts[pending_idx] << 7 | data[positions] & 127
    return counts
