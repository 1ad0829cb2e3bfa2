"""Compact, lossless encoding of training records, and batch serialization for network transfer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import prod

import numpy as np
import pyarrow as pa

# The binary columns of a packed record.
PACKED_FIELDS = ("gaps", "ranks", "rare")
# Escape code for a gap or rank: the full value is stored in the "rare" column.
_RARE = 255


def _as_uint32_words(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint32).reshape(len(records), records.itemsize // 4)


def _to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary(column: pa.Array, dtype: type) -> np.ndarray:
    _, offsets, data = column.cast(pa.binary()).buffers()
    start, end = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)[
        [0, -1]
    ]
    return np.frombuffer(data[start:end] if end > start else b"", dtype)


@dataclass(frozen=True)
class Codebook:
    """Sparse dictionary encoding for records of dtype ``record``, viewed as 32-bit words.

    Each word that differs from its default in ``usual`` takes two bytes. The first is the gap from
    the previous encoded word, in an ``order`` that keeps each of the ``features`` contiguous. The
    second is the word's rank among its feature's ``common`` values. Anything that does not fit in
    a byte is stored in full, so every record round-trips exactly with any codebook.
    """

    record: np.dtype
    usual: np.ndarray
    order: np.ndarray
    features: np.ndarray
    common: np.ndarray

    @classmethod
    def like(cls, samples: np.ndarray) -> Codebook:
        """Fit a codebook to sample records. The last axis of each field indexes its features."""
        dtype, features = samples.dtype, []
        for name in dtype.names:
            steps = prod(dtype[name].shape[:-1])
            first_id = max(features, default=-1) + 1
            features += [
                *range(first_id, first_id + dtype[name].itemsize // 4 // steps)
            ] * steps
        features = np.array(features)
        top_values = np.zeros((features.max() + 1, _RARE + 2), np.uint32)
        for feature, row in enumerate(top_values):
            words, counts = np.unique(
                _as_uint32_words(samples)[:, features == feature], return_counts=True
            )
            row[: len(words)] = words[np.argsort(-counts, kind="stable")[: len(row)]]
        order = np.argsort(features, kind="stable")
        return cls(
            dtype,
            top_values[features, 0],
            order,
            features[order],
            top_values[:, 1:].copy(),
        )

    def pack(self, records: np.ndarray) -> list[pa.Array]:
        """Encode records as the binary columns listed in ``PACKED_FIELDS``."""
        words = _as_uint32_words(records)
        width = len(self.order)
        encode_mask = (words != self.usual).take(self.order, axis=1)
        # Always encode the last word, so a record's gaps sum to its width and records can be
        # concatenated in any order.
        encode_mask[:, -1] = True
        positions = np.flatnonzero(encode_mask)
        rows, columns = np.divmod(positions, width)
        values = words[rows, self.order[columns]]

        entries = np.arange(len(self.common))[:, None] << 32 | self.common[:, :_RARE]
        entry_keys, first_idx = np.unique(entries, return_index=True)
        lookup_keys = self.features[columns] << 32 | values
        match_idx = np.searchsorted(entry_keys[:-1], lookup_keys)
        ranks = np.where(
            entry_keys[match_idx] == lookup_keys, (first_idx % _RARE)[match_idx], _RARE
        )

        gaps = np.diff(positions, prepend=-1)
        byte_pairs = np.column_stack([np.minimum(gaps, _RARE), ranks]).astype(np.uint8)
        escape_idx = np.flatnonzero(byte_pairs == _RARE)
        literals = np.column_stack([gaps, values]).take(escape_idx).astype(np.uint32)
        offsets = np.searchsorted(rows, np.arange(len(records) + 1))
        literal_column = _to_binary(literals, np.searchsorted(escape_idx, 2 * offsets))
        return [
            *(_to_binary(field_bytes, offsets) for field_bytes in byte_pairs.T),
            literal_column,
        ]

    def unpack(self, packed: pa.RecordBatch) -> np.ndarray:
        gaps, ranks = (
            _from_binary(packed[name], np.uint8) for name in PACKED_FIELDS[:2]
        )
        literals = _from_binary(packed["rare"], np.uint32)
        width = len(self.order)
        gap_escapes = np.flatnonzero(gaps == _RARE)
        rank_escapes = np.flatnonzero(ranks == _RARE)
        # Literals are ordered by position, with the gap before the value at each position.
        gaps = gaps.astype(np.intp)
        gaps[gap_escapes] = literals[
            np.arange(len(gap_escapes)) + np.searchsorted(rank_escapes, gap_escapes)
        ]
        positions = gaps.cumsum() - 1
        row_starts = positions // width * width
        columns = positions - row_starts
        values = self.common.take(
            (self.features * self.common.shape[1]).take(columns) + ranks
        )
        values[rank_escapes] = literals[
            np.arange(len(rank_escapes))
            + np.searchsorted(gap_escapes, rank_escapes, "right")
        ]
        words = np.tile(self.usual, len(packed))
        words[row_starts + self.order.take(columns)] = values
        return words.view(self.record)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def iter_key_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table per run of consecutive rows with the same integer ``key``."""

    def iter_slices():
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    for _, group in groupby(
        iter_slices(), lambda batch_slice: batch_slice[key][0].as_py()
    ):
        yield pa.Table.from_batches(group)


def group_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Group rows by the integer ``keys`` and return the reordered batch and group offsets."""
    key_values = np.array([batch[key].to_numpy() for key in keys])
    order = np.lexsort(key_values)
    boundaries = np.flatnonzero(np.diff(key_values.take(order, axis=1)).any(0)) + 1
    return batch.take(order), np.concatenate([[0], boundaries, [len(batch)]])


def serialize_rows(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to Arrow IPC with zstd. Columns compress far better than single rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_parcel(parcel: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(pa.py_buffer(parcel), options=options).read_next_batch()
