"""Task-local ragged array helpers, using flat NumPy values and row offsets (``bounds``)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text processed at a time. Task memory is bounded by this or by the longest text.
SLICE_BYTES = 1 << 20
MAX_SLICE_BYTES = 4 << 20
SHORT_WORD_BYTES = 48
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every row."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort 64-bit hashes, and the offsets of runs of equal sorted hashes.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of
    its hash. A second sort corrects the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order.take(correction)
        sorted_hashes = sorted_hashes.take(correction)
    return order, run_offsets(sorted_hashes)


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return one row index per distinct hash key, in key order, and each column's per-key sums."""
    order, offsets = group_hashes(keys)
    totals = (
        np.diff(lengths_to_offsets(column.take(order)).take(offsets))
        for column in columns
    )
    return order.take(offsets[:-1]), *totals


def single_chunk(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary column from the bytes of each row's values."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, which must have no nulls."""
    column = single_chunk(column).cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``.

    Unused Arrow pool memory is released after each slice, as NumPy could not otherwise reuse it.
    """
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        slice_offsets = run_offsets(byte_offsets // target_bytes)
        for start, end in zip(slice_offsets, slice_offsets[1:]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(single_chunk(texts))
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values in place with the bijective SplitMix64 finalizer."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


class WordSpans:
    """Byte spans of the words in a text column. ``bounds`` holds the per-text word offsets."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data, text_offsets = column_bytes(texts)
        self._data = np.append(data, np.zeros(8, np.uint8))
        in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        self._starts = np.flatnonzero(in_word > continues_word[:-1])
        self._lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - self._starts
        self.bounds = np.searchsorted(self._starts, text_offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word. Short words use a vectorized path, 8 bytes per step."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        length_seeds = mix64(
            np.arange(SHORT_WORD_BYTES + 1, dtype=np.uint64) + np.uint64(seed + 1 << 32)
        )

        def mix_block(hashes, offsets, remaining):
            return mix64(
                hashes ^ blocks[offsets] & LOW_BYTE_MASKS.take(remaining, mode="clip")
            )

        hashes = mix_block(
            length_seeds.take(self._lengths, mode="clip"), self._starts, self._lengths
        )
        pending = np.flatnonzero(self._lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining = self._lengths[pending] - offset
            hashes[pending] = mix_block(
                hashes[pending], self._starts[pending] + offset, remaining
            )
            pending = pending[remaining > 8]
        for word_idx, start, length in zip(
            pending, self._starts[pending], self._lengths[pending]
        ):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self._data[start : start + length], seed
            )
        return hashes
