"""Count the frequent n-grams of a corpus using the dictionary of its prefix-free parse.

Texts are lowercased (ASCII only) and split into segments at punctuation and line breaks. Within a
segment, a window of words is a *trigger* if its hash is a multiple of a modulus, and a chunk runs
from the start of one trigger to the end of the next (Boucher et al., 2019). Chunk boundaries are
content-defined, so a repeated passage yields the same chunks wherever it occurs, and the dictionary
stores each chunk once with its frequency. Adjacent chunks overlap by a window, which is one word
shorter than the longest n-gram. An n-gram belongs to the chunk in which it starts before the
closing trigger, so each occurrence is counted by exactly one chunk, which fully contains it.

Nearly all distinct n-grams are rare, so they are first counted by hash, which can only overcount.
Only candidates that reach the threshold are then counted exactly by text. Frequent hashes are kept
in a fixed-size bitmap filter; false positives increase as it fills, but never affect the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from panelcast.llm.arrays import (
    WordSpans,
    binary_column,
    lengths_to_offsets,
    column_bytes,
    list_column,
    mix64,
    ranges,
    run_offsets,
    split_words,
    sum_by_key,
)
from panelcast.llm.corpus import (
    choose_group_count,
    map_slices,
    estimate_text_bytes,
    select_texts,
)
from panelcast.llm.parcels import hash_to_partition
from panelcast.llm.shuffles import stage_and_release

# Characters that end a segment.
SEGMENT_DELIMITERS = b".,;:!?\x0a\x0b\x0c\x0d"
UNDETERMINED_LANGUAGE = "und"
BOUNDARY_MODULUS = 16
BITMAP_FILTER_BITS = 1 << 27
TEXT_BYTES_PER_SLICE = 2 << 20
TEXT_BYTES_PER_SHARD = 8 << 20


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased segments of the texts and the source row index of each segment."""
    data, offsets = column_bytes(pc.ascii_lower(texts))
    delimiter_idx = np.flatnonzero(
        np.isin(np.arange(256), list(SEGMENT_DELIMITERS)).take(data)
    )
    data = data.copy()
    data[delimiter_idx] = ord(" ")
    boundaries = np.union1d(offsets, delimiter_idx)
    return (
        binary_column(data, boundaries).view(pa.string()),
        offsets.searchsorted(boundaries[:-1], "right") - 1,
    )


def _extend_ngram_hashes(
    keys: np.ndarray, word_hashes: np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` words starting at each position, given the hashes for ``length - 1``."""
    return mix64(keys + np.roll(word_hashes, 1 - length))


def _join_words(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(
        list_column(words.take(ranges(starts, lengths)), lengths_to_offsets(lengths)),
        " ",
    )


def _chunk_batch(batch: pa.RecordBatch, window: int, modulus: int) -> pa.RecordBatch:
    segments, source_rows = _split_segments(batch["text"])
    words, offsets = split_words(segments)
    hashes = WordSpans(segments).hashes()
    keys = np.zeros(len(words), np.uint64)
    for length in range(1, window + 1):
        keys = _extend_ngram_hashes(keys, hashes, length)
    segment_idx = np.arange(len(segments)).repeat(np.diff(offsets))
    remaining = offsets[1:].take(segment_idx) - np.arange(len(words))
    is_chunk_start = (keys % np.uint64(modulus) == 0) & (remaining > window)
    is_chunk_start[run_offsets(segment_idx)[:-1]] = True
    starts = np.flatnonzero(is_chunk_start)
    owned_counts = np.diff(starts, append=len(words))
    return pa.record_batch(
        {
            "lang": batch["lang"].take(source_rows[segment_idx[starts]]),
            "text": _join_words(
                words, starts, np.minimum(owned_counts + window, remaining[starts])
            ),
            "owned": owned_counts.astype(np.int32),
        }
    )


def build_chunk_dictionary(
    docs: DataFrame, window: int, modulus: int = BOUNDARY_MODULUS
) -> DataFrame:
    """Return the distinct chunks per ``lang``, with columns ``text``, ``owned`` and ``frequency``.

    ``owned`` is the number of words in a chunk, excluding the trigger shared with the next chunk.
    """
    if window < 1 or modulus < 1:
        raise ValueError("the window and the modulus must be at least 1")
    lang_col = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE)).alias(
        "lang"
    )
    chunks = map_slices(
        select_texts(docs, "lang").select("text", lang_col),
        lambda slices: (_chunk_batch(batch, window, modulus) for batch in slices),
        "lang string, text string, owned int",
    )
    return chunks.groupBy("lang", "text", "owned").agg(count("*").alias("frequency"))


def _iter_candidate_ngrams(
    chunks: pa.RecordBatch,
    max_length: int,
    bitmap: np.ndarray,
    max_filtered_length: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each length with the start positions, hashes and chunk indices of candidate n-grams.

    ``bitmap`` covers n-grams of up to ``max_filtered_length`` words. A longer n-gram can be
    frequent only if both of its (n - 1)-grams are candidates (Apriori pruning).
    """
    words = WordSpans(chunks["text"])
    hashes = words.hashes()
    lengths = np.diff(words.bounds)
    chunk_idx = np.arange(len(chunks)).repeat(lengths)
    positions = ranges(0, lengths)
    is_owned = positions < chunks["owned"].to_numpy().take(chunk_idx)
    remaining = lengths.take(chunk_idx) - positions
    keys = chunks["lang_hash"].to_numpy().view(np.uint64).take(chunk_idx)
    starts = np.arange(len(hashes))
    for length in range(1, max_length + 1):
        keys = mix64(keys + hashes.take(starts + (length - 1)))
        if length <= max_filtered_length:
            bit_idx = keys.view(np.int64) & 8 * len(bitmap) - 1
            hits = np.flatnonzero(
                bitmap.take(bit_idx >> 3) >> (bit_idx & 7).astype(np.uint8) & 1
            )
            starts, keys = starts.take(hits), keys.take(hits)
        owned_idx = np.flatnonzero(is_owned.take(starts))
        yield length, starts.take(owned_idx), keys.take(owned_idx), chunk_idx.take(
            starts.take(owned_idx)
        )
        extendable = np.flatnonzero(
            (np.diff(starts) == 1) & (remaining.take(starts[:-1]) > length)
        )
        starts = starts.take(extendable)
        keys = keys.take(extendable)


def _find_frequent_hashes(
    chunks: DataFrame,
    lengths: range,
    bitmap: Broadcast,
    min_count: int,
    num_shards: int,
) -> DataFrame:
    """Return the low bits of n-gram hashes of the given ``lengths`` that reach ``min_count``.

    Each slice pre-aggregates its counts and emits one row per shard for that shard's hash range.
    """

    def count_hashes(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            levels = _iter_candidate_ngrams(
                batch, lengths[-1], bitmap.value, lengths[0] - 1
            )
            candidates = [
                (keys, chunk_idx)
                for length, _, keys, chunk_idx in levels
                if length in lengths
            ]
            keys, chunk_idx = map(np.concatenate, zip(*candidates))
            unique_idx, counts = sum_by_key(
                keys, batch["frequency"].to_numpy().take(chunk_idx)
            )
            keys = keys.take(unique_idx)
            shard_ids = hash_to_partition(keys, num_shards)
            offsets = run_offsets(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "hashes": list_column(keys.astype(np.int32), offsets),
                    "counts": list_column(
                        np.minimum(counts, min_count).astype(np.int32), offsets
                    ),
                }
            )

    def reduce_shard(shard: pa.Table) -> pa.Table:
        hashes, counts = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("hashes", "counts")
        )
        unique_idx, counts = sum_by_key(hashes.astype(np.uint64) << 32, counts)
        return pa.table({"hash": hashes[unique_idx[counts >= min_count]]})

    schema = "shard long, hashes array<int>, counts array<int>"
    partial_counts = map_slices(
        chunks.drop("lang"), count_hashes, schema, TEXT_BYTES_PER_SLICE
    )
    return stage_and_release(
        partial_counts.groupBy("shard").applyInArrow(reduce_shard, "hash int"), "hashes"
    )


def _add_to_bitmap(bitmap: np.ndarray, hashes: DataFrame) -> np.ndarray:
    """Copy the bitmap and set the bits for ``hashes``. Collects at most one row per 64 bits."""
    bitmap_words = (
        hashes.selectExpr(f"hash & {8 * len(bitmap) - 1} AS bit")
        .groupBy(expr("bit DIV 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .toArrow()
    )
    bitmap = bitmap.copy()
    bitmap.view("<i8")[bitmap_words["cell"].to_numpy()] |= bitmap_words[
        "bits"
    ].to_numpy()
    return bitmap


def find_frequent_ngrams(
    dictionary: DataFrame,
    max_length: int,
    min_count: int,
    sieve_bits: int = BITMAP_FILTER_BITS,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and exact ``count`` of n-grams seen at least ``min_count`` times.

    The dictionary is scanned several times. Its window must be at least ``max_length - 1`` words.
    """
    if (
        not 1 <= min_count < 2**31
        or not 64 <= sieve_bits <= 2**31
        or sieve_bits.bit_count() > 1
    ):
        raise ValueError(
            "the count must be a positive int, and the sieve 2**6 to 2**31 bits"
        )
    spark = dictionary.sparkSession
    chunks = dictionary.withColumn("lang_hash", xxhash64("lang"))
    num_shards = choose_group_count(
        spark, estimate_text_bytes(dictionary), TEXT_BYTES_PER_SHARD
    )
    bitmap = spark.sparkContext.broadcast(np.zeros(sieve_bits // 8, np.uint8))
    # Filtering on frequent bigrams prunes most longer n-grams, so one more pass covers them all.
    for lengths in filter(
        None, (range(1, min(max_length, 2) + 1), range(3, max_length + 1))
    ):
        hashes = _find_frequent_hashes(chunks, lengths, bitmap, min_count, num_shards)
        bitmap.unpersist()
        bitmap = spark.sparkContext.broadcast(_add_to_bitmap(bitmap.value, hashes))

    def count_phrases(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            words = split_words(batch["text"])[0]
            languages = batch["lang"].dictionary_encode()
            for length, starts, _, chunk_idx in _iter_candidate_ngrams(
                batch, max_length, bitmap.value, max_length
            ):
                phrases = _join_words(
                    words, starts, np.full(len(starts), length)
                ).dictionary_encode()
                phrase_ids = phrases.indices.to_numpy()
                lang_ids = languages.indices.to_numpy()[chunk_idx]
                unique_idx, counts = sum_by_key(
                    mix64(
                        phrase_ids.astype(np.uint64) << 32 | lang_ids.astype(np.uint64)
                    ),
                    batch["frequency"].to_numpy().take(chunk_idx),
                )
                key_columns = languages.dictionary.take(
                    lang_ids[unique_idx]
                ), phrases.dictionary.take(phrase_ids[unique_idx])
                yield pa.record_batch(
                    [*key_columns, counts], ["lang", "phrase", "count"]
                )

    return (
        map_slices(
            chunks,
            count_phrases,
            "lang string, phrase string, count long",
            TEXT_BYTES_PER_SLICE,
        )
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
