"""Substring deduplication using Rabin-Karp hashes over sliding windows of words.

A window is a duplicate if the same word sequence starts earlier, either in a document with a smaller
id or at an earlier position in the same document. All windows are evaluated against the original
input, so the first occurrence of a passage is kept. Texts shorter than a window are unchanged. See
the package docstring for how invalid rows are handled.

Each window has two hashes, computed by applying the same polynomial to two independent word hashes.
One selects a bucket of bounded size, and the other (64 bits) identifies the window within that
bucket. For non-adversarial text, the collision probability per window is therefore about 1e-13,
regardless of corpus size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from panelcast.llm.arrays import WordSpans, list_column, mix64, ranges, run_offsets
from panelcast.llm.corpus import (
    WORD_PATTERN,
    choose_group_count,
    map_slices,
    estimate_text_bytes,
    select_texts,
    join_doc_results,
)
from panelcast.llm.exchange import FAN_OUT, Exchange
from panelcast.llm.parcels import read_counts, read_hashes, route_by_hash
from panelcast.llm.shuffles import stage_and_release

WINDOW_WORDS = 20
TEXT_BYTES_PER_SLICE = 2 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20
# Base of the polynomial hash. It is odd, so it has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
# Modulo a power of two, a Thue-Morse sequence of about 1,000 words collides with its complement in
# any base. Windows over this limit are therefore hashed in segments, with bit mixing in between.
SEGMENT_WORDS = 32
SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"


def rolling_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Compute ``sum(row[start + i] * HASH_BASE**i)`` modulo 2**64 for each row and window start."""
    num_words = word_hashes.shape[1]
    powers = np.cumprod(np.full(num_words, HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(num_words, pow(HASH_BASE, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros((len(word_hashes), num_words + 1), np.uint64)
    np.cumsum(word_hashes * powers, axis=1, out=prefix_sums[:, 1:])
    return (prefix_sums[:, window:] - prefix_sums[:, :-window]).take(
        starts, axis=1
    ) * inverses[starts]


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Hash each window by chaining the ``rolling_hashes`` of its segments."""
    hashes = rolling_hashes(word_hashes, starts, min(window, SEGMENT_WORDS))
    for offset in range(SEGMENT_WORDS, window, SEGMENT_WORDS):
        segment_length = min(window - offset, SEGMENT_WORDS)
        hashes = mix64(hashes) + rolling_hashes(
            word_hashes, starts + offset, segment_length
        )
    return hashes


def _route_windows(texts: pa.RecordBatch, window: int, buckets: int) -> pa.Table:
    """Hash-partition the windows of ``texts``, which must be sorted by ascending ``doc_id``.

    A window already seen in this batch is a known duplicate and is partitioned by document instead.
    This limits skew: a very common passage is sent to its hash bucket only once per batch.
    """
    words = WordSpans(texts["text"])
    window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    word_hashes = np.stack([words.hashes(seed) for seed in range(2)])
    routing_keys, hashes = window_hashes(
        word_hashes, ranges(words.bounds[:-1], window_counts), window
    )
    doc_ids = np.repeat(texts["doc_id"].to_numpy().view(np.uint64), window_counts)
    is_duplicate = pd.Index(hashes).duplicated()
    routing_keys[is_duplicate], hashes[is_duplicate] = mix64(doc_ids[is_duplicate]), 0
    fields = {"hashes": hashes, "doc_ids": doc_ids, "starts": ranges(0, window_counts)}
    return route_by_hash(
        routing_keys, buckets, **fields, settled=is_duplicate.view(np.uint8)
    )


def _find_duplicate_windows(bucket: pa.Table, buckets: int) -> pa.Table:
    """Return all but the first occurrence of each window in a bucket, partitioned by document."""
    hashes = read_hashes(bucket["hashes"])
    starts = read_counts(bucket["starts"])
    doc_ids = read_hashes(bucket["doc_ids"]).view(np.int64)
    is_duplicate = read_counts(bucket["settled"]).astype(bool)
    group_ids, _ = pd.factorize(hashes)
    candidates = np.flatnonzero((np.bincount(group_ids)[group_ids] > 1) & ~is_duplicate)
    candidates = candidates[
        np.lexsort((starts[candidates], doc_ids[candidates], group_ids[candidates]))
    ]
    is_duplicate[np.delete(candidates, run_offsets(group_ids[candidates])[:-1])] = True
    dup_doc_ids = doc_ids[is_duplicate].view(np.uint64)
    return route_by_hash(
        mix64(dup_doc_ids.copy()),
        buckets,
        doc_ids=dup_doc_ids,
        starts=starts[is_duplicate],
    )


def _merge_windows(duplicates: pa.Table, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into spans."""
    doc_ids = read_hashes(duplicates["doc_ids"])
    starts = read_counts(duplicates["starts"])
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order].view(np.int64)
    starts = starts[order].astype(np.int32)
    runs = run_offsets(doc_ids, np.cumsum(np.diff(starts, prepend=0) > window))
    endpoints = starts[runs[:-1]], starts[runs[1:] - 1] + window
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    span_doc_ids = doc_ids[runs[:-1]]
    offsets = run_offsets(span_doc_ids)
    return pa.table(
        {"doc_id": span_doc_ids[offsets[:-1]], "spans": list_column(spans, offsets)}
    )


def repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains a duplicate window.

    Spans are the sorted, maximal intervals of word positions covered by duplicate windows. Each
    has a zero-based ``start`` and an exclusive ``end``. With more than ``fan_out`` buckets, windows
    are shuffled through intermediate relays, which does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_texts(docs)
    buckets = choose_group_count(
        docs.sparkSession, estimate_text_bytes(texts), TEXT_BYTES_PER_BUCKET
    )
    window_exchange = Exchange(
        buckets, ("hashes", "doc_ids", "starts", "settled"), fan_out
    )
    duplicate_exchange = Exchange(buckets, ("doc_ids", "starts"), fan_out)

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            routed_windows = _route_windows(batch, window, buckets)
            yield from window_exchange.send(
                routed_windows, batch["doc_id"][0].as_py()
            ).to_batches()

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        return duplicate_exchange.send(
            _find_duplicate_windows(bucket, buckets), bucket["address"][0].as_py()
        )

    merged_spans = (
        map_slices(
            texts,
            hash_windows,
            window_exchange.schema,
            TEXT_BYTES_PER_SLICE,
            by_id=True,
        )
        .transform(window_exchange.deliver)
        .groupBy("address")
        .applyInArrow(find_duplicates, duplicate_exchange.schema)
        .transform(duplicate_exchange.deliver)
        .groupBy("address")
        .applyInArrow(
            lambda duplicates: _merge_windows(duplicates, window), SPANS_SCHEMA
        )
    )
    return stage_and_release(merged_spans, "repeated-spans")


def remove_spans(text: str, spans: Iterable[dict[str, int]]) -> str:
    """Remove the given word spans from a text, including each word's trailing whitespace."""
    offsets = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [len(text)]
    parts, cursor = [], 0
    for span in spans:
        parts.append(text[cursor : offsets[span["start"]]])
        cursor = offsets[span["end"]]
    return "".join(parts) + text[cursor:]


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    trimmed_texts = (
        remove_spans(text.as_py(), text_spans.as_py()) if text_spans.is_valid else None
        for text, text_spans in zip(texts, spans)
    )
    return pa.array(trimmed_texts, pa.string())


def trim_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, the input row as ``doc``, ``spans`` (null if none) and ``kept_text``."""
    has_spans = col("spans").isNotNull()
    trimmed_text = arrow_udf(_remove_spans_batch, "string")(
        when(has_spans, col("doc.text")), "spans"
    )
    docs_with_spans = join_doc_results(docs, repeated_spans(docs, window), "left")
    return docs_with_spans.withColumn("kept_text", coalesce(trimmed_text, "doc.text"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving the formatting of the remainder.

    A document made up entirely of duplicate passages is kept, with no words left in its text.
    """
    trimmed_doc = col("doc").withField("text", col("kept_text"))
    return trim_repeats(docs, window).select(trimmed_doc.alias("doc")).select("doc.*")
