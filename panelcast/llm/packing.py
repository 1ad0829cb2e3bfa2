"""Pack tokenised documents into fixed-length sequences using first-fit decreasing in random groups.

A document is split only if it is longer than a sequence, into full-length chunks and a remainder.
Groups are assigned by a seeded hash and have a bounded expected size, so the result is
deterministic and skew in sources, lengths or duplicates cannot overload a task.

Unlike the other operators, packing keeps duplicate rows, because a data mix repeats documents on
purpose. Rows with the same id are numbered from 0 as ``copy``, ordered by text, and assigned to
groups independently. Rows with a null id are dropped, a null or empty text encodes to just the end
id, and other columns are ignored. Chunks of equal length are placed in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.llm.arrays import binary_column, lengths_to_offsets, ranges
from panelcast.llm.corpus import map_slices, max_rows_per_key, estimate_text_bytes
from panelcast.llm.tokens import broadcast_encoder
from panelcast.operators.ranking import with_running_totals

SEQUENCE_TOKENS = 2_048
TEXT_BYTES_PER_GROUP = 8 << 20
# Limits how many rows of one id a task numbers together, and how many copies one row explodes into.
ROWS_PER_ID = 64
ID_BYTES = 4
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset within it, using first-fit bin packing.

    Bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so finding and updating a bin takes logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _distribute_skewed_duplicates(
    df: DataFrame, max_copies: int, tasks: int
) -> DataFrame:
    """Number each id's rows in slices, then repeatedly split and repartition large copy ranges."""
    counts_df = df.groupBy("doc_id", "text").count()
    numbered_df = with_running_totals(
        counts_df, ["doc_id"], ["text"], col("count"), single_window_rows=0
    )
    ranges_df = numbered_df.selectExpr(
        "doc_id",
        "text",
        "weight_before AS first_copy",
        "weight_before + count - 1 AS last_copy",
    )
    while max_copies > ROWS_PER_ID:
        max_copies = max(-(-max_copies // ROWS_PER_ID), ROWS_PER_ID)
        range_starts = sequence("first_copy", "last_copy", lit(max_copies).cast("long"))
        ranges_df = (
            ranges_df.withColumn("first_copy", explode(range_starts))
            .withColumn(
                "last_copy", least("last_copy", col("first_copy") + max_copies - 1)
            )
            .repartition(tasks, "doc_id", "first_copy")
        )
    return ranges_df


def _with_copy_ranges(docs: DataFrame, tasks: int) -> DataFrame:
    """Collapse duplicate rows into ranges of copy numbers, ``first_copy`` to ``last_copy``."""
    valid_df = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    max_copies = max_rows_per_key(valid_df, "doc_id")
    if max_copies <= 1:
        return valid_df.selectExpr("*", "0L AS first_copy", "0L AS last_copy")
    if max_copies > ROWS_PER_ID:
        return _distribute_skewed_duplicates(valid_df, max_copies, tasks)
    running_count = F.sum("count").over(Window.partitionBy("doc_id").orderBy("text"))
    range_cols = {
        "first_copy": running_count - col("count"),
        "last_copy": running_count - 1,
    }
    return (
        valid_df.groupBy("doc_id", "text").count().withColumns(range_cols).drop("count")
    )


def _split_documents(
    docs: pa.RecordBatch, token_ids: np.ndarray, bounds: np.ndarray, chunk_size: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(bounds)
    chunk_counts = -(-doc_lengths // chunk_size)
    doc_idx = np.repeat(np.arange(len(docs)), chunk_counts)
    start = ranges(0, chunk_counts) * chunk_size
    length = np.minimum(doc_lengths[doc_idx] - start, chunk_size)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": binary_column(token_ids.astype("<u4"), lengths_to_offsets(length)),
            "first_copy": docs["first_copy"].take(doc_idx),
            "last_copy": docs["last_copy"].take(doc_idx),
        }
    )


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 1,
    seed: int = 0,
    group_bytes: int = TEXT_BYTES_PER_GROUP,
) -> DataFrame:
    """Return one row per document chunk, with its assigned ``sequence_id`` and ``offset``.

    ``start``, ``length`` and ``doc_tokens`` are measured in tokens, and ``ids`` holds the chunk's
    token ids as little-endian uint32. Sequence ids are unique, but not consecutive.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence has at least one token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    num_groups = max(-(-estimate_text_bytes(docs) // group_bytes), 1)

    def encode(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            yield _split_documents(
                batch, *encoder.value.encode(batch["text"], end_id), sequence_tokens
            )

    def pack_group(chunks: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("draw", "doc_id", "copy", "start")
        ]
        chunks = chunks.sort_by([("length", "descending"), *tiebreakers])
        bins, offsets = first_fit(chunks["length"].to_pylist(), sequence_tokens)
        sequence_ids = np.array(bins) * num_groups + chunks["group"].to_numpy()
        return (
            chunks.drop_columns(["draw", "group"])
            .append_column("sequence_id", pa.array(sequence_ids))
            .append_column("offset", pa.array(offsets))
        )

    return (
        _with_copy_ranges(docs, num_groups)
        .transform(
            map_slices, encode, f"{PIECES_SCHEMA}, first_copy long, last_copy long"
        )
        .withColumn("copy", explode(sequence("first_copy", "last_copy")))
        .drop("first_copy", "last_copy")
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "copy"))
        .withColumn("group", pmod("draw", lit(num_groups)))
        .groupBy("group")
        .applyInArrow(
            pack_group, f"{PIECES_SCHEMA}, copy long, sequence_id long, offset long"
        )
    )


def build_padded_sequences(
    chunks: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Build training sequences, each with its padded ``ids`` and the ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            rpad(token_ids, sequence_tokens * ID_BYTES, padding).alias("ids"),
        )
    )
