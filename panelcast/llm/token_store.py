"""ORC storage for a tokenized corpus, sorted by ascending ``doc_id``.

``tokens/`` has one file (shard) per ``doc_id`` range. ORC run-length encodes the integers, splits
each file into stripes that tasks read in parallel, and keeps a row index and a Bloom filter on
``doc_id`` for data skipping on lookups. ``shards/`` is written last and records each shard's offset
in the global token stream. See the package docstring for how invalid rows are handled; an empty
text is encoded as just the end token id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count

from panelcast.llm.arrays import lengths_to_offsets, list_column
from panelcast.llm.corpus import (
    choose_group_count,
    map_slices,
    estimate_text_bytes,
    select_texts,
)
from panelcast.llm.tokens import broadcast_encoder
from panelcast.operators.ranking import with_running_totals

TEXT_BYTES_PER_SHARD = 32 << 20
# A shard is identified by its first doc_id.
TOKENS_SCHEMA = (
    "doc_id long, shard long, shard_offset long, n_tokens long, ids array<int>"
)
SHARDS_SCHEMA = (
    "shard long, last_doc_id long, documents long, shard_tokens long, shard_start long"
)
ORC_LAYOUT = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.stripe.size": str(8 << 20),
    "orc.rows.between.memory.checks": "1000",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 0
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new directory."""
    spark = docs.sparkSession
    texts = select_texts(docs)
    encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id, tokens_written = None, 0
        for batch in batches:
            shard_id = batch["doc_id"][0] if shard_id is None else shard_id
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard_id, len(batch)),
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": list_column(ids, offsets),
                }
            )
            tokens_written += len(ids)

    num_shards = choose_group_count(
        spark, estimate_text_bytes(texts), TEXT_BYTES_PER_SHARD
    )
    sorted_texts = texts.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    encoded = map_slices(sorted_texts, encode_shard, TOKENS_SCHEMA)
    encoded.write.options(**ORC_LAYOUT).orc(f"{path}/tokens")

    shard_stats = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("documents"),
            F.sum("n_tokens").alias("shard_tokens"),
        )
    )
    shard_offsets = with_running_totals(shard_stats, [], ["shard"], col("shard_tokens"))
    shard_offsets.selectExpr(
        *shard_stats.columns, "weight_before AS shard_start"
    ).write.orc(f"{path}/shards")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC scan. A partially written store raises an error.
    """
    shards = spark.read.schema(SHARDS_SCHEMA).orc(f"{path}/shards")
    if not shards.inputFiles():
        raise FileNotFoundError(f"the token store {path} was not finished")
    start = (col("shard_start") + col("shard_offset")).alias("start")
    joined = _read_tokens(spark, path).join(shards, "shard", "left")
    return joined.select("doc_id", start, "n_tokens", "ids")


def _checksums(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<i4", copy=False)
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    checksums = (
        zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])
    )
    return pa.array(checksums, pa.int64())


def ids_crc32(ids: Column | str) -> Column:
    """Compute the CRC-32 of a token id array, encoded as little-endian unsigned 32-bit integers."""
    return arrow_udf(_checksums, "long")(ids)
