"""Shared helpers for corpus operators: document selection, word tokenization and task sizing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    min_by,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
)

from panelcast.functions.literals import quote
from panelcast.llm.arrays import MAX_SLICE_BYTES, SLICE_BYTES, slice_text_batches
from panelcast.sources.tables import table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Measured on rows serialized as JSON; roughly a million short rows.
BROADCAST_THRESHOLD_BYTES = 32 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold`` of a deterministic, uniform hash split by id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def max_rows_per_key(df: DataFrame, key: str) -> int:
    """Return the row count of the most frequent key. Only the key column is read."""
    return (
        df.groupBy(key).agg(count("*").alias("rows")).agg(F.max("rows")).first()[0] or 0
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the first row per key, ordered by ``order_by``.

    Ties are broken by the whole row. Full rows are shuffled only if there are duplicate keys.
    """
    df = df.filter(col(key).isNotNull())
    if max_rows_per_key(df, key) <= 1:
        return df
    row = struct(*map(quote, df.columns))
    first_row = min_by(row, struct(order_by, to_json(row)))
    return df.groupBy(key).agg(first_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and ``extra_columns``."""
    return deduplicate_by_key(docs.select("doc_id", "text", *extra_columns)).select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deduplicated documents to staged ``results`` on ``doc_id``.

    Document columns are nested in a ``doc`` struct to avoid name collisions. ``results`` is
    broadcast if its measured size is within the threshold, which avoids shuffling the texts.
    """
    size_bytes = results.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= BROADCAST_THRESHOLD_BYTES:
        results = broadcast(results)
    docs = deduplicate_by_key(docs)
    nested_docs = docs.select("doc_id", struct(*map(quote, docs.columns)).alias("doc"))
    return nested_docs.join(results, "doc_id", how)


def map_slices(
    texts: DataFrame,
    function: Callable,
    schema: str,
    size: int = SLICE_BYTES,
    by_id: bool = False,
) -> DataFrame:
    """Run ``mapInArrow`` with each partition split into slices of about ``size`` bytes of text.

    ``by_id`` first sorts each partition by ``doc_id``. Use it when slice boundaries determine how
    the output is shuffled: a retried task must produce the same slices regardless of input order.

    If the session has no Arrow batch size configured, it is set to the maximum slice size. Spark's
    default is sixteen times larger, and each task holds several copies of a batch off-heap.
    """
    conf = texts.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, MAX_SLICE_BYTES)
    if by_id:
        texts = texts.sortWithinPartitions("doc_id")
    return texts.mapInArrow(
        lambda batches: function(slice_text_batches(batches, size)), schema
    )


def estimate_text_bytes(texts: DataFrame) -> int:
    """Estimate the total text size in bytes, adding per-row overhead so empty texts count too."""
    return texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0


def choose_group_count(
    spark: SparkSession, total_size: int, max_group_size: int
) -> int:
    """Return the number of groups needed to stay within ``max_group_size`` and use every core."""
    return max(-(-total_size // max_group_size), spark.sparkContext.defaultParallelism)
