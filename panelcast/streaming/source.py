"""Helpers for reading a table as a file stream and processing all available micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from panelcast.functions.literals import quote
from panelcast.runtime.folders import Folder
from panelcast.sources.tables import read_table, table_path
from panelcast.spec import PanelSpec

DEFAULT_BATCHES = 3
# Upper bound on the data reprocessed after a failure, unless a single file is larger.
MAX_BATCH_BYTES = 256 << 30


def read_table_stream(
    data_dir: str,
    name: str,
    folder: Folder,
    spec: PanelSpec,
    batches: int = DEFAULT_BATCHES,
    columns: Sequence[str] | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's ``columns``, reading the current backlog in about ``batches`` micro-batches.

    More micro-batches are used if needed to keep each within ``max_batch_bytes``.

    A table stored as a folder is read in place, and files added later are picked up by the next
    run. A single-file table cannot be streamed, so it is first split into staging files under
    ``folder``. A restart reuses those files and fails if the source file has changed.
    """
    if batches < 1:
        raise ValueError("a stream needs at least one batch")
    spark = folder.spark
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name, spec)
    df = df.selectExpr(*map(quote, columns or df.columns))
    source = Folder(spark, path)
    if source.is_file():
        source = _stage_deliveries(
            df, source, folder, batches * spark.sparkContext.defaultParallelism
        )
    if (source_bytes := source.size()) > max_batch_bytes:
        rate_limit = {
            "maxBytesPerTrigger": min(-(-source_bytes // batches), max_batch_bytes)
        }
    else:
        num_files = len(spark.read.schema(df.schema).parquet(source.path).inputFiles())
        rate_limit = {"maxFilesPerTrigger": max(1, -(-num_files // batches))}
    stream = (
        spark.readStream.schema(df.schema).options(**rate_limit).parquet(source.path)
    )
    return stream.selectExpr(*map(quote, df.columns))


def _stage_deliveries(
    df: DataFrame, source_file: Folder, folder: Folder, num_files: int
) -> Folder:
    marker = folder.read_marker("deliveries.json")
    signature = source_file.signature()
    if not marker:
        df.repartition(num_files).write.parquet(folder / "deliveries", mode="overwrite")
        folder.write_marker("deliveries.json", {"source": signature})
    elif marker["source"] != signature:
        raise ValueError(
            f"{folder.path} was fed from another file ({marker['source']});"
            " use a new output folder, or deliver changes as new files of a folder"
        )
    return folder.child("deliveries")


def process_available_batches(
    stream: DataFrame, folder: Folder, batch_handler: Callable[[DataFrame, int], None]
) -> None:
    """Pass each available micro-batch's new and updated rows to ``batch_handler``, then stop.

    Offsets and state are checkpointed under ``folder``. After a failure, Spark replays the
    unfinished batch from the previous state with the same ID, so the handler must be idempotent
    per batch ID.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", folder / "offsets").start().awaitTermination()
