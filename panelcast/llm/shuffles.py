"""Helpers for salting skewed joins and cleaning up shuffle files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from panelcast.runtime.session import shuffle_partitions
from panelcast.runtime.workspace import stage

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SALTS_PER_PARTITION = 4

_lock = Lock()
# Maps each session with cleanup enabled to its original config value and a reference count.
_cleanup_sessions: dict[SparkSession, tuple[str, int]] = {}


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for writes made while this context is active.

    Threads may enter and exit in any order; the last to exit restores the original setting.
    """
    with _lock:
        original_value, ref_count = _cleanup_sessions.get(spark) or (
            spark.conf.get(SHUFFLE_CLEANUP_CONF),
            0,
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        _cleanup_sessions[spark] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _lock:
            _, ref_count = _cleanup_sessions.pop(spark)
            if ref_count > 1:
                _cleanup_sessions[spark] = original_value, ref_count - 1
            else:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, original_value)


def stage_and_release(df: DataFrame, name: str) -> DataFrame:
    """Stage ``df`` in the shared folder, then have Spark clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return stage(df, name)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to a lookup table with one row per join key.

    Rows are salted by the hash of ``salt_by``, and each lookup row is replicated only for the salts
    that occur with its key. ``df`` is read twice, so it should be staged or cheap to recompute.
    """
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")
