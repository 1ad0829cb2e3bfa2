"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns and keep ``n_chars`` in sync with the text. The first stage drops rows with a null id, and
rows with duplicate ids count once until source mixing deliberately upsamples documents. Other
columns may be null or have any name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from panelcast.llm import language, mixing, packing, simhash, substrings
from panelcast.llm.corpus import read_documents
from panelcast.llm.shuffles import stage_and_release


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a prototype per labelled language; drop texts that match none or contain no letters.

    The cosine similarity threshold is 0.2 for texts with at least 400 letter trigrams, is lower for
    shorter texts, and does not apply below about 25. Null and empty texts are dropped, long texts
    are scored without truncation, and rows with a null ``lang`` are excluded from fitting.
    """
    prototypes = language.fit_prototypes(docs)
    return language.keep_known_languages(
        docs, prototypes, min_score=0.2, telling_ngrams=400
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2.

    Identical texts form one cluster, as do all texts that are null or have no words. Long texts are
    hashed without truncation.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word span that already occurred earlier in the corpus.

    The first occurrence, ordered by id and then position, is kept. Every document is returned,
    regardless of its original or remaining length, and null texts stay null.
    """
    deduped_df = substrings.remove_repeated_passages(docs, window=20)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match round-robin source weights of 1, 2 and 3.

    Texts that are null or have no words are never sampled, long texts are never truncated, and the
    null source is ordered last. Ties between documents of equal size are broken by id.
    """
    sizes = mixing.document_sizes(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(sizes, mixing.assign_round_robin_weights(sizes))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document copy and pack the chunks into sequences of 2,048 tokens.

    A null or empty text yields only the end token, and long texts are split into chunks. Rows with
    the same id are all packed and are distinguished by ``copy``.
    """
    return packing.pack(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage_and_release(stage_fn(spark, docs, sf_dir), name)
    return docs
