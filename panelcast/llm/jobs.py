"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    try_sum,
)

from panelcast.llm import (
    collocations,
    fingerprints,
    language,
    licenses,
    minhash,
    mixing,
    ngram_model,
    packing,
    product_codes,
    simhash,
    substrings,
    token_store,
    top_k,
)
from panelcast.llm.corpus import in_fold, read_documents, extract_words
from panelcast.llm.shuffles import salted_lookup
from panelcast.llm.signatures import MinHash
from panelcast.runtime.workspace import resolve_output_folder, stage
from panelcast.sources.tables import table_path


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by integer inner product for every fiftieth embedding."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select("vec_id", top_k.quantise("embedding").alias("vector"))
    return top_k.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def fingerprint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's mergeable sketch and estimated distinct shingle count."""
    return fingerprints.fingerprint_documents(read_documents(spark, data_dir))


def export_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store and read back each one's location and checksum."""
    path = resolve_output_folder(spark, output_dir, "export_token_ids").path
    token_store.write_token_store(read_documents(spark, data_dir), path)
    stored = token_store.read_token_store(spark, path)
    return stored.withColumn("ids_crc32", token_store.ids_crc32("ids")).drop("ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and retained-word digest."""
    trimmed = substrings.trim_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    zero = lit(0).cast("long")
    num_removed = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return trimmed.select(
        "doc_id",
        coalesce(num_removed, zero).alias("n_removed"),
        extract_words(col("kept_text")).alias("kept"),
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each segment."""
    return packing.pack(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with round-robin source weights of 1, 2 and 3."""
    sizes = mixing.document_sizes(read_documents(spark, data_dir))
    return mixing.plan_mix(sizes, mixing.assign_round_robin_weights(sizes)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    predicted = language.identify_languages(
        docs, language.fit_prototypes(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_scan(spark: SparkSession, data_dir: str, table: str = "files") -> DataFrame:
    """Detect each file's declared or inherited licenses.

    ``table`` must have ``doc_id``, ``repo``, ``path`` and ``text`` columns.
    """
    return licenses.scan_licenses(spark.read.parquet(table_path(data_dir, table)))


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log10 probability, holding out a seventh from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    scores = ngram_model.score_documents(
        docs, ngram_model.fit_ngram_model(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def minhash_dedup(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group documents with at least ``percent`` shingle overlap and flag one to keep per group."""
    groups = minhash.minhash_groups(read_documents(spark, data_dir), MinHash(percent))
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantize embeddings to four-byte hex codes, with per-vector and per-label errors.

    Components are first scaled by 1,024 and rounded down. Null labels form a single group.
    """
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vector = top_k.quantise("embedding", 1_024).alias("vector")
    vectors = embeddings.select("vec_id", vector, array("label").alias("label"))
    codebooks = product_codes.fit_codebooks(vectors)
    codes = stage(
        product_codes.encode_vectors(vectors, codebooks, keep=["label"]), "codes"
    )
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    return salted_lookup(codes, label_errors, "label", "vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def mine_collocations(
    spark: SparkSession, data_dir: str, limit: int = 2_000
) -> DataFrame:
    """Return each language's top-scoring phrases of 2 to 5 words with at least 100 occurrences."""
    scored = collocations.score_collocations(read_documents(spark, data_dir))
    return collocations.top_collocations(scored, limit)
