"""Train an n-gram model on a whole corpus, and score documents with its backoff automaton.

The model grows with the corpus, so it is stored as a table with one row per shard, where a shard is
a range of n-gram hashes. Frequent contexts therefore cause no skew, and each n-gram is stored once.
The task that aggregates a shard writes it to its bucket, and scoring reads it in place: each block
of documents looks up its distinct n-grams in the shards, builds the part of the automaton that
covers them, and traverses it.

Both steps shuffle several times the size of the text. They run in ``passes``, each over a subset of
the shards or documents, and release each pass's shuffle files before the next. The number of passes
trades runtime for scratch disk and never affects the result. Neither does ``fan_out``, the number
of shards or blocks above which n-grams are routed through relays.

Edge cases follow the package conventions: an empty text is a single end token. A model trained on
an empty corpus scores every text as 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import StructType

from panelcast.llm.arrays import (
    MAX_SLICE_BYTES,
    binary_column,
    lengths_to_offsets,
    column_bytes,
    group_hashes,
    ranges,
    run_offsets,
    sum_by_key,
)
from panelcast.llm.automaton import ROOT, Automaton, TokenStream
from panelcast.llm.corpus import (
    choose_group_count,
    map_slices,
    estimate_text_bytes,
    select_texts,
)
from panelcast.llm.exchange import Exchange
from panelcast.llm.parcels import (
    hash_to_partition,
    message_schema,
    read_counts,
    read_hashes,
    read_senders,
    with_senders,
    to_messages,
    varint_column,
)
from panelcast.llm.shuffles import releasing_shuffles, stage_and_release
from panelcast.runtime.buckets import (
    BucketedFolder,
    create_scratch_buckets,
    stage_in_buckets,
)
from panelcast.runtime.folders import Folder

ORDER = 3
PASSES = 4
TEXT_BYTES_PER_SHARD = 4 << 20
# A block has about a million distinct n-grams, enough to fill its messages to this many shards.
FAN_OUT = 16_384
# A shard maps its n-grams to their counts, and its contexts to their retained mass.
NGRAMS = ("keys", "counts")
CONTEXTS = ("contexts", "kept")
ENTRIES_SCHEMA = message_schema(*NGRAMS, *CONTEXTS)
SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model: bucketed ``entries``, plus total and distinct token counts."""

    entries: DataFrame
    order: int
    shards: int
    tokens: int
    vocabulary: int

    @staticmethod
    def _table(folder: Folder, shards: int) -> BucketedFolder:
        schema = StructType.fromDDL(ENTRIES_SCHEMA)
        return BucketedFolder(folder.child("entries"), schema, "address", shards)

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        folder = Folder(self.entries.sparkSession, path)
        if folder.has("entries"):
            raise FileExistsError(folder / "entries")
        self._table(folder, self.shards).append(self.entries)
        metadata = {
            name: value for name, value in vars(self).items() if name != "entries"
        }
        folder.write_marker("model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        folder = Folder(spark, path)
        metadata = folder.read_marker("model.json")
        if metadata is None:
            raise FileNotFoundError(f"there is no finished n-gram model in {path}")
        if "tokens" not in metadata:
            raise ValueError(f"the model in {path} has an older layout; fit it again")
        return cls(cls._table(folder, metadata["shards"]).read(), **metadata)

    def replicated(self, replicas: int) -> DataFrame:
        """Return the entries with each shard copied to ``replicas`` addresses, ``shards`` apart."""
        if replicas == 1:
            return self.entries
        max_address = lit(self.shards * replicas - 1).cast("long")
        addresses = explode(
            sequence("address", max_address, lit(self.shards).cast("long"))
        )
        with releasing_shuffles(self.entries.sparkSession):
            replicated_df = self.entries.withColumn("address", addresses)
            return stage_in_buckets(
                replicated_df, "replicas", "address", self.shards * replicas
            )


def _encode_entries(
    fields: tuple[str, str], keys: np.ndarray, values: np.ndarray
) -> dict[str, pa.Array]:
    """Encode sorted keys and their values as two single-row binary columns.

    Keys are delta-encoded and split into byte planes so that their high bytes compress well.
    """
    deltas = np.diff(keys, prepend=ROOT).view(np.uint8).reshape(-1, 8)
    planes = binary_column(
        np.ascontiguousarray(deltas.T).ravel(), np.array([0, deltas.size])
    )
    return dict(
        zip(fields, (planes, varint_column(values, np.array([0, len(values)]))))
    )


def _decode_entries(
    fields: tuple[str, str], shard: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    planes, values = (shard[name].drop_null() for name in fields)
    deltas = np.stack(np.split(column_bytes(planes)[0], 8), axis=1)
    return deltas.ravel().view(np.uint64).cumsum(), read_counts(values)


def _count_slice(
    texts: pa.Array, order: int, shards: int, pass_idx: int, passes: int
) -> pa.Table:
    """Count the n-grams whose shards are assigned to this pass."""
    keys, contexts = TokenStream(texts).ngrams_in_share(order, pass_idx, passes)
    sort_idx, group_offsets = group_hashes(keys)
    unique_idx = sort_idx.take(group_offsets[:-1])
    keys = keys.take(unique_idx)
    contexts = contexts.take(unique_idx)
    return to_messages(
        hash_to_partition(keys, shards),
        keys=keys,
        contexts=contexts,
        counts=np.diff(group_offsets),
    )


def _aggregate_ngrams(counted: pa.Table) -> pa.Table:
    """Sum a shard's counts by n-gram, and its discounted counts (count - 1) by context."""
    keys = read_hashes(counted["keys"])
    idx, counts = sum_by_key(keys, read_counts(counted["counts"]))
    keys = keys.take(idx)
    contexts = read_hashes(counted["contexts"]).take(idx)
    unigrams = counts[contexts == ROOT]
    repeated_idx = np.flatnonzero((counts > 1) & (contexts != ROOT))
    idx, partial_mass = sum_by_key(contexts[repeated_idx], counts[repeated_idx] - 1)
    return pa.table(
        {
            "address": counted["address"][:1],
            **_encode_entries(NGRAMS, keys, counts),
            **_encode_entries(CONTEXTS, contexts[repeated_idx[idx]], partial_mass),
            "tokens": [unigrams.sum()],
            "vocabulary": [len(unigrams)],
        }
    )


def _aggregate_contexts(credits: pa.Table) -> pa.Table:
    contexts = read_hashes(credits["contexts"])
    idx, retained_mass = sum_by_key(contexts, read_counts(credits["kept"]))
    return pa.table(
        {
            "address": credits["address"][:1],
            **_encode_entries(CONTEXTS, contexts[idx], retained_mass),
        }
    )


def _reduce_shards(
    parts: Iterable[DataFrame], total: Callable, schema: str, name: str, shards: int
) -> DataFrame:
    """Reduce each shard's messages to one row, in the task that writes the shard's bucket."""
    table = None
    for messages in parts:
        reduced_df = (
            messages.repartition(shards, "address")
            .groupBy("address")
            .applyInArrow(total, schema)
        )
        table = table or create_scratch_buckets(reduced_df, name, "address", shards)
        with releasing_shuffles(reduced_df.sparkSession):
            table.append(reduced_df)
    return table.read()


def fit_ngram_model(
    docs: DataFrame, order: int = ORDER, passes: int = PASSES, fan_out: int = FAN_OUT
) -> NgramModel:
    """Fit a model by counting every n-gram of up to ``order`` tokens in all documents."""
    if order < 1 or passes < 1:
        raise ValueError("the order and the number of passes must be at least 1")
    texts = select_texts(docs)
    text_bytes = estimate_text_bytes(texts)
    shards = passes * choose_group_count(
        docs.sparkSession, text_bytes, passes * TEXT_BYTES_PER_SHARD
    )
    ngram_exchange = Exchange(shards, ("keys", "contexts", "counts"), fan_out)
    context_exchange = Exchange(shards, CONTEXTS, fan_out)

    def count_pass(pass_idx: int) -> DataFrame:
        def count_ngrams(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices:
                messages = _count_slice(batch["text"], order, shards, pass_idx, passes)
                yield from ngram_exchange.send(
                    messages, batch["doc_id"][0].as_py()
                ).to_batches()

        by_id = not ngram_exchange.is_direct
        messages_df = map_slices(
            texts, count_ngrams, ngram_exchange.schema, MAX_SLICE_BYTES, by_id=by_id
        )
        return ngram_exchange.deliver(messages_df)

    def emit_context_mass(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            contexts, partial_mass = _decode_entries(CONTEXTS, shard)
            messages = to_messages(
                hash_to_partition(contexts, shards),
                contexts=contexts,
                kept=partial_mass,
            )
            yield from context_exchange.send(
                messages, shard["address"][0].as_py()
            ).to_batches()

    schema = f"{ENTRIES_SCHEMA}, tokens long, vocabulary long"
    ngrams_df = _reduce_shards(
        map(count_pass, range(passes)), _aggregate_ngrams, schema, "arcs", shards
    )
    partial_mass_df = context_exchange.deliver(
        ngrams_df.select("address", *CONTEXTS).mapInArrow(
            emit_context_mass, context_exchange.schema
        )
    )
    contexts_df = _reduce_shards(
        [partial_mass_df],
        _aggregate_contexts,
        message_schema(*CONTEXTS),
        "states",
        shards,
    )
    corpus_stats = (
        total or 0
        for total in ngrams_df.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    )
    entries = ngrams_df.select("address", *NGRAMS).join(
        contexts_df.hint("merge"), "address", "left"
    )
    return NgramModel(entries, order, shards, *corpus_stats)


def _lookup_values(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(query_keys), np.int64)
    idx = np.searchsorted(keys[:-1], query_keys)
    return values.take(idx) * (keys.take(idx) == query_keys)


def _serve_lookups(shard: int, requests: pa.Table, entries: pa.Table) -> pa.Table:
    """Look up each key's count and retained mass, in request order. Unknown keys return 0."""
    query_keys, (block_ids, sizes) = read_hashes(requests["keys"]), read_senders(
        requests
    )
    counts, retained_mass = (
        _lookup_values(query_keys, *_decode_entries(fields, entries))
        for fields in (NGRAMS, CONTEXTS)
    )
    return with_senders(
        to_messages(np.repeat(block_ids, sizes), counts=counts, kept=retained_mass),
        shard,
        sizes,
    )


def _merge_responses(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's counts and retained mass in key order; shards hold ascending key ranges."""
    shards, sizes = read_senders(responses)
    shard_order = np.argsort(shards)
    order = ranges(lengths_to_offsets(sizes)[shard_order], sizes[shard_order])
    return (
        read_counts(responses["counts"])[order],
        read_counts(responses["kept"])[order],
    )


def _score_block(
    docs: pa.Table, responses: pa.Table, order: int, tokens: int, vocabulary: int
) -> pa.Table:
    stream, (counts, retained_mass) = TokenStream(docs["text"]), _merge_responses(
        responses
    )
    # The first key is the root, which is not an n-gram and so is not stored in any shard.
    counts[0], retained_mass[0] = tokens, tokens - vocabulary
    automaton = Automaton(
        stream, order, stream.distinct_keys(order), counts, retained_mass
    )
    unigram_weights = np.log10(automaton.token_counts + 1) + automaton.unknown_weight
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": np.diff(stream.ends),
            "n_known": stream.per_document(np.sign(automaton.token_counts)),
            "train_tokens": np.full(len(docs), automaton.train_tokens),
            "base_score": stream.per_document(unigram_weights),
            "score": stream.per_document(automaton.traverse(stream.tokens)),
        }
    )


def score_documents(
    docs: DataFrame, model: NgramModel, passes: int = PASSES, fan_out: int = FAN_OUT
) -> DataFrame:
    """Compute each document's log10 probability under the model as ``score``.

    ``base_score`` is its log10 probability under a unigram model with add-one smoothing.
    ``n_tokens`` counts its words plus the end token, ``n_known`` counts those seen in training, and
    ``train_tokens`` is the total token count of the training corpus.
    """
    if passes < 1:
        raise ValueError("the number of passes must be at least 1")
    texts = select_texts(docs)
    order = model.order
    shards = model.shards
    text_bytes = estimate_text_bytes(texts)
    corpus_stats = (model.tokens, model.vocabulary)
    num_blocks = passes * choose_group_count(
        docs.sparkSession, text_bytes, passes * MAX_SLICE_BYTES
    )
    # Replicate the shards once, up front, if a pass covers more text than they were sized for.
    replicas = max(round(text_bytes / (passes * shards * TEXT_BYTES_PER_SHARD)), 1)
    replicated_df = model.replicated(replicas)
    # Each block queries only one replica, and each pass responds only to its own blocks.
    request_exchange = Exchange(
        shards * replicas, ("keys", "senders"), fan_out * replicas
    )
    response_exchange = Exchange(
        num_blocks, ("counts", "kept", "senders"), fan_out * replicas * passes
    )

    def send_requests(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        keys = TokenStream(block["text"]).distinct_keys(order)
        address = hash_to_partition(keys, shards) + shards * (
            block_id // passes % replicas
        )
        requests = with_senders(
            to_messages(address, keys=keys), block_id, np.diff(run_offsets(address))
        )
        return request_exchange.send(requests, block_id)

    def serve_requests(
        key: tuple[pa.Scalar], requests: pa.Table, entries: pa.Table
    ) -> pa.Table:
        shard = key[0].as_py()
        return response_exchange.send(_serve_lookups(shard, requests, entries), shard)

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, order, *corpus_stats)

    def score_pass(pass_idx: int) -> DataFrame:
        def group_by_block():
            blocks_df = texts.withColumn(
                "block", pmod(xxhash64("doc_id"), lit(num_blocks))
            )
            return blocks_df.filter(col("block") % passes == pass_idx).groupBy("block")

        responses = (
            group_by_block()
            .applyInArrow(send_requests, request_exchange.schema)
            .transform(request_exchange.deliver)
            .repartition(shards * replicas, "address")
            .groupBy("address")
            .cogroup(replicated_df.groupBy("address"))
            .applyInArrow(serve_requests, response_exchange.schema)
            .transform(response_exchange.deliver)
        )
        cogrouped = group_by_block().cogroup(responses.groupBy("address"))
        return stage_and_release(cogrouped.applyInArrow(score, SCORES_SCHEMA), "scores")

    return reduce(DataFrame.union, map(score_pass, range(passes)))
