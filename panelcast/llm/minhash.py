"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

A document is represented by its set of word shingles, with ASCII letters lower-cased; a text
shorter than a shingle is a single shingle. A text without words has the empty set and matches
nothing, not even another such text. See the package documentation for how invalid rows are handled.

Candidate pairs are never materialised as rows. Identical sets are deduplicated, and documents that
share an LSH bucket (a signature band) are partitioned into blocks of bounded size, whose tasks
return only the edges between near-duplicates:

1. Every document is assigned to the block of its *anchor*, the smallest id in any of its buckets.
   An oversized group is split across blocks, each of which gets a copy of the anchor and of a few
   *representatives* of the others, so any number of near-duplicates are connected in linear time.
2. The members outside a bucket's largest component are its *stragglers*. Texts generated from one
   template can leave more than a block of them. In that case, each unresolved document's
   *exclusive* shingles, those in no other unresolved document, are counted. Members with too many
   to reach the threshold are pruned from the bucket, and the rest are compared with its *hub*, the
   member with the fewest. This also takes linear time.
3. A bucket that still spans several blocks and components is resolved exhaustively. Its stragglers
   are compared with all its other members, one pair of blocks per task.

No bucket is capped or sampled, so the block size never affects the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.components import connected_components
from panelcast.llm.corpus import map_slices, select_texts, join_doc_results
from panelcast.llm.shuffles import salted_lookup, stage_and_release
from panelcast.llm.signatures import BAND_BYTES, SKETCH_FIELDS, MinHash
from panelcast.runtime.workspace import stage

BLOCK_DOCUMENTS = 512
# When sizing blocks, a document counts as one extra document per this many shingles.
SHINGLES_PER_PLACE = 1_024
DOCUMENTS_PER_REPRESENTATIVE = 8
TEXT_BYTES_PER_SLICE = 1 << 19


def minhash_sketches(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Compute ``n_shingles``, the shingle set's ``digest`` and the ``signature`` per ``doc_id``."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **scheme.sketch(batch["text"])}
            )

    return map_slices(
        select_texts(docs),
        sketch_batches,
        f"doc_id long, {SKETCH_FIELDS}",
        TEXT_BYTES_PER_SLICE,
    )


def _find_shared_buckets(sketches: DataFrame, scheme: MinHash) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``anchor`` (its smallest id) for multi-document buckets."""

    def hash_band(band: Column) -> Column:
        return xxhash64(band, substring("signature", band * BAND_BYTES + 1, BAND_BYTES))

    bucket_keys = transform(sequence(lit(0), lit(scheme.bands - 1)), hash_band)
    members = sketches.select("doc_id", explode(bucket_keys).alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), count("*").alias("n")
    )
    shared_buckets = stage_and_release(
        bucket_sizes.filter("n > 1").drop("n"), "shared-buckets"
    )
    return salted_lookup(members, shared_buckets, "bucket", "doc_id").filter(
        "anchor IS NOT NULL"
    )


def _block_id(salt: Column) -> Column:
    return xxhash64("home", pmod(salt, col("blocks")))


def _assign_blocks(rows: DataFrame, group_key: Column, block_size: int) -> DataFrame:
    """Add ``block`` by hash-partitioning each ``group_key`` into as many ``blocks`` as needed."""
    rows = rows.withColumn("home", group_key)
    weighted_count = F.sum(1 + expr(f"n_shingles DIV {SHINGLES_PER_PLACE}"))
    block_counts = rows.groupBy("home").agg(
        ceil(weighted_count / block_size).alias("blocks")
    )
    with_counts = salted_lookup(rows, block_counts, "home", "doc_id")
    return stage(
        with_counts.withColumn("block", _block_id(xxhash64("doc_id"))), "blocks"
    )


def _links(seats: DataFrame, candidates: DataFrame, scheme: MinHash) -> DataFrame:
    """Join texts to the assignments in ``seats`` and find near-duplicate edges per ``cell``."""
    cells = salted_lookup(
        seats, candidates.select("doc_id", "text", "signature"), "doc_id", "cell"
    )
    edges = cells.groupBy("cell").applyInArrow(
        lambda cell: scheme.links(cell), "a long, b long"
    )
    return stage_and_release(edges, "links")


def _assign_anchor_cells(blocks: DataFrame) -> DataFrame:
    """Assign each document and its anchor to the cell for the document's block.

    Replicated representatives connect a large group's blocks even if the anchor matches nothing.
    """
    is_representative = (
        xxhash64("doc_id", lit("envoy")) % DOCUMENTS_PER_REPRESENTATIVE == 0
    )
    replica_block = when(is_representative, _block_id(F.hash("doc_id"))).otherwise(
        col("block")
    )
    pairs = "stack(3, block, doc_id, block, anchor, abroad, doc_id) AS (cell, doc_id)"
    assignments = (
        blocks.withColumn("abroad", replica_block).selectExpr(pairs).distinct()
    )
    return assignments.withColumn("component", col("doc_id"))


def _find_unresolved_buckets(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the members of buckets that may still contain undiscovered edges.

    Each row includes its bucket's largest component (``main``) and number of ``stragglers``.
    """
    member_blocks = stage(
        members.select("doc_id", "bucket").join(blocks, "doc_id"), "members"
    )
    component_stats = member_blocks.groupBy("bucket", "component").agg(
        count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high")
    )
    buckets = component_stats.groupBy("bucket").agg(
        max_by("component", struct("n", "component")).alias("main"),
        (F.sum("n") - F.max("n")).alias("stragglers"),
        ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
    )
    unresolved = buckets.filter("is_open").drop("is_open")
    return salted_lookup(member_blocks, unresolved, "bucket", "doc_id").filter(
        "main IS NOT NULL"
    )


def _count_exclusive_shingles(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Count the shingles unique to each ``doc_id`` as ``n_own``, omitting documents with none."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = scheme.shingle_hashes(batch["text"])
            hashes, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].take(
                offsets.searchsorted(first_indices, "right") - 1
            )
            yield pa.record_batch(
                {"shingle": hashes.view(np.int64), "doc_id": doc_ids, "n": counts}
            )

    batch_counts = map_slices(
        texts, count_shingles, "shingle long, doc_id long, n long", TEXT_BYTES_PER_SLICE
    )
    totals = batch_counts.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("n").alias("n")
    )
    exclusive_counts = (
        totals.filter("n = 1").groupBy("doc_id").agg(count("*").alias("n_own"))
    )
    return stage_and_release(exclusive_counts, "own-shingles")


def _filter_linkable_members(
    members: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Keep members whose Jaccard upper bound reaches the threshold, adding their bucket's ``hub``.

    The intersection is at most a member's non-exclusive shingles. The other document adds at least
    its exclusive shingles to the union, and at least its excess over that maximum intersection.
    """
    texts = candidates["doc_id", "text"].join(
        members[["doc_id"]].distinct(), "doc_id", "left_semi"
    )
    member_stats = members.join(
        _count_exclusive_shingles(texts, scheme), "doc_id", "left"
    ).fillna({"n_own": 0})
    member_stats = stage(
        member_stats["bucket", "n_own", "n_shingles", "doc_id"], "members"
    )
    buckets = member_stats.groupBy("bucket").agg(
        F.min(struct("n_own", "n_shingles", "doc_id")).alias("hub"),
        F.min("n_shingles").alias("smallest"),
    )
    max_overlap = col("n_shingles") - col("n_own")
    min_union = col("n_shingles") + greatest("hub.n_own", col("smallest") - max_overlap)
    with_hubs = salted_lookup(member_stats, buckets, "bucket", "doc_id")
    return stage(
        with_hubs.filter(100 * max_overlap >= scheme.percent * min_union),
        "within-reach",
    )


def _assign_hub_cells(members: DataFrame, block_size: int) -> DataFrame:
    """Assign cells with ``_assign_anchor_cells``, using each member's minimum hub as its anchor."""
    documents = members.groupBy("doc_id", "n_shingles").agg(
        F.min("hub")["doc_id"].alias("anchor")
    )
    return _assign_anchor_cells(_assign_blocks(documents, col("anchor"), block_size))


def _assign_unresolved_cells(members: DataFrame, block_size: int) -> DataFrame:
    """Assign cells so that each straggler shares one with every other member of its bucket.

    Stragglers get separate blocks; otherwise a few of them would force an all-pairs comparison of
    a large group's blocks.
    """
    is_straggler = col("component") != col("main")
    documents = members.groupBy("doc_id", "anchor", "n_shingles").agg(
        F.max(is_straggler).alias("strays")
    )
    blocks = _assign_blocks(documents, struct("anchor", "strays"), block_size)
    members = stage(
        members.drop("block").join(blocks["doc_id", "block"], "doc_id"), "members"
    )
    # Distribute a bucket's blocks across the cluster before pairing them with straggler blocks.
    straggler_blocks = (
        members.filter(is_straggler)
        .select("bucket", col("block").alias("other"))
        .distinct()
    )
    block_pairs = salted_lookup(
        members["bucket", "block"].distinct(), straggler_blocks, "bucket", "block"
    )
    cell = xxhash64(least("block", "other"), greatest("block", "other")).alias("cell")
    cell_blocks = block_pairs.select(
        "bucket", cell, explode(array("block", "other")).alias("block")
    )
    assignments = members.join(cell_blocks.distinct(), ["bucket", "block"])
    return assignments.select("cell", "doc_id", "component").distinct()


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, the smallest id in the connected component of ``doc_id``."""
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _resolve_components(
    edges: DataFrame, members: DataFrame, blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the connected components of ``edges`` and the members of still unresolved buckets."""
    components = stage(connected_components(edges), "components")
    with_components = _with_component(blocks.drop("home", "blocks"), components)
    return components, stage(
        _find_unresolved_buckets(members, with_components), "open-buckets"
    )


def minhash_groups(
    docs: DataFrame, scheme: MinHash = MinHash(), block_size: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    """
    if block_size < 1:
        raise ValueError("a block holds at least one document")
    sketches = stage(minhash_sketches(docs, scheme), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    unique_sets = stage(
        non_empty.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "sets"
    )
    unique_sketches = sketches.join(unique_sets, "doc_id", "left_semi")
    members = stage_and_release(
        _find_shared_buckets(unique_sketches, scheme), "buckets"
    )

    anchors = stage(
        members.groupBy("doc_id").agg(F.min("anchor").alias("anchor")), "anchors"
    )
    texts = join_doc_results(docs.select("doc_id", "text"), anchors)
    candidates = stage_and_release(
        sketches.join(texts.select("doc_id", "anchor", "doc.text"), "doc_id"),
        "candidates",
    )
    candidate_metadata = candidates.select("doc_id", "anchor", "n_shingles")
    blocks = _assign_blocks(candidate_metadata, col("anchor"), block_size)
    edges = _links(_assign_anchor_cells(blocks), candidates, scheme)
    components, unresolved = _resolve_components(edges, members, blocks)

    # Templated texts also share many small buckets, so prune every unresolved bucket.
    if not unresolved.filter(col("stragglers") > block_size).isEmpty():
        members = _filter_linkable_members(unresolved, candidates, scheme)
        edges = edges.union(
            _links(_assign_hub_cells(members, block_size), candidates, scheme)
        )
        components, unresolved = _resolve_components(edges, members, blocks)

    if not unresolved.isEmpty():
        assignments = stage(_assign_unresolved_cells(unresolved, block_size), "seats")
        if not (new_edges := _links(assignments, candidates, scheme)).isEmpty():
            components = connected_components(edges.union(new_edges))

    groups = _with_component(unique_sets, components).drop("doc_id")
    return salted_lookup(sketches.drop("signature"), groups, "digest", "doc_id").select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def drop_minhash_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    duplicate_ids = (
        minhash_groups(docs, scheme).filter("doc_id != component_id").select("doc_id")
    )
    return join_doc_results(
        docs, stage(duplicate_ids, "near-duplicates"), "left_anti"
    ).select("doc.*")
