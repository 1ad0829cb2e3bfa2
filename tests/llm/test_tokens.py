import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from panelcast.llm import packing, token_store
from panelcast.llm.tokens import Encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'é1!\x1c\x85\xa0    　数",
    "s",
    "The",
    "<|endoftext|>",
]


def encode_with_eos(tokenizer, text, eos_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        max_size=6,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encode(encoder, texts) == [
        encode_with_eos(tokenizer, text, 7) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    texts = ["Some  Words, here.", "", "Some  Words, here."]
    assert encode(Encoder(tokenizer.to_str()), texts) == [
        encode_with_eos(tokenizer, t, 7) for t in texts
    ]


def test_store_round_trip_preserves_token_ids_and_offsets(
    spark, odd_docs, tokenizer, tmp_path
):
    token_store.write_token_store(odd_docs, str(tmp_path))
    stored = token_store.read_token_store(spark, str(tmp_path))
    expected, start = {}, 0
    for doc_id, text in sorted(EDGE_CASE_TEXTS.items()):
        ids = encode_with_eos(tokenizer, text, 0)
        expected[doc_id] = start, len(ids), ids, zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    assert (
        collect_by_id(stored, "start", "n_tokens", "ids", token_store.ids_crc32("ids"))
        == expected
    )


def test_orc_files_are_sorted_indexed_and_support_predicate_pushdown(spark, tmp_path):
    docs = spark.range(20_000).selectExpr(
        "id * 7919 % 20000 AS doc_id", "'a b' AS text"
    )
    token_store.write_token_store(docs, str(tmp_path))
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert doc_ids == list(range(20_000))
    assert {orc.ORCFile(file).row_index_stride for file in files} == {1_000}

    java = spark.sparkContext._jvm.org.apache
    options = java.orc.OrcFile.readerOptions(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    reader = java.orc.OrcFile.createReader(java.hadoop.fs.Path(str(files[0])), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert "BLOOM_FILTER" in footer and "DIRECT_V2" in footer

    lookup = token_store.read_token_store(spark, str(tmp_path)).filter("doc_id = 12345")
    assert "EqualTo(doc_id,12345)" in get_physical_plan(lookup)
    assert collect_by_id(lookup, "start") == {12_345: 3 * 12_345}


def test_reads_empty_store_and_rejects_incomplete_store(spark, no_docs, tmp_path):
    token_store.write_token_store(no_docs, str(tmp_path / "empty"))
    assert token_store.read_token_store(spark, str(tmp_path / "empty")).collect() == []
    (tmp_path / "unfinished" / "shards").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        token_store.read_token_store(spark, str(tmp_path / "unfinished"))


@given(st.lists(st.integers(1, 10), max_size=40))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*packing.first_fit(lengths, 10))) == expected


def unpack(chunks, capacity):
    """Assert chunks are contiguous, then return token IDs per document copy and sequence lengths."""
    copies = defaultdict(list)
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(copies[chunk.doc_id, chunk.copy])
        assert len(chunk.ids) == 4 * chunk.length
        copies[chunk.doc_id, chunk.copy] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] <= capacity - chunk.length
        assert chunk.doc_tokens == len(copies[chunk.doc_id, chunk.copy])
        lengths[chunk.sequence_id] += chunk.length
    return copies, lengths


def test_packing_preserves_token_ids_of_every_copy(odd_docs, no_docs, tokenizer):
    copies, _ = unpack(packing.pack(odd_docs, sequence_tokens=64).collect(), 64)
    texts = {(doc_id, 0): text for doc_id, text in EDGE_CASE_TEXTS.items()}
    texts |= {(8, 1): EDGE_CASE_TEXTS[8], (3, 1): "Other"}
    assert copies == {
        copy: encode_with_eos(tokenizer, text, 1) for copy, text in texts.items()
    }
    assert packing.pack(no_docs).collect() == []


def test_copies_of_skewed_id_are_all_packed_and_spread_across_tasks(spark, tokenizer):
    texts = sorted(["again"] * 5_000 + [f"text {number}" for number in range(200)])
    docs = spark.createDataFrame(
        pa.table({"doc_id": [7] * len(texts) + [8], "text": [*texts, ""]})
    )
    copies, _ = unpack(
        packing.pack(docs, sequence_tokens=64, group_bytes=20_000).collect(), 64
    )
    expected = {
        (7, copy): encode_with_eos(tokenizer, text, 1)
        for copy, text in enumerate(texts)
    }
    assert copies == expected | {(8, 0): [1]}

    copy_ranges = packing._with_copy_ranges(docs, tasks=16)
    copy_counts = copy_ranges.selectExpr(
        "spark_partition_id() AS task", "last_copy - first_copy + 1 AS copies"
    )
    assert (
        max(total for _, total in copy_counts.groupBy("task").sum("copies").collect())
        < len(texts) / 5
    )


def test_packing_is_dense_and_independent_of_partitioning(spark):
    docs = make_documents(
        spark, [generate_text(i, random.Random(i).randint(1, 150)) for i in range(900)]
    )
    first, second = (
        sorted(packing.pack(df, sequence_tokens=256, group_bytes=150_000).collect())
        for df in (docs, docs.repartition(5))
    )
    _, lengths = unpack(first, 256)
    assert first == second
    assert sum(lengths.values()) > 0.97 * 256 * len(lengths)


def test_sequences_are_padded_to_fixed_length(spark, tokenizer):
    chunks = packing.pack(make_documents(spark, ["a", "b c d"]), sequence_tokens=8)
    [sequence] = packing.build_padded_sequences(chunks, 8, pad_id=9).collect()
    expected = [
        *encode_with_eos(tokenizer, "b c d", 1),
        *encode_with_eos(tokenizer, "a", 1),
        9,
        9,
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert (sequence.n_tokens, sequence.offsets) == (6, [0, 4])
