"""Fast, cached tokenization using a tokenizer file from the ``tokenizers`` library.

Byte-level BPE never merges across certain boundaries, such as the end of a word. Texts are split at
those boundaries and each distinct fragment is encoded once. The resulting token ids are identical
to those from encoding each text whole.
"""

from __future__ import annotations

import json
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from panelcast.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    column_bytes,
    list_column,
)
from panelcast.llm.shipping import broadcast_with_code

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 24 << 20
FRAGMENTS_PER_CALL = 64

BLANKS, STOPS = b" \n", b".,"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


def _supports_splitting(config: dict) -> bool:
    """Check that the tokenizer is a plain byte-level BPE, as ``_find_split_points`` requires."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and config["model"].get("type", "BPE") == "BPE"
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and config["model"]["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(BLANKS + STOPS)
            for token in config.get("added_tokens", ())
        )
    )


def _is_one_of(data: np.ndarray, choices: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == choice for choice in choices])


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Flag spaces and newlines after definite non-whitespace, and periods and commas after ASCII letters."""
    prev_byte = np.roll(data, 1)
    prev_lower = prev_byte | 32
    maybe_space = (prev_byte > 127) & _is_one_of(np.roll(data, 2), UNICODE_SPACE_BYTES)
    after_word = _is_one_of(data, BLANKS) & (prev_byte > 32) & ~maybe_space
    return after_word | _is_one_of(data, STOPS) & (prev_lower >= ord("a")) & (
        prev_lower <= ord("z")
    )


class Encoder:
    """Encodes texts without adding special tokens, using a size-limited fragment cache."""

    def __init__(self, definition: str):
        self._definition = definition
        self._cuts = _supports_splitting(json.loads(definition))
        self._tokenizer = self._token_bytes = None
        self._fragments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with ``end_id`` after each text, and per-text offsets."""
        data, text_offsets = column_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self._cuts:
            is_split_point[:-1] = _find_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        fragments = binary_column(data, split_points).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)]
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        input_idx = pc.index_in(self._fragments, value_set=unique_fragments)
        cache_idx = np.full(len(unique_fragments), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        )
        cache_misses = unique_fragments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._ids) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._ids, self._tokenize(cache_misses)])
        if ids.nbytes + self._fragments.nbytes + cache_misses.nbytes <= MAX_CACHE_BYTES:
            self._fragments, self._ids = (
                pa.concat_arrays([self._fragments, cache_misses]),
                ids,
            )
        return ids.take(cache_idx)

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        """Tokenize fragments that meet at a split point together, then separate them by token byte length."""
        if not self._cuts:
            return list_column(*self._call(fragments))
        data, offsets = column_bytes(fragments)
        is_batch_start = ~_find_split_points(data)[offsets[:-1]]
        is_batch_start[::FRAGMENTS_PER_CALL] = True
        ids, _ = self._call(
            binary_column(data, offsets[np.append(is_batch_start, True)])
        )
        return list_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _call(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            self._load()
        ids, offsets = array("i"), [0]
        for text in texts.cast(pa.string()).to_pylist():
            ids.extend(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    def _load(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an ``Encoder`` for a tokenizer file, defaulting to the one in ``TOKENIZER_DIR``.

    Python workers keep broadcast values between tasks, so the fragment cache is reused as well.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return broadcast_with_code(spark, Encoder(Path(path).read_text(encoding="utf-8")))
