"""The weighted backoff automaton that each task uses to score its block of documents.

Every n-gram in the training texts is an arc from the state for its first n - 1 words, labeled with
the last word. A state with no arc for the next word follows its failure arc, backing off to a
context one word shorter. Smoothing is interpolated absolute discounting over add-one unigrams:

    P(w | h) = max(c(hw) - DISCOUNT, 0) / c(h) + failure(h) * P(w | h without its first word)
    failure(h) = DISCOUNT * (c(h) - kept(h)) / c(h),  where kept(h) sums max(c(hw) - 1, 0) over w

The difference c(h) - kept(h) is the number of distinct words that follow h, so a singleton n-gram
has an arc but need not be aggregated into kept(h). The end token also serves as the context of a
document's first word. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import WordSpans, run_offsets
from panelcast.llm.parcels import hash_to_partition

# The key of the empty context, which sorts before all others, and the hash of the end token.
ROOT = np.uint64(0)
END = np.uint64(1)
# Odd multipliers used to mix the bits of a key.
CONTEXT_FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIXING_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
LANE_TOKENS = 64
# Less than 1, so that singleton n-grams keep some probability mass.
DISCOUNT = 0.75


def extend(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending a word to each context."""
    keys = contexts * CONTEXT_FACTOR
    keys += words
    keys ^= keys >> 31
    keys *= MIXING_FACTOR
    return keys


class NgramLevel(NamedTuple):
    """For a given n, the n-gram key ending at each position and whether it is in one document."""

    keys: np.ndarray
    valid: np.ndarray


class TokenStream:
    """The hashed, lowercased words of a text column, with an end token around each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = WordSpans(pc.ascii_lower(texts))
        self.tokens = np.insert(words.hashes(), words.bounds, END)
        self.ends = words.bounds + np.arange(len(words.bounds))

    def levels(self, order: int) -> Iterator[NgramLevel]:
        contexts = np.full(len(self.tokens), ROOT)
        valid = np.arange(len(self.tokens)) > 0
        for n in range(1, order + 1):
            keys = extend(contexts, self.tokens)
            yield NgramLevel(keys, valid)
            contexts = np.roll(keys, 1)
            if n > 1:
                valid = np.roll(valid & (self.tokens != END), 1)

    def ngrams_in_share(
        self, order: int, partition: int, num_partitions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and contexts of the n-grams in one equal-width key range partition."""
        keys = []
        contexts = []
        prev_keys = np.full(len(self.tokens), ROOT)
        for level in self.levels(order):
            positions = np.flatnonzero(
                level.valid
                & (hash_to_partition(level.keys, num_partitions) == partition)
            )
            keys.append(level.keys.take(positions))
            contexts.append(prev_keys.take(positions - 1))
            prev_keys = level.keys
        return np.concatenate(keys), np.concatenate(contexts)

    def distinct_keys(self, order: int) -> np.ndarray:
        """Return the sorted, distinct keys of the root and all n-grams in the stream."""
        keys = np.concatenate(
            [[ROOT], *(level.keys[level.valid] for level in self.levels(order))]
        )
        keys.sort()
        return keys[run_offsets(keys)[:-1]]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.ends[:-1] + 1)


class Automaton:
    """The subset of a model reachable from a token stream. Arcs and states are indexed by n-gram.

    ``counts`` and ``kept`` are the model's statistics for ``keys``, the stream's distinct keys.
    """

    def __init__(
        self,
        stream: TokenStream,
        order: int,
        keys: np.ndarray,
        counts: np.ndarray,
        kept: np.ndarray,
    ):
        known = np.flatnonzero((counts > 0) | (keys == ROOT))
        self.order = order
        self.keys = keys[known]
        counts = counts[known]
        kept = kept[known]
        self.number_of = pd.Index(self.keys).get_indexer
        self.train_tokens = counts[0]
        vocab_size = counts[0] - kept[0]
        self.unknown_weight = -np.log10(self.train_tokens + vocab_size + 1)

        probability = (counts + 1) / (self.train_tokens + vocab_size + 1)
        backoff = DISCOUNT * (1 - kept / np.maximum(counts, 1))
        self.failure_target = np.zeros(len(counts), np.int64)
        self.arc_target = np.where(order > 1, np.arange(len(counts)), 0)
        levels = stream.levels(order)
        prev_ids = self.number_of(next(levels).keys)
        self.token_counts = np.where(prev_ids >= 0, counts[prev_ids], 0)
        for n, level in enumerate(levels, 2):
            has_arc = prev_ids >= 0
            positions = np.flatnonzero(level.valid & has_arc & np.roll(has_arc, 1))
            ngram_ids = self.number_of(level.keys[positions])
            # Any one occurrence defines an arc. The extra last slot takes unknown n-grams (id -1).
            arc_positions = np.zeros(len(counts) + 1, np.int64)
            arc_positions[ngram_ids] = positions
            arcs = np.flatnonzero(arc_positions[:-1] > 0)
            source = prev_ids[arc_positions[arcs] - 1]
            suffix = prev_ids[arc_positions[arcs]]
            discounted = (counts[arcs] - DISCOUNT) / counts[source]
            probability[arcs] = discounted + backoff[source] * probability[suffix]
            self.failure_target[arcs] = suffix
            is_context = (n < order) & (stream.tokens[arc_positions[arcs]] != END)
            self.arc_target[arcs] = np.where(is_context, arcs, self.arc_target[suffix])
            prev_ids = np.full(len(prev_ids), -1)
            prev_ids[positions] = ngram_ids
        self.arc_weight = np.log10(probability)
        self.failure_weight = np.log10(backoff)
        # The root cannot back off, so its failure arc consumes the word as out-of-vocabulary.
        self.failure_weight[0] = self.unknown_weight

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word, in place, and return the weights of the arcs taken."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            sources = states[pending]
            arcs = self.number_of(extend(self.keys[sources], words[pending]))
            found = np.flatnonzero(arcs >= 0)
            missing = np.flatnonzero(arcs < 0)
            matched, arcs = pending[found], arcs[found]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            pending = pending[missing]
            sources = sources[missing]
            weights[pending] += self.failure_weight[sources]
            states[pending] = self.failure_target[sources]
            pending = pending.compress(sources > 0)
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Compute each token's log10 probability in a single left-to-right pass.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane initializes its state from that many preceding tokens.
        """
        warmup = self.order - 1
        num_lanes = -(-len(tokens) // LANE_TOKENS)
        padded = np.full(warmup + num_lanes * LANE_TOKENS, END)
        padded[warmup : warmup + len(tokens)] = tokens
        states = np.zeros(num_lanes, np.int64)
        columns = (
            padded[i::LANE_TOKENS][:num_lanes] for i in range(warmup + LANE_TOKENS)
        )
        step_weights = [self.step(states, words) for words in columns]
        return np.column_stack(step_weights[warmup:]).ravel()[: len(tokens)]
