"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1 values. An n-gram's vector is the element-wise
product of its letter vectors, each rotated by its position. A text's profile is the sum of its
n-gram vectors, and a language's prototype is the sum of its text profiles. The predicted language
is the one whose prototype has the highest cosine similarity.

Letters from all scripts are included and lowercased. Each run of non-letters becomes one separator.
Unlabelled rows are excluded from training; see the package docstring for other input edge cases.
Texts with no letters are classified as ``und`` with score 0, as are all texts if the model has no
languages. Ties go to the language that sorts first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from panelcast.llm.arrays import lengths_to_offsets, column_bytes, run_offsets
from panelcast.llm.corpus import map_slices, select_texts, join_doc_results
from panelcast.llm.shipping import broadcast_with_code
from panelcast.runtime.bounded import collect_bounded
from panelcast.runtime.workspace import stage

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 4_096
MIN_SCORE = 0.2
# A known-language text with at least this many n-grams is expected to reach the minimum score.
FULL_CONFIDENCE_NGRAMS = 400
# Tolerance, in standard deviations, for cosine noise caused by the random letter vectors.
NOISE_DEVIATIONS = 3
CODE_POINT_BITS = 21
# Unpacked bits are summed as eight byte lanes per machine word; more rows could overflow a lane.
ROWS_PER_SUM = 255


@dataclass(frozen=True)
class HypervectorSpace:
    """Encodes texts as hypervectors. The random letter vectors depend only on these settings."""

    dimensions: int = 2_048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")
        if not 1 <= self.ngram <= 63 // CODE_POINT_BITS:
            raise ValueError("n-grams have one to three letters")

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Return a letter's bit-packed vector. A set bit means -1, so multiplication is XOR."""
        key = f"{self.seed}:{code_point}".encode()
        return np.frombuffer(
            hashlib.shake_128(key).digest(self.dimensions // 8), np.uint8
        )

    def profiles(
        self, texts: pa.Array, together: bool = False
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield each text's profile and n-gram count, or one combined result if ``together``."""
        alphabet, letters, offsets = _encode_letters(texts)
        vectors = np.stack(
            [self.letter_bits(code_point) for code_point in alphabet.tolist()]
        )
        rotated = [
            np.roll(vectors, pos, axis=1).view(np.uint64) for pos in range(self.ngram)
        ]
        bit_width = (len(alphabet) - 1).bit_length()
        letters = letters.astype(np.int32 if bit_width * self.ngram < 32 else np.int64)
        codes = sum(
            np.roll(letters, -pos) << bit_width * pos for pos in range(self.ngram)
        )
        starts = offsets[:-1].tolist()
        ends = np.maximum(offsets[1:] - self.ngram + 2, offsets[:-1])
        ends[np.diff(offsets) == 1] = 0
        ngrams_per_text = [
            codes[start:end] for start, end in zip(starts, ends.tolist())
        ]
        for ngrams in (
            [np.concatenate(ngrams_per_text)] if together else ngrams_per_text
        ):
            yield len(ngrams) - 2 * self._count_set_bits(
                ngrams, rotated, bit_width
            ), len(ngrams)

    def _count_set_bits(
        self, ngrams: np.ndarray, rotated: list, bit_width: int
    ) -> np.ndarray:
        """Count the set bits in each dimension across all n-gram vectors.

        Each distinct n-gram's vector is computed once and added once per set bit of its count.
        """
        ngrams = np.sort(ngrams)
        runs = run_offsets(ngrams)
        distinct = ngrams[runs[:-1]]
        counts = np.diff(runs)
        ngram_bits = np.zeros((len(distinct), self.dimensions // 64), np.uint64)
        for pos, vectors in enumerate(rotated):
            ngram_bits ^= vectors.take(
                distinct >> bit_width * pos & (1 << bit_width) - 1, axis=0
            )
        total = np.zeros(self.dimensions, np.int32)
        for bit_index in reversed(range(int(counts.max(initial=0)).bit_length())):
            total += total
            rows = ngram_bits.compress(counts >> bit_index & 1, axis=0).view(np.uint8)
            for start in range(0, len(rows), ROWS_PER_SUM):
                bits = np.unpackbits(rows[start : start + ROWS_PER_SUM]).view(np.uint64)
                total += np.add.reduce(bits.reshape(-1, self.dimensions // 8)).view(
                    np.uint8
                )
        return total


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an alphabet of code points, the texts encoded as indices into it, and their offsets.

    Index 0 is the separator. Each text starts with one and is terminated by the next text's.
    """
    code_points = np.frombuffer(
        str(column_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    present = np.flatnonzero(np.bincount(code_points, minlength=1)).tolist()
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, present)
    ]
    alphabet = np.unique([0, *normalized])
    alphabet_index = np.zeros(
        max(present, default=0) + 1, np.min_scalar_type(len(alphabet))
    )
    alphabet_index[present] = np.searchsorted(alphabet, normalized)

    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    letters = np.insert(alphabet_index.take(code_points), offsets, 0)
    offsets += np.arange(len(offsets))
    is_letter = letters > 0
    keep = is_letter | np.roll(is_letter, 1)
    keep[offsets] = True
    keep = np.flatnonzero(keep)
    letters = letters[keep]
    offsets = np.searchsorted(keep, offsets)
    trailing = offsets[1:][(letters[offsets[1:] - 1] == 0) & (np.diff(offsets) > 1)] - 1
    return (
        alphabet,
        np.delete(letters, trailing),
        offsets - np.searchsorted(trailing, offsets),
    )


@dataclass(frozen=True)
class LanguagePrototypes:
    """Fitted prototypes, with one row of ``vectors`` per language, sorted by language name."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    vectors: np.ndarray

    def identify(self, texts: pa.Array) -> dict[str, pa.Array]:
        norms = np.linalg.norm(self.vectors, axis=1)
        languages, scores, ngram_counts = [], [], []
        for profile, num_ngrams in self.space.profiles(texts):
            language, score = UNDETERMINED_LANGUAGE, 0.0
            if num_ngrams and self.languages:
                profile = profile.astype(float)
                cosines = (
                    self.vectors
                    @ profile
                    / np.maximum(norms * (profile @ profile) ** 0.5, 1)
                )
                best = cosines.argmax()
                language = self.languages[best]
                score = min(max(cosines[best], 0.0), 1.0)
            languages.append(language)
            scores.append(score)
            ngram_counts.append(num_ngrams)
        return {
            "lang_pred": pa.array(languages, pa.string()),
            "score": pa.array(scores, pa.float64()),
            "n_ngrams": pa.array(ngram_counts, pa.int64()),
        }


def fit_prototypes(
    docs: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguagePrototypes:
    """Sum text profiles into one prototype per non-null ``lang``, pre-aggregating within tasks."""

    def sum_profiles(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                [(profile, num_ngrams)] = space.profiles(texts, together=True)
                if num_ngrams:
                    yield pa.record_batch(
                        {"lang": [language.as_py()], "profile": [profile]}
                    )

    sums = (
        select_texts(docs, "lang")
        .filter(col("lang").isNotNull())
        .select("text", col("lang").cast("string"))
        .transform(map_slices, sum_profiles, "lang string, profile array<int>")
        .select("lang", posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    vector = sort_array(collect_list(struct("dimension", "value")))["value"]
    prototypes = sums.groupBy("lang").agg(vector)
    vectors_by_language = dict(
        sorted(collect_bounded(prototypes, MAX_LANGUAGES, "languages"))
    )
    vectors = np.array(list(vectors_by_language.values()), float).reshape(
        -1, space.dimensions
    )
    return LanguagePrototypes(space, tuple(vectors_by_language), vectors)


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return each document's ``lang_pred``, cosine ``score`` (0 to 1) and ``n_ngrams``."""
    broadcast_prototypes = broadcast_with_code(docs.sparkSession, prototypes)

    def predict_batches(slices: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices:
            predictions = broadcast_prototypes.value.identify(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    schema = "doc_id long, lang_pred string, score double, n_ngrams long"
    return map_slices(select_texts(docs), predict_batches, schema)


def keep_known_languages(
    docs: DataFrame,
    prototypes: LanguagePrototypes,
    min_score: float = MIN_SCORE,
    telling_ngrams: int = FULL_CONFIDENCE_NGRAMS,
) -> DataFrame:
    """Drop documents that contain no letters or match none of the fitted languages.

    A short text's cosine similarity grows with the square root of its n-gram count, so the score
    threshold does too. It starts below zero to allow for noise from the random vectors and reaches
    ``min_score`` at ``telling_ngrams`` n-grams. Set ``telling_ngrams=1`` to apply ``min_score`` to
    every text. No threshold is applied if the model has no languages.
    """
    if telling_ngrams < 1:
        raise ValueError("a telling text has at least one n-gram")
    is_rejected = col("n_ngrams") == 0
    if prototypes.languages:
        noise_margin = NOISE_DEVIATIONS / prototypes.space.dimensions**0.5
        length_discount = 1 - sqrt(least(col("n_ngrams") / telling_ngrams, lit(1.0)))
        is_rejected |= col("score") < min_score - length_discount * (
            min_score + noise_margin
        )
    rejected_ids = (
        identify_languages(docs, prototypes).filter(is_rejected).select("doc_id")
    )
    return join_doc_results(docs, stage(rejected_ids, "rejects"), "left_anti").select(
        "doc.*"
    )
