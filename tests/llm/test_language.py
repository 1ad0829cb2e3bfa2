import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import language
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ta", "ren", "mo", "shi", "on"),
    "bb": ("ter", "an", "ol", "ish", "né"),
    "cc": ("да", "не", "ро", "ший"),
}


def compute_reference_profile(space, text):
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    letters = "\0" + "\0".join(words) + "\0" if words else ""
    profile = np.zeros(space.dimensions, int)
    for start in range(len(letters) - space.ngram + 1):
        ngram_vector = np.ones(space.dimensions, int)
        for position, letter in enumerate(letters[start : start + space.ngram]):
            vector = 1 - 2 * np.unpackbits(space.letter_bits(ord(letter))).astype(int)
            ngram_vector *= np.roll(vector, 8 * position)
        profile += ngram_vector
    return profile.tolist()


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉд数 .1\n", max_size=15), min_size=1, max_size=4),
    st.integers(1, 3),
)
def test_profile_is_sum_of_ngram_hypervectors(texts, ngram):
    space = language.HypervectorSpace(128, ngram)
    actual = [
        profile.tolist() for profile, _ in space.profiles(pa.array(texts, pa.string()))
    ]
    assert actual == [compute_reference_profile(space, text) for text in texts]


def test_long_text_does_not_overflow_counters():
    space = language.HypervectorSpace(64)
    text = generate_text(0, 3_000, tuple("abcdefghijklmnop")) + " a" * 900
    [(profile, _)] = space.profiles(pa.array([text]))
    assert profile.tolist() == compute_reference_profile(space, text)


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark):
    langs = list(SYLLABLES) * 10
    texts = [generate_text(i, 120, SYLLABLES[lang]) for i, lang in enumerate(langs)]
    prototypes = language.fit_prototypes(
        make_documents(spark, texts[:9], lang=langs[:9])
    )
    unseen = make_documents(
        spark, [*texts[9:], "tamo", generate_text(0, 200, ("ψυ", "λο", "γι")), "42"]
    )
    actual = collect_by_id(language.identify_languages(unseen, prototypes), "lang_pred")
    assert [actual[i] for i in range(22)] == [*langs[9:], "aa"]
    assert set(
        collect_by_id(language.keep_known_languages(unseen, prototypes), "text")
    ) == set(range(22))


def test_keeps_short_texts_only_in_known_languages(spark):
    langs = list(SYLLABLES) * 3
    texts = [generate_text(i, 120, SYLLABLES[lang]) for i, lang in enumerate(langs)]
    prototypes = language.fit_prototypes(make_documents(spark, texts, lang=langs))
    known = [
        generate_text(length, length, SYLLABLES["aa"]) for length in (1, 2, 5, 20, 40)
    ]
    # Both the unknown-language text and the gibberish are synthetic.
    unknown = [
        generate_text(0, 20, ("ψυ", "λο", "γι")),
        generate_text(1, 40, ("qx", "zzv", "wj")),
    ]
    docs = make_documents(spark, known + unknown)
    ngram_counts = collect_by_id(
        language.identify_languages(docs, prototypes), "n_ngrams"
    )
    assert max(ngram_counts.values()) < language.FULL_CONFIDENCE_NGRAMS
    assert collect_by_id(
        language.keep_known_languages(docs, prototypes), "text"
    ) == dict(enumerate(known))
    scores = collect_by_id(language.identify_languages(docs, prototypes), "score")
    strict = language.keep_known_languages(
        docs, prototypes, min_score=0.7, telling_ngrams=1
    )
    passing_ids = {doc_id for doc_id, score in scores.items() if score >= 0.7}
    assert collect_by_id(strict, "text").keys() == passing_ids < set(range(len(known)))


def test_predictions_and_scores_match_reference_cosine_similarity(spark):
    space = language.HypervectorSpace(128)
    langs = list(SYLLABLES) * 4
    texts = [
        generate_text(i, 2 * i + 1, SYLLABLES[lang]) for i, lang in enumerate(langs)
    ]
    profiles = np.array([compute_reference_profile(space, text) for text in texts])
    prototypes = profiles[6:9] + profiles[9:]
    norm_products = np.outer(
        *(np.linalg.norm(matrix, axis=1) for matrix in (profiles, prototypes))
    )
    cosines = enumerate(profiles @ prototypes.T / norm_products)
    docs = make_documents(spark, texts, lang=[None] * 6 + langs[6:])
    actual = language.identify_languages(docs, language.fit_prototypes(docs, space))
    expected = {
        i: (langs[scores.argmax()], pytest.approx(scores.max()))
        for i, scores in cosines
    }
    assert collect_by_id(actual, "lang_pred", "score") == expected


def test_similarity_ties_are_broken_alphabetically(spark):
    docs = make_documents(spark, ["same text"] * 2, lang=["zz", "aa"])
    actual = language.identify_languages(docs, language.fit_prototypes(docs))
    assert collect_by_id(actual, "lang_pred") == {0: "aa", 1: "aa"}


def test_handles_edge_case_documents(odd_docs):
    prototypes = language.fit_prototypes(odd_docs)
    no_letter_ids = {0, 1, 2, 12}
    actual = collect_by_id(
        language.identify_languages(odd_docs, prototypes), "lang_pred", "score"
    )
    assert {
        key for key in EDGE_CASE_TEXTS if actual[key] == ("und", 0)
    } == no_letter_ids
    assert all(
        lang in ("en", "und") and 0 <= score <= 1 for lang, score in actual.values()
    )
    filtered = language.keep_known_languages(odd_docs, prototypes)
    assert filtered.dtypes == odd_docs.dtypes
    low_score_ids = {5, 10}
    assert all(actual[key][1] < 0.05 for key in low_score_ids)
    expected = EDGE_CASE_TEXTS.keys() - no_letter_ids - low_score_ids
    assert collect_by_id(filtered, "score") == dict.fromkeys(expected, "extra")


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark, no_docs):
    prototypes = language.fit_prototypes(no_docs)
    docs = make_documents(spark, [generate_text(0, 300)])
    assert collect_by_id(
        language.identify_languages(docs, prototypes), "lang_pred"
    ) == {0: "und"}
    assert language.keep_known_languages(docs, prototypes).count() == 1
    assert language.keep_known_languages(no_docs, prototypes).collect() == []
