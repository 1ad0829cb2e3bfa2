"""Pure-Python TF-IDF licence matcher: scores every notice against every template, unpruned."""

import math
from collections import Counter
from functools import cache

import regex

from panelcast.llm import licenses
from panelcast.llm.license_templates import RESERVED, TEMPLATES


def extract_terms(text):
    return regex.findall(
        licenses.TERM_PATTERN, regex.sub(licenses.INFLECTION_PATTERN, "", text.lower())
    )


TEMPLATE_TERMS = [
    (name, extract_terms(text)) for name, texts in TEMPLATES.items() for text in texts
]
DOCUMENT_FREQUENCIES = Counter(
    term for _, terms in TEMPLATE_TERMS for term in set(terms)
)


def compute_tf_idf_vector(wording):
    weights = {
        term: (1 + math.log(count))
        * math.log((len(TEMPLATE_TERMS) + 1) / max(DOCUMENT_FREQUENCIES[term], 1))
        for term, count in Counter(wording).items()
    }
    norm = math.hypot(*weights.values())
    return {term: weight / norm for term, weight in weights.items()}


TEMPLATE_VECTORS = [
    (name, compute_tf_idf_vector(terms)) for name, terms in TEMPLATE_TERMS
]


@cache
def matches(wording):
    vector = compute_tf_idf_vector(wording)
    candidates = []
    for name, template in TEMPLATE_VECTORS:
        if shared_terms := vector.keys() & template.keys():
            cosine = round(
                sum(vector[term] * template[term] for term in shared_terms), 9
            )
            if cosine >= {1: 1, 2: 0.5**0.5}.get(len(shared_terms), 0.5):
                candidates.append((name == RESERVED, -cosine, name))
    return candidates


def extract_notices(text, keywords):
    """Yield each candidate notice's terms.

    ``keywords`` only determines which sentences are also combined into multi-sentence candidates.
    """
    sentences = regex.split(licenses.SENTENCE_BREAK_PATTERN, text.lower())
    runs = []
    last_index = -math.inf
    yield extract_terms(text)
    for i, sentence in enumerate(sentences):
        terms, following = extract_terms(sentence), " ".join(sentences[i + 1 : i + 6])
        if (
            "rights reserved" not in sentence
            or "licen" in sentence
            or "licen" not in following
        ):
            yield terms
        if "copyright" in sentence:
            yield from (
                extract_terms(regex.sub(pattern, "", sentence))
                for pattern in licenses.COPYRIGHT_PATTERNS
            )
        if sum(term in DOCUMENT_FREQUENCIES for term in terms) >= 0.75 * len(
            terms
        ) and keywords & set(terms):
            if i - last_index > 5:
                runs.append([])
            runs[-1].append(terms)
            last_index = i
    yield from (sum(run, []) for run in runs if len(run) > 1)


def find_best_match(text, keywords):
    """Return the best licence and its cosine similarity for a text without SPDX tags, or None."""
    candidates = [
        match
        for notice in extract_notices(text or "", keywords)
        for match in matches(tuple(notice))
    ]
    return (min(candidates)[2], -min(candidates)[1]) if candidates else None
