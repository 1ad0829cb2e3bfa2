"""Small test corpora. All text is synthetic."""

import random
import re

from panelcast.runtime.bounded import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "rows",
    "count",
    "score",
    "spans",
    "kept_text",
    "copies",
    "copy",
    "size",
    "block",
    "group",
    "fingerprint",
    "component_id",
    "license",
    "_salt",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(
    seed, num_words, syllables=("ta", "ren", "Mo", "shi", "lé", "on", "ka", "th")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark, texts, **columns):
    """Build a documents DataFrame from a list of texts or ``(doc_id, text)`` pairs."""
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    langs = columns.get("lang", ["en"] * len(pairs))
    sources = columns.get("source", ["web"] * len(pairs))
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for (doc_id, text), lang, source in zip(pairs, langs, sources, strict=True)
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


PASSAGE = generate_text("passage", 60)
EDGE_CASE_TEXTS = {
    -(2**62): generate_text(1, 40),
    0: None,
    1: "",
    2: " \t\n\x0b\x0c\r ",
    3: "One",
    4: "two  Words",
    5: "ÉCOLE école no-break em 数字 🙂 \x00 \x1c end",
    6: f"{generate_text(2, 30)}\n{PASSAGE}\n{generate_text(3, 30)}",
    7: f"{PASSAGE} {generate_text(4, 25)} {PASSAGE}",
    8: generate_text(5, 80),
    9: generate_text(5, 80),
    10: "again " * 50,
    11: generate_text(6, 30_000),
    12: "1234 5678 !!!",
    2**62: generate_text(1, 40),
}


def make_edge_case_documents(spark):
    """Build a documents DataFrame from ``EDGE_CASE_TEXTS``.

    Includes null languages and sources, a null id, a duplicate row and id, and conflicting columns.
    """
    pairs = [
        *EDGE_CASE_TEXTS.items(),
        (None, generate_text(7, 30)),
        (8, EDGE_CASE_TEXTS[8]),
        (3, "Other"),
    ]
    langs = [None if doc_id in (0, 4, 9) else "en" for doc_id, _ in pairs]
    sources = [None if doc_id in (0, 5, 6) else "web" for doc_id, _ in pairs]
    return with_conflicting_columns(
        make_documents(spark, pairs, lang=langs, source=sources)
    )


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
