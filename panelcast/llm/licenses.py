"""Licence detection with built-in Spark functions: TF-IDF matching, then directory inheritance.

The candidate *notices* of a text are each sentence, the full text, and each run of sentences whose
terms are mostly in the template vocabulary, such as a line-wrapped header. A copyright statement is
also tried with its years and names removed. Every notice is compared with every template by cosine
similarity. A notice is pruned only if one of two upper bounds derived from the template vectors
proves that it cannot reach the threshold. Notices are deduplicated across files before scoring.

IDF weights are computed from the templates, so a file's result never depends on the rest of the
corpus. A match requires ``min_cosine`` with three or more shared terms, or its square root with
only two. SPDX tags are split into identifiers and matched literally; an identifier with no
template is ``unknown``.

Among a file's licences, ``unknown`` ranks first, since unrecognised terms may be the most
restrictive. The rest rank by descending cosine, with ties broken by name. "All rights reserved"
ranks below any licence, since many licences begin with it. See the package documentation for how
invalid rows are handled; a null or empty text has no notices.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, e, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    md5,
    min_by,
    posexplode,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from panelcast.functions.literals import (
    array_sql,
    typed_literal,
    literal_sql,
    double_sql,
)
from panelcast.llm.corpus import select_texts
from panelcast.llm.license_templates import RESERVED, TEMPLATES
from panelcast.llm.shuffles import salted_lookup
from panelcast.runtime.workspace import stage

UNKNOWN = "unknown"
MIN_COSINE = 0.5
MAX_TEMPLATE_CHARACTERS = 8 << 20
# A sentence is part of a run if at least RUN_SHARE of its terms are in the template vocabulary.
# A run can skip up to RUN_GAP consecutive other sentences.
RUN_SHARE, RUN_GAP = 0.75, 4
IDF_LEVELS = 4
# Margin subtracted from the threshold when pruning. It exceeds the rounding error of a cosine.
TOLERANCE = 1e-6

SENTENCE_BREAK_PATTERN = r"\n\s*|(?<=[.!?])\s+"
# Match a copyright statement up to the end of its first clause, or up to the licence grant.
COPYRIGHT_PATTERNS = tuple(
    rf"^\W*copyright\W*(c\W+)?\d{{4}}(?:(?!{end}).)*+"
    for end in (r"(?<=\p{L})[,;]", r"licen|all rights|\bunder\b")
)
# Affixes stripped to normalise all forms of "licence" to one term, and "v2.0" to "2".
INFLECTION_PATTERN = r"(?=[cs.v])(?:(?<=\blicen)[cs]e[ds]?\b|(?<=\d)\.0\b|v(?=\d))"
# A term is a Creative Commons licence code, a word, or a version number.
TERM_PATTERN = r"by(?:-(?:nc|nd|sa)\b)++|\p{L}+|\d++(?:\.\d++)*+"
SPDX_TAG_PATTERN = r"spdx-license-identifier:([\w \t.+():-]*)"
SPDX_SEPARATOR_PATTERN = r"[()]|(?<![\w-])(?:and|or)(?![\w-])"
SPDX_ID_PATTERN = r"^\s*(\w[\w.:-]*?)(?:-only|-or-later|\+)?[.-]*(?:\s|$)"
LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)

Templates = Mapping[str, Sequence[str]]


def _terms_sql(text: str) -> str:
    """Build SQL that tokenises a lower-cased text into normalised terms."""
    return f"regexp_extract_all(regexp_replace({text}, r'{INFLECTION_PATTERN}', ''), r'{TERM_PATTERN}', 0)"


def _term_in_sql(terms: Iterable[str]) -> str:
    """Build SQL for a hash set lookup of ``term``. Assumes non-empty terms without quotes."""
    return "term IN ('" + "', '".join(terms) + "')"


def _term_frequencies(df: DataFrame, terms: str, *key_cols: str) -> DataFrame:
    exploded = df.selectExpr(*key_cols, f"explode({terms}) AS term")
    return exploded.groupBy(*key_cols, "term").agg((1 + F.log(count("*"))).alias("tf"))


@dataclass(frozen=True)
class TemplateIndex:
    """Inverted index of L2-normalised template vectors, with the statistics used for pruning.

    Each template's most common terms are excluded while their cumulative norm stays below
    ``min_cosine``. The remaining, discriminative terms are stored in ``telling``: by
    Cauchy-Schwarz, a notice that contains none of them cannot reach the threshold.
    """

    postings: DataFrame
    idf: dict[str, float]
    unseen_idf: float
    telling: list[str]
    names: list[str]
    min_cosine: float

    @classmethod
    def of(
        cls, spark: SparkSession, templates: Templates, min_cosine: float
    ) -> TemplateIndex:
        records = [
            {"license": name, "text": text}
            for name in templates
            for text in templates[name]
        ]
        if sum(len(template["text"]) for template in records) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
            )
        if not records or not TOLERANCE < min_cosine <= 1:
            raise ValueError(
                "there must be a template, and a threshold above 0 and at most 1"
            )
        exploded = posexplode(
            typed_literal(records, "array<struct<license:string,text:string>>")
        )
        texts = (
            spark.range(1)
            .select(exploded.alias("template", "row"))
            .select("template", "row.*")
        )
        template_window = Window.partitionBy("template")
        weight = col("tf") * col("idf")
        doc_freq = count("*").over(Window.partitionBy("term"))
        cumulative_norm = sqrt(
            F.sum(col("unit") ** 2).over(template_window.orderBy("idf", "term"))
        )
        index = (
            _term_frequencies(
                texts.coalesce(1), _terms_sql("lower(text)"), "template", "license"
            )
            .withColumn("idf", F.log((len(records) + 1) / doc_freq))
            .withColumn(
                "unit", weight / sqrt(F.sum(weight * weight).over(template_window))
            )
            .withColumn("is_telling", cumulative_norm >= min_cosine - TOLERANCE)
            .groupBy("term", "idf")
            .agg(
                collect_list(struct("template", "license", "unit")).alias("postings"),
                F.max("is_telling").alias("is_telling"),
            )
            .toArrow()
        )
        return cls(
            broadcast(spark.createDataFrame(index).drop("is_telling")),
            dict(zip(index["term"].to_pylist(), index["idf"].to_pylist())),
            log(len(records) + 1),
            index["term"].filter(index["is_telling"]).to_pylist(),
            list(templates),
            min_cosine,
        )

    def has_telling_term(self, known_terms: str) -> str:
        return f"exists({known_terms}, term -> {_term_in_sql(self.telling)})"

    def may_match(self, terms: str, known_terms: str) -> str:
        """Build a SQL predicate for whether a notice with these ``terms`` could match a template.

        The cosine is at most the norm of the in-vocabulary ``known_terms`` divided by the norm of
        the notice. Their contribution is bounded from above, using ``(1 + ln c)**2 <= 4 c / e``,
        and that of the out-of-vocabulary terms from below.
        """
        terms_by_level = {}
        for term, idf in self.idf.items():
            terms_by_level.setdefault(
                ceil(IDF_LEVELS * idf / self.unseen_idf), []
            ).append(term)
        cases = " ".join(
            f"WHEN {_term_in_sql(group)} THEN {double_sql(max(map(self.idf.get, group)) ** 2 * 4 / e)}"
            for _, group in sorted(terms_by_level.items())
        )
        term_bound = f"CASE {cases} END" if terms_by_level else "0D"
        known_bound = (
            f"aggregate({known_terms}, 0D, (total, term) -> total + {term_bound})"
        )
        unseen_count = (
            f"(size(array_distinct({terms})) - size(array_distinct({known_terms})))"
        )
        threshold_sq = (self.min_cosine - TOLERANCE) ** 2
        return (
            f"{self.has_telling_term(known_terms)} AND {known_bound} * {double_sql(1 - threshold_sq)}"
            f" >= {unseen_count} * {double_sql(threshold_sq * self.unseen_idf**2)}"
        )


def _extract_notices(texts: DataFrame, index: TemplateIndex) -> DataFrame:
    """Extract notices as ``doc_id``, ``first`` and ``last`` sentence, and ``wording`` or ``tag``."""

    def notice_sql(first: str, last: str, terms: str, known_terms: str) -> str:
        return f"named_struct('first', {first}, 'last', {last}, 'terms', {terms}, 'known', {known_terms})"

    def tokenize_sql(sentence: str, pos: str) -> str:
        known_terms = f"filter(terms, term -> {_term_in_sql(index.idf)})"
        return f"transform(array({_terms_sql(sentence)}), terms -> {notice_sql(pos, pos, 'terms', known_terms)})[0]"

    def merge_sql(parts: str) -> str:
        span = f"{parts}[0].first", f"element_at({parts}, -1).last"
        return notice_sql(*span, f"flatten({parts}.terms)", f"flatten({parts}.known)")

    def run_bounds_sql(offset: int) -> str:
        is_within_gap = (
            f"abs(worded[i].first - get(worded, i + {offset}).first) <= {RUN_GAP + 1}"
        )
        return f"filter(transform(worded, (_, i) -> i), i -> ({is_within_gap}) IS NOT TRUE)"

    def flat_map_sentences_sql(substring: str, items: str) -> str:
        per_sentence = f"transform(sentences, (s, at) -> if(contains(s, '{substring}'), {items}, NULL))"
        return f"flatten(array_compact({per_sentence}))"

    untagged = (
        f"if(contains(s, 'spdx-'), regexp_replace(s, r'{SPDX_TAG_PATTERN}', ''), s)"
    )
    is_mostly_in_vocab = f"size(n.known) >= {RUN_SHARE}D * size(n.terms)"
    # Detect "rights reserved" followed by a licence grant, which may refer to another file.
    precedes_grant = f"""contains(sentences[at], 'rights reserved')
        AND NOT contains(sentences[at], 'licen')
        AND contains(array_join(slice(sentences, at + 2, {RUN_GAP + 1}), ' '), 'licen')"""
    runs = f"zip_with({run_bounds_sql(-1)}, {run_bounds_sql(1)}, (a, b) -> slice(worded, a + 1, b - a + 1))"
    without_copyright = (
        tokenize_sql(f"regexp_replace(s, r'{pattern}', '')", "at")
        for pattern in COPYRIGHT_PATTERNS
    )
    notices = f"""concat(
        filter(readings, (n, at) -> NOT ({precedes_grant})),
        {flat_map_sentences_sql("copyright", array_sql(without_copyright))},
        transform(filter({runs}, run -> size(run) > 1), run -> {merge_sql("run")}),
        array({merge_sql("readings")}))"""

    def row_sql(
        first: str, last: str, wording: str = "string(NULL)", tag: str = "string(NULL)"
    ) -> str:
        return f"named_struct('first', {first}, 'last', {last}, 'wording', {wording}, 'tag', {tag})"

    tag_parts = f"split(array_join(regexp_extract_all(s, r'{SPDX_TAG_PATTERN}'), ' and '), r'{SPDX_SEPARATOR_PATTERN}')"
    tags = f"array_remove(transform({tag_parts}, part -> regexp_extract(part, r'{SPDX_ID_PATTERN}')), '')"
    rows = f"""concat(
        transform(
            filter({notices}, n -> {index.may_match("n.terms", "n.known")}),
            n -> {row_sql("n.first", "n.last", "array_join(n.terms, ' ')")}),
        {flat_map_sentences_sql("spdx-", f"transform({tags}, t -> {row_sql('at', 'at', tag='t')})")})"""
    run_sentences = f"filter(readings, n -> {is_mostly_in_vocab} AND {index.has_telling_term('n.known')})"
    return (
        texts.select(
            "doc_id", split(lower("text"), SENTENCE_BREAK_PATTERN).alias("sentences")
        )
        .selectExpr(
            "*",
            f"transform(sentences, (s, at) -> {tokenize_sql(untagged, 'at')}) AS readings",
        )
        .selectExpr("*", f"{run_sentences} AS worded")
        .selectExpr("doc_id", f"inline({rows})")
    )


def _match_sort_key(match: Column) -> Column:
    """Build a sort key that puts the highest-priority match first."""
    name = match["license"]
    return struct(
        name != UNKNOWN, name == RESERVED, -match["cosine"], name.alias("name")
    )


def _find_best_templates(notices: DataFrame, index: TemplateIndex) -> DataFrame:
    """Return the best ``license`` and ``cosine`` by ``key`` for each distinct matched ``wording``."""
    weight = col("tf") * coalesce("idf", lit(index.unseen_idf))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("key")))
    threshold = F.pow(index.min_cosine, least(count("*") - 1, lit(2)) / 2)
    cosine = F.round(F.sum(col("share") * col("unit")), 9)
    match = struct("license", "cosine")
    return (
        _term_frequencies(notices.repartition("key"), "split(wording, ' ')", "key")
        .join(index.postings, "term", "left")
        .withColumn("share", weight / norm)
        .select("key", "share", inline("postings"))
        .groupBy("key", "template", "license")
        .agg(cosine.alias("cosine"), threshold.alias("needed"))
        .filter("cosine >= needed")
        .groupBy("key")
        .agg(min_by(match, _match_sort_key(match)).alias("best"))
        .select("key", "best.*")
    )


def _match_notices(texts: DataFrame, index: TemplateIndex) -> DataFrame:
    notices = stage(_extract_notices(texts, index), "notices").withColumn(
        "key", unhex(md5("wording"))
    )
    scores = _find_best_templates(notices.select("key", "wording").distinct(), index)
    license_by_tag = literal_sql(
        {name.lower(): name for name in index.names}, "map<string, string>"
    )
    tag_license = expr(f"try_element_at({license_by_tag}, tag)")
    match = struct(
        "first",
        "last",
        coalesce("license", tag_license, lit(UNKNOWN)).alias("license"),
        coalesce("cosine", tag_license.isNotNull().cast("double")).alias("cosine"),
    )

    def is_standalone_license(candidate: Column) -> Column:
        """Exclude ``RESERVED`` and matches nested in a better one, e.g. the GPL citing the LGPL."""

        def is_subsumed_by(other: Column) -> Column:
            is_contained = (other["first"] <= candidate["first"]) & (
                other["last"] >= candidate["last"]
            )
            return is_contained & (_match_sort_key(other) < _match_sort_key(candidate))

        return ~exists("passages", is_subsumed_by) & (candidate["license"] != RESERVED)

    licenses = array_union(
        array("best.license"), F.filter("matches", is_standalone_license)["license"]
    )
    return (
        salted_lookup(notices.drop("wording"), scores, "key", "doc_id")
        .filter("license IS NOT NULL OR tag IS NOT NULL")
        .select("doc_id", match.alias("match"))
        .groupBy("doc_id")
        .agg(
            min_by("match", _match_sort_key(col("match"))).alias("best"),
            collect_list("match").alias("matches"),
            expr(
                "collect_list(match) FILTER (WHERE match.last > match.first) AS passages"
            ),
        )
        .select(
            "doc_id",
            "best.license",
            "best.cosine",
            sort_array(licenses).alias("licenses"),
        )
    )


def match_licenses(
    docs: DataFrame, templates: Templates = TEMPLATES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the top ``license``, its ``cosine`` and all ``licenses`` for each matched document."""
    return _match_notices(
        select_texts(docs), TemplateIndex.of(docs.sparkSession, templates, min_cosine)
    )


def scan_licenses(
    files: DataFrame, templates: Templates = TEMPLATES, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the licences of every file, given its ``doc_id``, ``text``, ``repo`` and ``path``.

    ``basis`` is "notice" if the file's own text matches. An unmatched licence file, even an empty
    one, counts as an ``unknown`` notice with cosine 0. Other files inherit from the licence files
    in the nearest enclosing directory that has any ("inherited"), or else get "none".
    ``license_doc_id`` identifies the file that ``license`` came from. A file without a repository
    or a path neither inherits nor propagates a licence.
    """
    files = select_texts(files, "repo", "path")
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    dir_parts = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    directory = when(col("repo").isNotNull(), array_prepend(dir_parts, col("repo")))
    filename = try_element_at(path_parts, lit(-1))
    license_info = struct(
        coalesce("license", lit(UNKNOWN)).alias("license"),
        coalesce("cosine", lit(0.0)).alias("cosine"),
        col("doc_id").alias("license_doc_id"),
        coalesce("licenses", lit([UNKNOWN])).alias("licenses"),
    )
    matches = _match_notices(
        files, TemplateIndex.of(files.sparkSession, templates, min_cosine)
    )
    scanned_files = stage(
        files.withColumns(
            {
                "directory": directory,
                "is_license_file": filename.rlike(LICENSE_FILE_PATTERN),
            }
        )
        .join(matches, "doc_id", "left")
        .withColumn(
            "own", when(expr("is_license_file OR license IS NOT NULL"), license_info)
        )
        .drop("text", "license", "cosine", "licenses"),
        "files",
    )

    best_match = min_by("own", struct(_match_sort_key(col("own")), "doc_id"))
    directory_licenses = (
        scanned_files.filter("is_license_file")
        .withColumn("each", explode("own.licenses"))
        .groupBy(col("directory").alias("ancestor"))
        .agg(best_match.alias("best"), sort_array(collect_set("each")).alias("all"))
        .select(
            "ancestor", col("best").withField("licenses", col("all")).alias("declared")
        )
    )
    prefixes = transform(
        "directory", lambda _, depth: F.slice("directory", 1, depth + 1)
    )
    ancestors = (
        scanned_files.select("directory")
        .distinct()
        .withColumn("ancestor", explode(prefixes))
    )
    inherited_licenses = (
        salted_lookup(ancestors, directory_licenses, "ancestor", "directory")
        .filter("declared IS NOT NULL")
        .groupBy("directory")
        .agg(max_by("declared", size("ancestor")).alias("inherited"))
    )
    basis = (
        when(col("own").isNotNull(), "notice")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        salted_lookup(scanned_files, inherited_licenses, "directory", "doc_id")
        .withColumns({"basis": basis, "found": coalesce("own", "inherited")})
        .select("doc_id", "repo", "path", "basis", "found.*")
    )
