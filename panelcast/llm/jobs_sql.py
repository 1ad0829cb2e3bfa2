"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

WORDS_KEPT_AFTER_SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_full
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT
        *, is_full AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS seen
    FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

_LOWERED_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

SHINGLE_OVERLAP_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM pairs JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

_ASSIGNMENT = """
chosen_{step} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((p.x - b.x) * (p.x - b.x)) AS distance
    FROM components p JOIN books_{step} b USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""

_CENTROID_UPDATE = """
sums_{step} AS (
    SELECT part, entry, place, sum(x) AS total, count(*) AS n
    FROM components JOIN chosen_{step} USING (vec_id, part)
    GROUP BY ALL
), books_{next} AS MATERIALIZED (
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, x) AS x
    FROM books_{step} LEFT JOIN sums_{step} USING (part, entry, place)
)"""

_LLOYD_ROUNDS = ",".join(
    f"{_ASSIGNMENT},{_CENTROID_UPDATE}".format(step=step, next=step + 1)
    for step in range(4)
)

PRODUCT_CODES = f"""
WITH vectors AS (
    SELECT vec_id, label, embedding, row_number() OVER (ORDER BY vec_id) - 1 AS row_no
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), numbers AS (
    SELECT
        vec_id, row_no, len(embedding) // 4 AS width,
        unnest(range(len(embedding))) AS i, unnest(embedding) AS x
    FROM vectors
), components AS MATERIALIZED (
    SELECT
        vec_id, row_no, i // width AS part, i % width AS place,
        floor(1024 * x::DOUBLE)::HUGEINT AS x
    FROM numbers
), books_0 AS (
    SELECT part, row_no AS entry, place, x FROM components WHERE row_no < 256
),{_LLOYD_ROUNDS},{_ASSIGNMENT.format(step=4)}
SELECT
    vec_id,
    string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(x, ',' ORDER BY part, entry, place)) FROM books_4) AS codebooks_sha256
FROM chosen_4 JOIN vectors USING (vec_id)
GROUP BY vec_id, label
"""

STRONGEST_COLLOCATIONS = rf"""
WITH texts AS (
    SELECT
        doc_id, coalesce(lang, 'und') AS lang,
        regexp_split_to_array({_LOWERED_TEXT}, '[.,;:!?\x0A-\x0D]') AS pieces
    FROM documents
), pieces AS (
    SELECT
        doc_id, lang, unnest(range(len(pieces))) AS piece,
        regexp_extract_all(unnest(pieces), '[^\x20\x09]+') AS words
    FROM texts
), words AS (
    SELECT doc_id, lang, piece, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM pieces
), windows AS (
    SELECT lang, list(word) OVER ahead AS words
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id, piece ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    )
), occurrences AS (
    SELECT lang, array_to_string(words[:size], ' ') AS phrase
    FROM windows JOIN generate_series(1, 5) AS sizes(size) ON size <= len(words)
), frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM occurrences
    GROUP BY lang, phrase
    HAVING a >= 100
), totals AS (
    SELECT lang, count(*) AS n FROM words GROUP BY lang
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM frequent own
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = own.lang AND longer.a >= own.a AND longer.phrase != own.phrase
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT
        c.lang, c.phrase, c.a, head.a AS l, rest.a AS r, n,
        (1000::HUGEINT * c.a * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
    FROM cuts c
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    * EXCLUDE (lang)
FROM scored
QUALIFY rank <= 2000
"""
