"""DuckDB reference queries for testing the SQL-expressible parts of :mod:`loglens.llm.queries`."""

_TEXT = "coalesce(text, '')"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

# Transitive closure of ``links``: pairs each id with every id reachable from it.
_REACHABILITY_CTE = """reach AS (
    FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a <> b AND list_cosine_similarity(x.vector, y.vector) >= 0.98
),
{_REACHABILITY_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    least(vec_id, min(b)) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN reach ON a = vec_id GROUP BY vec_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD_PATTERN}) AS words FROM documents)
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM held x JOIN held y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
),
{_REACHABILITY_CTE}
SELECT doc_id, len(shingles) AS n_shingles, least(doc_id, min(b)) AS component_id
FROM sets LEFT JOIN reach ON a = doc_id GROUP BY doc_id, n_shingles
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        unnest(regexp_extract_all({_LOWERED}, {_WORD_PATTERN}) || ['']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

LICENSE_NAMES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
named AS (
    SELECT doc_id, place, CASE word || ' ' || lead(word) OVER onward
        WHEN 'apache license' THEN 'apache' WHEN 'cc by' THEN 'cc-by' WHEN 'mit license' THEN 'mit'
        WHEN 'gnu general' THEN CASE lead(word, 2) OVER onward || ' ' || lead(word, 3) OVER onward
            WHEN 'public license' THEN 'gpl' END
    END AS label
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN named USING (doc_id) GROUP BY ALL
"""

QUALITY_MEASURES = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words,
        len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, start FROM (
        SELECT doc_id, unnest(range(len(words) - 4)) AS start,
            unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(len(words) - 4)]) AS run
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps (step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

SECRET_COUNTS = rf"""
SELECT doc_id,
    len([value FOR value IN regexp_extract_all({_LOWERED},
        '(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)', 2)
        IF length(value) >= 12]) AS n_assign,
    len(regexp_extract_all({_TEXT}, 'AKIA[A-Z0-9]{{14,}}')) AS n_access,
    len(regexp_extract_all({_TEXT}, '[0-9a-f]{{16,}}')) AS n_hex
FROM documents
"""

BYTE_SIZES = f"""
SELECT doc_id, strlen({_TEXT}) + 1 AS size, crc32({_TEXT}) AS text_crc32 FROM documents
"""

WORD_SIZES = f"""
SELECT doc_id, len(regexp_extract_all({_TEXT}, {_WORD_PATTERN})) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

TEXT_DIGESTS = f"SELECT doc_id, sha256({_TEXT}) AS decoded_sha256 FROM documents"
