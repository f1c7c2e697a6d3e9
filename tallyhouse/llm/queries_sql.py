"""Simple DuckDB SQL reference implementations of the reports in :mod:`~tallyhouse.llm.queries`.

The queries assume IDs are primary keys. Report columns whose values depend on the chosen method are omitted.
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i + 1 : i + 4], ' ') FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), paths(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM paths JOIN links ON one = reached
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM paths LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVED_PAGES = """
WITH planned AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM planned
"""

REPEATED_PASSAGES = """
WITH encoded AS (
    SELECT doc_id, hex(encode(text)) AS digits, coalesce(strlen(text), 0) AS n_bytes FROM documents
), chunks AS (
    SELECT doc_id, n_bytes, start, substr(digits, 2 * start + 1, 2 * (256 + 49)) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes, 256)) AS start FROM encoded)
), passages AS (
    SELECT doc_id, start + shift AS place, substr(digits, 2 * shift + 1, 2 * 50) AS passage
    FROM (SELECT *, unnest(range(least(256, n_bytes - start))) AS shift FROM chunks)
), judged AS (
    SELECT doc_id, place, left(passage, 2) AS byte,
        strlen(passage) = 2 * 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM passages
), covered AS (
    SELECT doc_id, place, byte,
        bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS removed,
        bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS previous_removed
    FROM judged WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND previous_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM encoded LEFT JOIN covered USING (doc_id) GROUP BY doc_id, n_bytes
"""

SECRETS_BY_SHAPE = """
SELECT doc_id,
    len([secret FOR secret IN regexp_extract_all(
        text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
    ) IF length(secret) >= 6]) AS n_assign,
    len(regexp_extract_all(text, 'AKIA[A-Z0-9]{16,}')) AS n_access,
    len(regexp_extract_all(text, '[0-9a-f]{24,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""

BASE_QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), runs AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS start,
        unnest([array_to_string(words[i + 1 : i + 8], ' ') FOR i IN range(len(words) - 7)]) AS run
    FROM split
), repeated AS (
    SELECT doc_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

DOCUMENTS_WITH_WHOLE_ITEMS = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_replace(' ' || upper(text) || ' ', '[^\pL\pM\pN]+', ' ', 'g') AS words FROM documents
), items AS MATERIALIZED (
    SELECT regexp_replace(' ' || upper(text) || ' ', '[^\pL\pM\pN]+', ' ', 'g') AS item FROM benchmark
)
SELECT doc_id FROM texts SEMI JOIN items ON contains(words, item)
"""
