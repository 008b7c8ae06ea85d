"""Brute-force DuckDB SQL reference implementations of the corpus queries, used for expected results in tests."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWER_CASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SELECT_WORDS = f"SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words"

LICENSE_NAMES = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), phrases(label, phrase) AS (
    VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
           ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
           unnest(list_filter(range(len(words)), lambda i: words[i + 1 : i + len(phrase)] = phrase)) AS place
    FROM docs JOIN phrases ON list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS largest,
           payload_bytes >= 1000 AND page_id < largest AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, largest, NULL) AS refers_to
FROM payloads
"""

QUALITY_COUNTS = f"""
WITH docs AS ({_SELECT_WORDS} FROM documents), windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
           unnest(list_transform(range(len(words) - 2), lambda i: words[i + 1 : i + 3])) AS phrase
    FROM docs
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '{_WORD_PATTERN}')) AS lines FROM docs
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum(list_transform(words, lambda word: length(word))), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

SUBSTRING_DEDUP = f"""
WITH docs AS ({_SELECT_WORDS} FROM documents), words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT doc_id, place, word, len(passage) = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '{_WORD_PATTERN}') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(greatest(len(words) - 3, 1)), lambda i: words[i + 1 : i + 4])) AS shingle
    FROM docs WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""
