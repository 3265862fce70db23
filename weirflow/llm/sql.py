"""Independent brute-force DuckDB reference queries for the exactly specified parts of the corpus query results."""

_WORDS_CTE = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split)"""


def _build_windows_cte(width: int) -> str:
    return f"""{_WORDS_CTE},
windows AS (
    SELECT doc_id, place, n, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM placed QUALIFY place = 1 OR place + {width - 1} <= n
)"""


TEXT_MEASURES = rf"""{_build_windows_cte(5)},
repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(place, place + 5) t(covered)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN text.split(chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines FROM split
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * coalesce(n_repeat_words, 0) > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""

WORDS_WITHOUT_REPEATS = f"""{_build_windows_cte(13)},
removed AS (
    SELECT DISTINCT doc_id, covered AS place, true AS is_removed
    FROM (FROM windows WHERE n >= 13 QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
        range(place, place + 13) t(covered)
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM texts LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""

SIMILAR_PAIRS = f"""{_build_windows_cte(5)},
shingles AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (SELECT DISTINCT doc_id, run FROM windows))
SELECT a.doc_id, b.doc_id FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id < b.doc_id
GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

URL_RULE_MATCHES = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
