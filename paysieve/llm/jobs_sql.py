"""Brute-force DuckDB reference queries for the corpus jobs, operating on raw words instead of hashes."""

_WORDS_CTE = r"""
texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""


def _windows_cte(width: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {width}
)"""


WORDS_WITHOUT_REPEATS = f"""
WITH {_WORDS_CTE}, {_windows_cte(50)},
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remaining
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remaining, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BASE_RULE_COUNTS = rf"""
WITH {_WORDS_CTE}, {_windows_cte(5)},
repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeats) GROUP BY doc_id
),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(n, 0) > 20 * len(words) AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

BACKOFF_SCORES = f"""
WITH {_WORDS_CTE},
ngrams AS (
    SELECT *, lag(word, 1, '') OVER in_text AS previous, lag(word, 2, '') OVER in_text AS earlier
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
counts AS (
    SELECT doc_id, place, (SELECT count(*) - 1 FROM texts) AS starts,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
           count(*) OVER (PARTITION BY previous, word) - count(*) OVER (PARTITION BY previous, word, doc_id) AS c2,
           count(*) OVER (PARTITION BY earlier, previous, word)
               - count(*) OVER (PARTITION BY earlier, previous, word, doc_id) AS c3
    FROM ngrams
),
scores AS (
    SELECT doc_id, c1, c3,
           CASE WHEN c3 > 0 THEN c3 / coalesce(lag(c2) OVER in_order, starts)
                WHEN c2 > 0 THEN 0.4 * (c2 / coalesce(lag(c1) OVER in_order, starts))
                WHEN c1 > 0 THEN 0.16 * (c1 / total)
                ELSE 0.064 * (1 / total) END AS score
    FROM counts WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c3 > 0) AS n_matched, count(*) FILTER (c1 = 0) AS n_unknown,
       coalesce(sum(log10(score)), 0) AS log_score, avg(log10(score)) AS mean_log_score
FROM texts LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""
