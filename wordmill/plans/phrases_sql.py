"""DuckDB statements of what the queries in ``phrases`` return."""

from wordmill.plans.corpus_sql import CLEAN

_SPLIT = f"""lines AS (SELECT DISTINCT line_id, file_id, text FROM text_lines),
split AS (SELECT file_id, regexp_extract_all({CLEAN.format(t="text")}, '[^ \\t\\n\\r\\f]+') AS w FROM lines)"""

PHRASE_SEARCH_SQL = f"""WITH {_SPLIT},
phrases AS (SELECT unnest([['skip','to','main','content'], ['all','rights','reserved'], ['privacy','policy'], ['of','the']]) AS p),
sizes AS (SELECT file_id, sum(len(w)) AS len FROM split GROUP BY ALL HAVING sum(len(w)) > 0),
placed AS (SELECT file_id, w, unnest(range(1, len(w))) AS i FROM split),
found AS (SELECT p, file_id, count(*) AS cnt FROM placed JOIN phrases ON w[i : i + len(p) - 1] = p GROUP BY ALL),
weighed AS (SELECT *, count(*) OVER (PARTITION BY p) AS n, (SELECT count(*) FROM sizes) AS files, (SELECT avg(len) FROM sizes) AS mean
  FROM found JOIN sizes USING (file_id)),
scored AS (SELECT *, ln(1 + (files - n + 0.5) / (n + 0.5)) * 2.2 * cnt / (cnt + 0.3 + 0.9 * len / mean) AS score FROM weighed)
SELECT array_to_string(p, ' ') AS phrase, CAST(row_number() OVER (PARTITION BY p ORDER BY round(score, 12) DESC, file_id) AS INTEGER) AS rank,
  file_id, cnt, score FROM scored"""

# Counts all phrases of up to 12 words. If none of 12 words is frequent, no longer one is.
FREQUENT_PHRASES_SQL = f"""WITH {_SPLIT},
placed AS (SELECT w, unnest(range(1, len(w))) AS i FROM split),
sized AS (SELECT w, i, unnest(range(2, least(12, len(w) - i + 1) + 1)) AS n FROM placed)
SELECT array_to_string(w[i : i + n - 1], ' ') AS phrase, CAST(n AS INTEGER) AS words, count(*) AS cnt FROM sized GROUP BY ALL HAVING count(*) >= 20"""
