"""DuckDB statements of what the queries in ``comparisons`` return."""

from wordmill.plans.corpus_sql import CLEAN, WORDS

SEGMENT_GROWTH_SQL = f"""WITH {WORDS},
held AS (SELECT DISTINCT crawl, word, segment_id, landed_at, file_id FROM words JOIN crawl_files USING (file_id) JOIN segments USING (segment_id)),
first AS (SELECT *, row_number() OVER (PARTITION BY crawl, word ORDER BY landed_at, file_id) AS r FROM held)
SELECT s.segment_id, s.crawl, count(f.word) AS new_words
FROM segments s LEFT JOIN first f ON f.segment_id = s.segment_id AND f.r = 1 GROUP BY ALL"""

WORD_COUNT_PER_LANG_FILE_SQL = f"""WITH {WORDS}
SELECT lower(lang) AS lang, word, count(*) AS cnt FROM words LEFT JOIN file_languages USING (file_id) GROUP BY ALL"""

WORD_PAIR_FREQUENCIES_SQL = f"""WITH lines AS (SELECT DISTINCT line_id, text FROM text_lines),
split AS (SELECT regexp_extract_all({CLEAN.format(t="text")}, '[^ \\t\\n\\r\\f]+') AS w FROM lines),
placed AS (SELECT w, unnest(range(1, len(w))) AS i FROM split),
pairs AS (SELECT w[i] AS word, w[i + 1] AS next_word, count(*) AS cnt FROM placed GROUP BY ALL)
SELECT word, next_word, cnt, cnt / sum(cnt) OVER (PARTITION BY word) AS share,
  cnt / sum(cnt) OVER (PARTITION BY word) * (sum(cnt) OVER () / sum(cnt) OVER (PARTITION BY next_word)) AS lift FROM pairs"""

SEGMENT_KEYWORDS_SQL = f"""WITH {WORDS},
counted AS (SELECT segment_id, word, count(*) AS a FROM words JOIN crawl_files USING (file_id) GROUP BY ALL),
sized AS (SELECT *, sum(a) OVER (PARTITION BY segment_id) AS n, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER () AS t FROM counted),
scored AS (SELECT *, 2 * (a * ln(a * t / (n * (a + b))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(greatest(b, 1) * t / ((t - n) * (a + b))) END) AS score
  FROM sized WHERE t > n AND a * (t - n) > b * n),
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY round(score, 9) DESC, encode(word)) AS rank FROM scored)
SELECT segment_id, CAST(rank AS INTEGER) AS rank, word, a AS cnt, score FROM ranked WHERE rank <= 20"""
