"""DuckDB statements of what the queries in ``inference`` return."""

from wordmill.plans.corpus_sql import WORDS

UNSEEN_WORDS_SQL = f"""WITH {WORDS},
counted AS (SELECT word, count(*) AS c FROM words GROUP BY ALL),
sized AS (SELECT t, CAST(ceil(0.5 * log2(sum(c) * t * t / (t - 1))) AS INTEGER) AS k FROM counted, (SELECT unnest([2, 4, 8]) AS t) GROUP BY t),
trials AS (SELECT t, k, CAST(unnest(range(1, k + 1)) AS INTEGER) AS j FROM sized),
chances AS (SELECT t, j, CAST(factorial(k) / (factorial(j) * factorial(k - j)) AS DOUBLE) * pow(1 / (1 + t), j) * pow(t / (1 + t), k - j) AS p FROM trials),
least AS (SELECT t, j AS i, sum(p) OVER (PARTITION BY t ORDER BY j DESC) AS b FROM chances)
SELECT t AS growth, sum(-pow(-t, i) * b * (SELECT count(*) FROM counted WHERE c = i)) AS new_words FROM least GROUP BY t"""
