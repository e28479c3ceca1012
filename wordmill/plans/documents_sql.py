"""DuckDB statements of what the queries in ``documents`` return (view ``documents``).

See ``corpus_sql`` for the cleaning rules DuckDB needs spelled out.
"""

from wordmill.plans.corpus_sql import BUCKET, CLEAN, UTF16_LENGTH

_WORDS = (
    "words AS (SELECT lang, unnest(regexp_extract_all("
    + CLEAN.format(t="text")
    + ", '[^ \\t\\n\\r\\f]+')) AS word FROM documents)"
)

DOCUMENTS_LENGTH_HISTOGRAM_SQL = (
    f"WITH {_WORDS} SELECT "
    + BUCKET.format(n=UTF16_LENGTH.format(w="word"))
    + " AS bucket, count(*) AS cnt FROM words GROUP BY 1"
)

DOCUMENTS_WORD_COUNT_SQL = f"WITH {_WORDS} SELECT word, count(*) AS cnt FROM words GROUP BY 1"

DOCUMENTS_LENGTH_HISTOGRAM_BY_LANG_SQL = (
    f"WITH {_WORDS} SELECT lang, "
    + BUCKET.format(n=UTF16_LENGTH.format(w="word"))
    + " AS bucket, count(*) AS cnt FROM words GROUP BY 1, 2"
)
