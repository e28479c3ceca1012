"""DuckDB statements of what the queries in ``corpus`` return.

Each constant is a complete DuckDB query over the tables registered as views
under their own names (``text_lines``, ``crawl_files``, ``segments``). They
are an independent statement of each result, used to test the Spark jobs.

DuckDB lower-cases two characters differently from Spark's full Unicode
rules: ``İ`` (Spark gives ``i`` + U+0307) and a word-final ``Σ`` (Spark gives
``ς``). ``CLEAN`` applies both rules explicitly.
"""

# Cleaning of a text expression: delete ASCII punctuation and digits, then
# lower-case with the two Unicode rules DuckDB's lower does not apply.
CLEAN = (
    "regexp_replace(lower(replace(regexp_replace({t}, '[[:punct:]0-9]', '', 'g'), "
    "'\u0130', 'i' || chr(775))), '(\\pL)\u03c3(\\PL|$)', '\\1\u03c2\\2', 'g')"
)

# UTF-16 length of a word: characters outside the BMP count twice.
UTF16_LENGTH = "CAST(length(regexp_replace({w}, '[\\x{{10000}}-\\x{{10FFFF}}]', 'xx', 'g')) AS INTEGER)"

BUCKET = (
    "CASE WHEN {n} <= 4 THEN 'short' WHEN {n} <= 7 THEN 'medium' "
    "WHEN {n} <= 10 THEN 'long' ELSE 'extra-long' END"
)

INITIAL = (
    "CASE WHEN left({w}, 1) IN ('a','e','i','o','u') THEN 'vowel' "
    "WHEN left({w}, 1) IN ('b','c','d','f','g','h','j','k','l','m','n','p','q','r','s','t','v','w','x','y','z') "
    "THEN 'consonant' END"
)

_WORDS_OF = "unnest(regexp_extract_all(" + CLEAN.format(t="text") + ", '[^ \\t\\n\\r\\f]+'))"

# Every row of text_lines, copies included, one row per word occurrence.
ALL_WORDS = f"all_words AS (SELECT line_id, file_id, {_WORDS_OF} AS word FROM text_lines)"

# Each line once, one row per word occurrence.
WORDS = (
    "lines AS (SELECT DISTINCT line_id, file_id, byte_offset, text FROM text_lines), "
    f"words AS (SELECT line_id, file_id, {_WORDS_OF} AS word FROM lines)"
)

WORD_COUNTS = f"WITH {WORDS}, wc AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)"

NORMALIZE_TEXT_SQL = "SELECT line_id, " + CLEAN.format(t="text") + " AS text FROM text_lines"

TOKENIZE_WORDS_SQL = f"WITH {ALL_WORDS} SELECT line_id, word FROM all_words"

CLASSIFY_LENGTH_SQL = (
    f"WITH {ALL_WORDS}, sized AS (SELECT line_id, word, "
    + UTF16_LENGTH.format(w="word")
    + " AS word_length FROM all_words) SELECT line_id, word, word_length, "
    + BUCKET.format(n="word_length")
    + " AS bucket FROM sized"
)

CLASSIFY_INITIAL_SQL = (
    f"WITH {ALL_WORDS}, c AS (SELECT line_id, word, "
    + INITIAL.format(w="word")
    + " AS initial_class FROM all_words) SELECT * FROM c WHERE initial_class IS NOT NULL"
)

COUNT_BY_LENGTH_SQL = (
    f"WITH {WORDS} SELECT "
    + BUCKET.format(n=UTF16_LENGTH.format(w="word"))
    + " AS bucket, count(*) AS cnt FROM words GROUP BY 1"
)

COUNT_BY_INITIAL_SQL = (
    f"WITH {WORDS}, c AS (SELECT "
    + INITIAL.format(w="word")
    + " AS initial_class FROM words) SELECT initial_class, count(*) AS cnt FROM c "
    "WHERE initial_class IS NOT NULL GROUP BY 1"
)

WORD_COUNT_SQL = f"{WORD_COUNTS} SELECT word, cnt FROM wc"

COUNT_BY_LENGTH_PARTITIONED_SQL = (
    f"WITH {WORDS}, b AS (SELECT "
    + BUCKET.format(n=UTF16_LENGTH.format(w="word"))
    + " AS bucket, count(*) AS cnt FROM words GROUP BY 1) "
    "SELECT CAST(CASE WHEN bucket IN ('short', 'extra-long') THEN 0 ELSE 1 END AS INTEGER) AS partition_id, "
    "bucket, cnt FROM b"
)

LENGTH_BY_INITIAL_SQL = (
    f"WITH {WORDS}, c AS (SELECT "
    + BUCKET.format(n=UTF16_LENGTH.format(w="word"))
    + " AS bucket, "
    + INITIAL.format(w="word")
    + " AS initial_class FROM words) SELECT bucket, initial_class, count(*) AS cnt FROM c "
    "WHERE initial_class IS NOT NULL GROUP BY 1, 2"
)

VOCABULARY_SUMMARY_SQL = (
    f"{WORD_COUNTS} SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS words, count(*) AS distinct_words, "
    "count(*) FILTER (WHERE cnt = 1) AS hapax FROM wc"
)

WORD_LENGTH_SPECTRUM_SQL = (
    f"{WORD_COUNTS} SELECT "
    + UTF16_LENGTH.format(w="word")
    + " AS word_length, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS distinct_words FROM wc GROUP BY 1"
)

FREQUENCY_SPECTRUM_SQL = f"{WORD_COUNTS} SELECT cnt AS occurrences, count(*) AS words FROM wc GROUP BY 1"

DROPPED_INITIAL_CHARS_SQL = (
    f"{WORD_COUNTS} SELECT left(word, 1) AS first_char, CAST(sum(cnt) AS BIGINT) AS cnt, "
    "count(*) AS distinct_words FROM wc WHERE NOT (left(word, 1) BETWEEN 'a' AND 'z') GROUP BY 1"
)

TOP_WORDS_SQL = (
    f"{WORD_COUNTS} SELECT CAST(row_number() OVER (ORDER BY cnt DESC, encode(word)) AS INTEGER) AS rank, "
    "word, cnt FROM wc ORDER BY cnt DESC, encode(word) LIMIT 100"
)

LONGEST_WORDS_SQL = (
    f"{WORD_COUNTS}, s AS (SELECT word, "
    + UTF16_LENGTH.format(w="word")
    + " AS word_length, cnt FROM wc) SELECT CAST(row_number() OVER (ORDER BY word_length DESC, encode(word)) "
    "AS INTEGER) AS rank, word, word_length, cnt FROM s ORDER BY word_length DESC, encode(word) LIMIT 20"
)

WORD_COUNT_PER_FILE_SQL = f"WITH {WORDS} SELECT file_id, word, count(*) AS cnt FROM words GROUP BY 1, 2"

DOCUMENT_FREQUENCY_SQL = (
    f"WITH {WORDS} SELECT word, count(DISTINCT file_id) AS files, count(*) AS cnt FROM words GROUP BY 1"
)

WORD_TFIDF_SQL = (
    f"WITH {WORDS}, fw AS (SELECT file_id, word, count(*) AS cnt FROM words GROUP BY 1, 2), "
    "tot AS (SELECT file_id, sum(cnt) AS total FROM fw GROUP BY 1), "
    "df AS (SELECT word, count(*) AS files FROM fw GROUP BY 1), "
    "n AS (SELECT count(*) AS n FROM tot) "
    "SELECT file_id, word, cnt / total AS tf, ln(n / files) AS idf, (cnt / total) * ln(n / files) AS tfidf "
    "FROM fw JOIN tot USING (file_id) JOIN df USING (word), n"
)

FILE_LINE_WORD_BYTE_COUNTS_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, file_id, text FROM text_lines), "
    "per AS (SELECT file_id, count(*) AS lines, sum(len(regexp_extract_all("
    + CLEAN.format(t="text")
    + ", '[^ \\t\\n\\r\\f]+'))) AS words, sum(octet_length(encode(text)) + 1) AS bytes FROM lines GROUP BY 1) "
    "SELECT f.file_id, f.path, CAST(coalesce(lines, 0) AS BIGINT) AS lines, "
    "CAST(coalesce(words, 0) AS BIGINT) AS words, CAST(coalesce(bytes, 0) AS BIGINT) AS bytes "
    "FROM crawl_files f LEFT JOIN per USING (file_id)"
)

UNDECODABLE_LINES_BY_FILE_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, file_id, text FROM text_lines), "
    "per AS (SELECT file_id, count(*) FILTER (WHERE contains(text, '\ufffd')) AS bad_lines, "
    "count(*) AS lines FROM lines GROUP BY 1) "
    "SELECT file_id, path, bad_lines, lines, bad_lines / lines AS bad_share "
    "FROM per LEFT JOIN crawl_files USING (file_id) WHERE bad_lines > 0"
)

_SEGMENT_WORDS = (
    f"WITH {WORDS}, sw AS (SELECT segment_id, word, count(*) AS cnt FROM words "
    "JOIN crawl_files USING (file_id) GROUP BY 1, 2)"
)

SEGMENT_WORD_STATS_SQL = (
    _SEGMENT_WORDS
    + ", sl AS (SELECT segment_id, count(DISTINCT line_id) AS lines FROM text_lines "
    "JOIN crawl_files USING (file_id) GROUP BY 1), "
    "lab AS (SELECT segment_id, cnt, "
    + BUCKET.format(n=UTF16_LENGTH.format(w="word"))
    + " AS bucket, "
    + INITIAL.format(w="word")
    + " AS cls FROM sw), "
    "st AS (SELECT segment_id, sum(cnt) AS words, count(*) AS distinct_words, "
    "sum(cnt) FILTER (WHERE bucket = 'short') AS short, sum(cnt) FILTER (WHERE bucket = 'medium') AS medium, "
    "sum(cnt) FILTER (WHERE bucket = 'long') AS long, sum(cnt) FILTER (WHERE bucket = 'extra-long') AS extra_long, "
    "sum(cnt) FILTER (WHERE cls = 'vowel') AS vowel, sum(cnt) FILTER (WHERE cls = 'consonant') AS consonant "
    "FROM lab GROUP BY 1) "
    "SELECT segment_id, CAST(lines AS BIGINT) AS lines, "
    + ", ".join(
        f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}"
        for c in ("words", "distinct_words", "short", "medium", "long", "extra_long", "vowel", "consonant")
    )
    + " FROM sl LEFT JOIN st USING (segment_id)"
)

TOP_WORDS_PER_SEGMENT_SQL = (
    _SEGMENT_WORDS
    + ", r AS (SELECT segment_id, CAST(row_number() OVER (PARTITION BY segment_id ORDER BY cnt DESC, "
    "encode(word)) AS INTEGER) AS rank, word, cnt FROM sw) SELECT * FROM r WHERE rank <= 20"
)

CRAWL_WORD_COUNT_DELTA_SQL = (
    f"WITH {WORDS}, cw AS (SELECT crawl, word, count(*) AS cnt FROM words JOIN crawl_files USING (file_id) "
    "JOIN segments USING (segment_id) GROUP BY 1, 2), "
    "p AS (SELECT word, CAST(coalesce(sum(cnt) FILTER (WHERE crawl = 'CRAWL-2026-09'), 0) AS BIGINT) AS cnt_2026_09, "
    "CAST(coalesce(sum(cnt) FILTER (WHERE crawl = 'CRAWL-2026-10'), 0) AS BIGINT) AS cnt_2026_10 FROM cw GROUP BY 1) "
    "SELECT word, cnt_2026_09, cnt_2026_10, cnt_2026_10 - cnt_2026_09 AS delta FROM p"
)

VOCABULARY_GROWTH_SQL = (
    f"WITH {WORDS}, fw AS (SELECT DISTINCT file_id, word FROM words), "
    "ord AS (SELECT file_id, row_number() OVER (ORDER BY landed_at, file_id) AS seq FROM crawl_files), "
    "first AS (SELECT word, min(seq) AS seq FROM fw JOIN ord USING (file_id) GROUP BY 1), "
    "nw AS (SELECT seq, count(*) AS new_words FROM first GROUP BY 1) "
    "SELECT file_id, seq, CAST(coalesce(new_words, 0) AS BIGINT) AS new_words, "
    "CAST(sum(coalesce(new_words, 0)) OVER (ORDER BY seq) AS BIGINT) AS distinct_words "
    "FROM ord LEFT JOIN nw USING (seq)"
)

WET_BODY_WORD_COUNT_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, file_id, byte_offset, text FROM text_lines "
    "WHERE file_id IN (SELECT file_id FROM crawl_files WHERE path LIKE '%.warc.wet.gz')), "
    "m AS (SELECT *, max(CASE WHEN text = 'WARC/1.0' THEN byte_offset END) OVER (PARTITION BY file_id "
    "ORDER BY byte_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ls, "
    "max(CASE WHEN text = '' THEN byte_offset END) OVER (PARTITION BY file_id ORDER BY byte_offset "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS le FROM lines), "
    "body AS (SELECT * FROM m WHERE NOT (ls IS NOT NULL AND (le IS NULL OR ls > le))), "
    f"bw AS (SELECT {_WORDS_OF} AS word FROM body) "
    "SELECT word, count(*) AS cnt FROM bw GROUP BY 1"
)

_WET_LINES = WET_BODY_WORD_COUNT_SQL[: WET_BODY_WORD_COUNT_SQL.index("body AS")]

# Pages are numbered by the start lines outside an open header.
SITE_WORD_STATS_SQL = (
    _WET_LINES
    + "n AS (SELECT *, lag(ls) OVER (PARTITION BY file_id ORDER BY byte_offset) AS prev FROM m), "
    "p AS (SELECT *, sum(CASE WHEN text = 'WARC/1.0' AND (prev IS NULL OR le > prev) THEN 1 ELSE 0 END) "
    "OVER (PARTITION BY file_id ORDER BY byte_offset) AS page, NOT coalesce(le > ls, false) AS header FROM n WHERE ls IS NOT NULL), "
    "h AS (SELECT file_id, page, nullif(lower(min(regexp_extract(text, '://([^/]*)', 1)) "
    "FILTER (WHERE header AND text LIKE 'WARC-Target-URI:%')), '') AS host FROM p GROUP BY ALL), "
    f"w AS (SELECT file_id, page, {_WORDS_OF} AS word FROM p WHERE NOT header) "
    "SELECT host, count(DISTINCT (h.file_id, h.page)) AS pages, count(word) AS words, count(DISTINCT word) AS distinct_words "
    "FROM h LEFT JOIN w USING (file_id, page) GROUP BY host"
)

WORD_COUNTS_TSV_ROUNDTRIP_SQL = WORD_COUNT_SQL

LENGTH_COUNTS_PARTITIONED_ROUNDTRIP_SQL = COUNT_BY_LENGTH_PARTITIONED_SQL

COUNT_BY_INITIAL_LETTER_SQL = (
    f"WITH {WORDS}, c AS (SELECT left(word, 1) AS initial, "
    + INITIAL.format(w="word")
    + " AS initial_class FROM words) SELECT initial, initial_class, count(*) AS cnt FROM c "
    "WHERE initial_class IS NOT NULL GROUP BY 1, 2"
)

LENGTH_HISTOGRAM_BY_FILE_SQL = (
    f"WITH {WORDS} SELECT file_id, "
    + BUCKET.format(n=UTF16_LENGTH.format(w="word"))
    + " AS bucket, count(*) AS cnt FROM words GROUP BY 1, 2"
)

LENGTH_HISTOGRAM_BY_CRAWL_SQL = (
    f"WITH {WORDS} SELECT crawl, "
    + BUCKET.format(n=UTF16_LENGTH.format(w="word"))
    + " AS bucket, count(*) AS cnt FROM words JOIN crawl_files USING (file_id) JOIN segments USING (segment_id) "
    "GROUP BY 1, 2"
)
