"""DuckDB statements of what the queries in ``runs`` return (views ``count_runs``, ``count_shards``)."""

RUN_CPU_BY_CLUSTER_SIZE_SQL = (
    "SELECT job, nodes, count(*) AS runs, avg(map_cpu_ms) AS avg_map_cpu_ms, "
    "avg(reduce_cpu_ms) AS avg_reduce_cpu_ms, avg(map_cpu_ms + reduce_cpu_ms) AS avg_total_cpu_ms "
    "FROM count_runs WHERE status = 'SUCCEEDED' GROUP BY 1, 2"
)

RUN_WORD_TOTALS_SQL = (
    "WITH s AS (SELECT DISTINCT run_id, shard, word, cnt FROM count_shards) "
    "SELECT run_id, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM s GROUP BY 1, 2"
)

MERGE_COUNTS_SQL = (
    "WITH s AS (SELECT DISTINCT run_id, shard, word, cnt FROM count_shards) "
    "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM s GROUP BY 1"
)

UPSERT_WORD_TOTALS_SQL = (
    "WITH latest AS (SELECT output_path, arg_max(run_id, (submitted_at, run_id)) AS run_id FROM count_runs "
    "WHERE job = 'word_frequency' AND status = 'SUCCEEDED' GROUP BY 1), "
    "s AS (SELECT DISTINCT run_id, shard, word, cnt FROM count_shards WHERE run_id IN (SELECT run_id FROM latest)) "
    "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM s GROUP BY 1 HAVING sum(cnt) > 0"
)

STALE_COUNT_OUTPUTS_SQL = r"""WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY output_path ORDER BY submitted_at DESC, run_id DESC) AS r FROM count_runs WHERE status = 'SUCCEEDED')
SELECT output_path, job, run_id, count(path) AS files, count(path) FILTER (landed_at > submitted_at) AS missed_files
FROM latest LEFT JOIN crawl_files ON starts_with(path, input_path) AND regexp_full_match(substr(path, length(input_path) + 1), '[^/_.][^/]*')
WHERE r = 1 GROUP BY ALL"""
