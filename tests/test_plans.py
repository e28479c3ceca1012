"""Physical plans: aggregation is partial before every shuffle, scans read only needed columns."""

import os

import pytest

from wordmill.plans import corpus, documents, runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [corpus.count_by_length, corpus.count_by_initial, corpus.word_count, documents.documents_length_histogram],
)
def test_partial_aggregate_and_no_python(spark, data_dir, query):
    df = query(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_text(spark, data_dir):
    df = documents.documents_length_histogram(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<text:string>" in plan


def test_line_scan_reads_only_needed_columns(spark, data_dir):
    df = corpus.count_by_length(spark, os.path.join(data_dir, "sf0.001"))
    assert "ReadSchema: struct<line_id:bigint,text:string>" in _plan(df)


def test_every_shuffle_follows_a_partial_aggregate(spark, data_dir):
    """Copies and hot keys shrink map-side before each exchange of the shard merge."""
    df = runs.merge_counts(spark, os.path.join(data_dir, "sf0.001"))
    lines = _plan(df).splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1]


# Sketch aggregates are object-based by design, and the heavy-hitter summary
# runs in Arrow batches; every other report must avoid these plan nodes.
ALLOWED = {
    "approx_distinct_words": {"ObjectHashAggregate"},
    "approx_distinct_words_per_segment": {"ObjectHashAggregate"},
    "approx_word_length_quantiles": {"ObjectHashAggregate"},
    "approx_heavy_hitters": {"MapInArrow"},
}
SLOW_NODES = (
    "SortAggregate", "ObjectHashAggregate", "BatchEvalPython", "ArrowEvalPython", "MapInArrow",
    "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin",
)


def test_reports_avoid_slow_plan_nodes(spark, data_dir):
    from wordmill.plans import report

    folder = os.path.join(data_dir, "sf0.001")
    for name, query in report.REPORTS.items():
        plan = _plan(query(spark, folder))
        found = {node for node in SLOW_NODES if node in plan}
        assert found <= ALLOWED.get(name, set()), (name, found)


def test_naming_the_file_of_every_line_searches_no_pattern(spark, tmp_path):
    from wordmill.sources.text_files import read_text_lines

    (tmp_path / "seg").mkdir()
    (tmp_path / "seg" / "a b+c.txt").write_text("one\ntwo\n")
    lines = read_text_lines(spark, str(tmp_path / "seg"), with_path=True)
    assert sorted((r.path, r.text) for r in lines.collect()) == [("seg/a b+c.txt", "one"), ("seg/a b+c.txt", "two")]
    assert "regexp_extract" not in _plan(lines)
