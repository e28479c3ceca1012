"""Run any table query from the command line and store its result.

    python -m wordmill.plans.report word_count /data/tables /data/out/word_count
    python -m wordmill.plans.report top_words_per_segment /data/tables out/top --format csv

The tables folder holds ``<name>.parquet`` tables (``text_lines``,
``crawl_files``, ``file_languages``, ``segments``, ``documents``,
``count_runs``, ``count_shards``). The result is written as Parquet (default), CSV with a
header, or JSON lines into a new folder; an existing folder is an error. The
process exits 0 on success and 1 on failure.
"""

from __future__ import annotations

import argparse
import logging
import sys

from wordmill.plans import comparisons, corpus, documents, estimates, runs
from wordmill.session import build_session

log = logging.getLogger(__name__)

REPORTS = {
    # Line table.
    "normalize_text": corpus.normalize_text,
    "tokenize_words": corpus.tokenize_words,
    "classify_length": corpus.classify_length,
    "classify_initial": corpus.classify_initial,
    "count_by_length": corpus.count_by_length,
    "count_by_initial": corpus.count_by_initial,
    "count_by_initial_letter": corpus.count_by_initial_letter,
    "count_by_length_partitioned": corpus.count_by_length_partitioned,
    "length_by_initial": corpus.length_by_initial,
    "word_count": corpus.word_count,
    "vocabulary_summary": corpus.vocabulary_summary,
    "word_length_spectrum": corpus.word_length_spectrum,
    "frequency_spectrum": corpus.frequency_spectrum,
    "dropped_initial_chars": corpus.dropped_initial_chars,
    "top_words": corpus.top_words,
    "longest_words": corpus.longest_words,
    # Files, segments and crawls.
    "word_count_per_file": corpus.word_count_per_file,
    "document_frequency": corpus.document_frequency,
    "word_tfidf": corpus.word_tfidf,
    "file_line_word_byte_counts": corpus.file_line_word_byte_counts,
    "undecodable_lines_by_file": corpus.undecodable_lines_by_file,
    "segment_word_stats": corpus.segment_word_stats,
    "top_words_per_segment": corpus.top_words_per_segment,
    "crawl_word_count_delta": corpus.crawl_word_count_delta,
    "vocabulary_growth": corpus.vocabulary_growth,
    "wet_body_word_count": corpus.wet_body_word_count,
    "length_histogram_by_file": corpus.length_histogram_by_file,
    "length_histogram_by_crawl": corpus.length_histogram_by_crawl,
    "segment_growth": comparisons.segment_growth,
    "segment_keywords": comparisons.segment_keywords,
    "word_count_per_lang_file": comparisons.word_count_per_lang_file,
    "word_pair_frequencies": comparisons.word_pair_frequencies,
    "stale_count_outputs": runs.stale_count_outputs,
    # Document table.
    "documents_length_histogram": documents.documents_length_histogram,
    "documents_word_count": documents.documents_word_count,
    "documents_length_histogram_by_lang": documents.documents_length_histogram_by_lang,
    "language_from_word_profile": documents.language_from_word_profile,
    # Run log and map-task outputs.
    "run_cpu_by_cluster_size": runs.run_cpu_by_cluster_size,
    "run_word_totals": runs.run_word_totals,
    "merge_counts": runs.merge_counts,
    # Estimates.
    "approx_distinct_words": estimates.approx_distinct_words,
    "approx_distinct_words_per_segment": estimates.approx_distinct_words_per_segment,
    "approx_heavy_hitters": estimates.approx_heavy_hitters,
    "approx_word_length_quantiles": estimates.approx_word_length_quantiles,
    "zipf_exponent_fit": estimates.zipf_exponent_fit,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a word-statistics report over a folder of tables.")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("tables", help="folder holding <name>.parquet tables")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"wordmill-{args.report}")
    try:
        writer = REPORTS[args.report](spark, args.tables).write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        elif args.format == "json":
            writer.json(args.output)
        else:
            writer.parquet(args.output)
        return 0
    except Exception:
        log.exception("report %s failed", args.report)
        return 1


if __name__ == "__main__":
    sys.exit(main())
