"""Run a streaming job from the command line until it is stopped.

    python -m wordmill.streaming.run word_count <landing folder> <table> <checkpoint>
    python -m wordmill.streaming.run file_ingest '<crawl root>/*' <table> <checkpoint>
    python -m wordmill.streaming.run windowed_word_count <landing folder> <output> <checkpoint> --once

Without ``--once`` the job runs a micro-batch every minute until the process
is stopped; with ``--once`` it processes what has landed and exits. Either
way, starting it again with the same arguments resumes from the checkpoint.
The process exits 0 on success and 1 on failure.
"""

from __future__ import annotations

import argparse
import logging
import sys

from wordmill.session import build_session
from wordmill.streaming import landing, silence

log = logging.getLogger(__name__)

STREAMS = {
    "word_count": landing.start_word_count,
    "length_histogram": landing.start_length_histogram,
    "top_words": landing.start_top_words,
    "windowed_word_count": landing.start_windowed_word_count,
    "file_ingest": landing.start_file_ingest,
    "silence_watch": silence.start_silence_watch,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a streaming word-statistics job.")
    parser.add_argument("job", choices=sorted(STREAMS) + ["late_line_split"])
    parser.add_argument("source", help="landing folder (or glob of crawl folders for file_ingest)")
    parser.add_argument("output", help="output table folder (for late_line_split: the on-time lines table)")
    parser.add_argument("checkpoint", help="checkpoint folder; reuse it to resume")
    parser.add_argument("--quarantine", help="late lines table, for late_line_split")
    parser.add_argument("--once", action="store_true", help="process what has landed, then exit")
    parser.add_argument("--end-of-input", action="store_true", help="with --once, for windowed_word_count: also write the windows still open")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--state-partitions", type=int, default=None)
    parser.add_argument("--landing-delay", default=None, help="how far behind the newest line a line may arrive, such as '6 hours'")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.end_of_input and not (args.once and args.job == "windowed_word_count"):
        parser.error("--end-of-input goes with windowed_word_count and --once")
    spark = build_session(args.master, app_name=f"wordmill-stream-{args.job}")
    options = dict(
        max_files_per_trigger=args.max_files_per_trigger,
        available_now=args.once,
        state_partitions=args.state_partitions,
    )
    if args.landing_delay:
        if args.job in ("windowed_word_count", "file_ingest", "silence_watch"):
            parser.error(f"{args.job} has no landing delay")
        options["landing_delay"] = args.landing_delay
    try:
        if args.job == "late_line_split":
            if not args.quarantine:
                parser.error("late_line_split needs --quarantine")
            query = landing.start_late_line_split(
                spark, args.source, args.output, args.quarantine, args.checkpoint, **options
            )
        else:
            query = STREAMS[args.job](spark, args.source, args.output, args.checkpoint, **options)
        query.awaitTermination()
        if args.end_of_input:
            landing.write_open_windows(spark, args.output, args.checkpoint)
        if dropped := landing.rows_dropped(query):
            log.warning("%d rows came too far behind the newest and were dropped; use a longer --landing-delay", dropped)
        return 0
    except Exception:
        log.exception("stream %s failed", args.job)
        return 1


if __name__ == "__main__":
    sys.exit(main())
