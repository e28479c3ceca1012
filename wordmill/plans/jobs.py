"""Path-to-path counting jobs, runnable from the command line.

Each job reads every text file in its input folders (plain or compressed,
skipping hidden names and subfolders), counts words by one key and writes
``key<TAB>count`` files sorted by key, with a ``_SUCCESS`` marker. Writing
to an existing output folder fails before anything is written. From the
command line a job exits 0 on success and 1 on failure::

    python -m wordmill.plans.jobs length_histogram <input folder>... <output folder>
    python -m wordmill.plans.jobs word_frequency  in/seg-a in/seg-b out/words
    python -m wordmill.plans.jobs length_histogram_per_folder in/seg-a in/seg-b out/by-folder
    python -m wordmill.plans.jobs resumable_word_frequency 'in/*' out/words

Jobs: ``length_histogram``, ``initial_letter``, ``word_frequency`` and
``length_histogram_partitioned``; ``length_histogram_per_folder`` and
``initial_letter_per_folder``, which write one output folder per input
folder; and ``resumable_word_frequency``, which is restarted with the same
arguments after any stop.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import counts
from wordmill.session import build_session
from wordmill.sources import fs
from wordmill.sources.text_files import list_text_files, read_text_lines
from wordmill.sources.tsv import write_counts_partitioned, write_counts_tsv

log = logging.getLogger(__name__)


def length_histogram_job(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Word occurrences per length bucket, as one sorted file."""
    histogram = counts.count_by_length(read_text_lines(spark, inputs))
    write_counts_tsv(histogram, "bucket", output, num_files=1)


def initial_letter_job(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Vowel- and consonant-initial word occurrences, as one sorted file."""
    by_initial = counts.count_by_initial(read_text_lines(spark, inputs))
    write_counts_tsv(by_initial, "initial_class", output, num_files=1)


def word_frequency_job(spark: SparkSession, inputs: list[str], output: str, num_files: int | None = None) -> None:
    """Exact count of every distinct word; each word in exactly one sorted file.

    By default each partition of the word-count aggregation is one file, so
    the file count follows the vocabulary's size; ``num_files`` fixes it.
    """
    freq = counts.word_count(read_text_lines(spark, inputs))
    write_counts_tsv(freq, "word", output, num_files=num_files)


def partitioned_length_histogram_job(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Length-bucket counts routed to two files: short and extra-long to 0, the rest to 1."""
    routed = counts.count_by_length_partitioned(read_text_lines(spark, inputs))
    write_counts_partitioned(routed, "bucket", output, num_partitions=2)


JOBS = {
    "length_histogram": length_histogram_job,
    "initial_letter": initial_letter_job,
    "word_frequency": word_frequency_job,
    "length_histogram_partitioned": partitioned_length_histogram_job,
}


def run_job(spark: SparkSession, job: str, inputs: list[str], output: str) -> int:
    """Run ``job``; 0 on success, 1 on any failure (the error is logged)."""
    try:
        JOBS[job](spark, inputs, output)
        return 0
    except Exception:
        log.exception("job %s failed", job)
        return 1


# Per-folder counts: each folder's result is a handful of rows, so one file
# per folder is written by one task whatever the folder's size.
PER_FOLDER_COUNTS = {
    "length_histogram": (counts.count_by_length, "bucket"),
    "initial_letter": (counts.count_by_initial, "initial_class"),
}


def length_histogram_per_folder(spark: SparkSession, folders: list[str], output_root: str) -> dict[str, str]:
    """The length histogram of each input folder, each into its own output folder."""
    return counts_per_folder(spark, folders, output_root, "length_histogram")


def counts_per_folder(spark: SparkSession, folders: list[str], output_root: str, job: str) -> dict[str, str]:
    """Run a small-result count (``length_histogram`` or ``initial_letter``) once per input folder.

    Returns {input folder: output folder}; an output is
    ``<output_root>/<folder name>``, holding one file sorted by key and
    its own ``_SUCCESS``. All folders are read, counted and written by one
    Spark job, partitioned by folder number, into a hidden staging folder
    under ``output_root``. Each partition folder is then renamed into place
    and marked complete; these are file-system metadata operations, so no
    row passes through the driver and the job count does not grow with
    the number of folders. If any output folder exists, nothing is written.
    """
    names = [os.path.basename(f.rstrip("/")) for f in folders]
    if len(set(names)) != len(names):
        raise ValueError("input folders must have distinct names")
    outputs = {f: f"{output_root.rstrip('/')}/{name}" for f, name in zip(folders, names)}
    taken = [o for o in outputs.values() if fs.exists(spark, o)]
    if taken:
        raise FileExistsError(f"output folders already exist: {taken[:5]}")
    number = spark.createDataFrame(list(enumerate(names)), "folder_no int, folder string")
    lines = read_text_lines(spark, folders, with_path=True).withColumn(
        "folder", F.substring_index("path", "/", 1)
    )
    count, key = PER_FOLDER_COUNTS[job]
    per_folder = count(lines.select("folder", "text"), by=("folder",))
    staging = f"{output_root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (
        per_folder.join(number, "folder")
        .repartition("folder_no")
        .sortWithinPartitions("folder_no", key)
        .select("folder_no", F.concat_ws("\t", key, F.col("cnt").cast("string")).alias("value"))
        .write.partitionBy("folder_no")
        .text(staging)
    )
    for no, folder in enumerate(folders):
        written = f"{staging}/folder_no={no}"
        if fs.exists(spark, written):
            if not fs.rename(spark, written, outputs[folder]):
                raise OSError(f"could not move {written} to {outputs[folder]}; its counts are still there")
        else:
            fs.mkdirs(spark, outputs[folder])
        fs.touch(spark, f"{outputs[folder]}/_SUCCESS")
    fs.remove_own(spark, staging)
    return outputs


#: Steps of the resumable word count that run at the same time, at most.
STEPS_AT_ONCE = 16


def _planned_steps(spark: SparkSession, inputs: str, plan: str, files_per_step: int) -> dict[int, list[str]]:
    """{step: its files} for every file that ``inputs`` holds by now.

    The plan is kept in ``plan`` and only grows: files found later get steps of their own.
    """
    parts = [n for n in fs.list_names(spark, plan) if fs.exists(spark, f"{plan}/{n}/_SUCCESS")]
    steps: dict[int, list[str]] = {}
    if parts:
        for row in spark.read.schema("step int, path string").parquet(*(f"{plan}/{n}" for n in parts)).collect():
            steps.setdefault(row.step, []).append(row.path)
    held = {path for paths in steps.values() for path in paths}
    found = sorted(set(list_text_files(spark, inputs)) - held)
    if found:
        first = len(steps)
        rows = [(first + i // files_per_step, path) for i, path in enumerate(found)]
        added = spark.createDataFrame(rows, "step int, path string")
        added.coalesce(1).write.mode("overwrite").parquet(f"{plan}/from={first}")
        for step, path in rows:
            steps.setdefault(step, []).append(path)
    return steps


def resumable_word_frequency_job(
    spark: SparkSession,
    inputs: str,
    output: str,
    files_per_step: int | None = None,
    num_files: int | None = None,
    on_step: Callable[[int], None] | None = None,
) -> None:
    """Word frequency that can be stopped at any moment and restarted with the same arguments.

    ``inputs`` is a path or glob of the input folders (``<root>/*``).
    Progress lives beside the output, in ``<output>._progress``:

    * the input files are dealt into steps of ``files_per_step`` (by default
      four for each core of the cluster). The plan is stored before any step
      starts, so a restart finds the same steps and no file is counted twice;
    * each step's word counts are written under its step number, replacing
      any partial write of that step, so a step cut short is redone whole.
      Steps do not depend on each other, and several run at the same time:
      a step of a few small files would leave most of the cluster idle;
    * when every file is counted, the steps' counts are merged and written
      to a staging folder, which is renamed to ``output`` in one move. A
      stop before the rename leaves no output at all.

    An output folder that this job did not publish is an error.

    ``on_step`` is called with each finished step's number.
    """
    progress = output.rstrip("/") + "._progress"
    publishing = f"{progress}/publishing"
    if fs.exists(spark, output):
        # The mark is set just before the one move that creates the output.
        if fs.exists(spark, publishing):
            return
        raise FileExistsError(f"{output} already exists")
    if fs.exists(spark, f"{progress}/checkpoint"):
        raise ValueError(f"{progress} was begun by an earlier version, whose steps hold other files; choose another output")
    files_per_step = files_per_step or 4 * spark.sparkContext.defaultParallelism
    steps_dir = f"{progress}/steps"

    def count_step(step: int, paths: list[str]) -> int:
        words = counts.word_count(read_text_lines(spark, paths, even_out=len(left) == 1))
        words.write.mode("overwrite").parquet(f"{steps_dir}/step={step}")
        return step

    # Files may land while others are counted; a pass that finds nothing left to count ends it.
    while True:
        steps = _planned_steps(spark, inputs, f"{progress}/plan", files_per_step)
        left = [n for n in sorted(steps) if not fs.exists(spark, f"{steps_dir}/step={n}/_SUCCESS")]
        if not left:
            break
        with ThreadPoolExecutor(min(STEPS_AT_ONCE, spark.sparkContext.defaultParallelism)) as pool:
            running = [pool.submit(count_step, n, steps[n]) for n in left]
            try:
                for finished in as_completed(running):
                    step = finished.result()
                    if on_step is not None:
                        on_step(step)
            except BaseException:
                pool.shutdown(wait=False, cancel_futures=True)
                raise
    if fs.exists(spark, steps_dir):
        merged = counts.merge_counts(spark.read.parquet(steps_dir).select("word", "cnt"))
    else:
        merged = spark.createDataFrame([], "word string, cnt long")
    staging = f"{progress}/publish-{uuid.uuid4().hex}"
    write_counts_tsv(merged, "word", staging, num_files=num_files)
    if fs.exists(spark, output):
        raise FileExistsError(f"{output} appeared while its words were counted")
    fs.touch(spark, publishing)
    if not fs.rename(spark, staging, output):
        raise OSError(f"could not publish {staging} as {output}")


def _per_folder(job: str):
    def run(spark: SparkSession, inputs: list[str], output: str) -> None:
        counts_per_folder(spark, inputs, output, job)

    return run


def _resumable(spark: SparkSession, inputs: list[str], output: str, files_per_step: int | None = None) -> None:
    if len(inputs) != 1:
        raise ValueError("the resumable job takes one input path or glob, such as '<root>/*'")
    resumable_word_frequency_job(spark, inputs[0], output, files_per_step)


# Jobs with their own output layout: one output folder per input folder under
# the output root, and the restartable word count.
MORE_JOBS = {
    "length_histogram_per_folder": _per_folder("length_histogram"),
    "initial_letter_per_folder": _per_folder("initial_letter"),
    "resumable_word_frequency": _resumable,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a word-counting job over folders of text files.")
    parser.add_argument("job", choices=sorted({**JOBS, **MORE_JOBS}))
    parser.add_argument("paths", nargs="+", help="input folders or files, then the output folder")
    parser.add_argument("--files-per-step", type=int, default=None, help="for resumable_word_frequency")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if len(args.paths) < 2:
        parser.error("need at least one input and an output")
    spark = build_session(args.master, app_name=f"wordmill-{args.job}")
    if args.job in MORE_JOBS:
        try:
            options = {"files_per_step": args.files_per_step} if args.files_per_step else {}
            MORE_JOBS[args.job](spark, args.paths[:-1], args.paths[-1], **options)
            return 0
        except Exception:
            log.exception("job %s failed", args.job)
            return 1
    return run_job(spark, args.job, args.paths[:-1], args.paths[-1])


if __name__ == "__main__":
    sys.exit(main())
