"""Text-file sources: folders of plain or compressed files read as lines.

Line input follows Hadoop's text input rules, which Spark's text source uses:
LF, CR or CRLF ends a line; a leading UTF-8 byte-order mark is dropped; the
codec follows the file extension (``.gz``, ``.bz2``, ...); undecodable bytes
become U+FFFD. Files whose names start with ``_`` or ``.`` are skipped, and
so are subfolders of an input folder.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.sources import fs
from wordmill.sources.tables import spread

#: A streaming file source skips files much older than the newest it has seen;
#: moved files keep their old time, so the limit lies beyond any real age.
MAX_FILE_AGE = "36500d"

#: Spark itself skips hidden files, but not those named like a partition (``_part=1.txt``).
NOT_HIDDEN = "[!_.]*"


def _as_list(paths: str | list[str] | tuple[str, ...]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def relative_path():
    """``<folder>/<file name>`` of the row's file, as the file system names it.

    Spark gives the file's location as a URI, with characters such as spaces
    and ``%`` percent-encoded; ``+`` is kept as it is, so it is protected
    before decoding. This is worked out for every line, so it uses no pattern.
    """
    uri_tail = F.substring_index("_metadata.file_path", "/", -2)
    return F.url_decode(F.replace(uri_tail, F.lit("+"), F.lit("%2B")))


def lies_at_most(depth: int):
    """True for files with at most ``depth`` path components: those directly in an input folder.

    Subfolders are listed and left out here. Left to itself, Spark would take
    one named ``key=value`` for a partition and read it instead of the folder.
    """
    path = F.regexp_replace("_metadata.file_path", r"^[A-Za-z0-9+.-]+:(//[^/]*)?", "")
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))) <= depth


def read_text_lines(spark: SparkSession, paths: str | list[str], with_path: bool = False, even_out: bool = True) -> DataFrame:
    """One row per line of every file in ``paths`` (files, folders or globs): ``text``.

    With ``with_path``, adds ``path``: the file's last two path components,
    ``<folder>/<file name>``, which names a file within a crawl.

    A compressed file cannot be split, so a folder of a few large ``.gz``
    files is read by a few tasks; the lines are then spread over the
    cluster's cores so that cleaning and counting run in parallel. Callers that
    read many such folders at the same time do without that (``even_out``).
    """
    cols = [F.col("value").alias("text")]
    if with_path:
        cols.append(relative_path().alias("path"))
    by_depth: dict[int, list[str]] = {}
    for path in _as_list(paths):
        by_depth.setdefault(fs.depth(spark, path) + 1, []).append(path)
    read = lambda group: spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", NOT_HIDDEN).text(group)
    parts = [read(group).where(lies_at_most(depth)).select(*cols) for depth, group in by_depth.items()]
    lines = reduce(DataFrame.union, parts)
    return spread(lines) if even_out else lines


def list_text_files(spark: SparkSession, paths: str) -> list[str]:
    """The files that ``read_text_lines`` reads in ``paths``, each as a path to read it by.

    A pattern that no folder matches yet gives none.
    """
    if re.search(r"[*?\[{]", paths) and not fs.matches(spark, paths):
        return []
    depth = fs.depth(spark, paths) + 1
    read = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", NOT_HIDDEN).text(paths)
    # Spark names files as URIs, and takes the names it is given for patterns.
    names = (unquote(uri) for uri in read.inputFiles())
    return [re.sub(r"([\\{}\[\]*?])", r"\\\1", name) for name in names if re.sub(r"^[A-Za-z0-9+.-]+:(//[^/]*)?", "", name).count("/") <= depth]


def stream_text_lines(
    spark: SparkSession, paths: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming form of ``read_text_lines`` with ``path``: new files are read once each.

    ``paths`` may be a glob over folders (``<root>/*``) so that folders added
    later are picked up too. The source's checkpoint records which files were
    read, so a restarted query reads only files it has not seen.
    """
    reader = spark.readStream.format("text").option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true")
    reader = reader.option("pathGlobFilter", NOT_HIDDEN)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(paths).where(lies_at_most(fs.depth(spark, paths) + 1))
    return lines.select(relative_path().alias("path"), F.col("value").alias("text"))
