"""wordmill: word statistics over large text collections, on Spark.

Reads text files or any table with a string column, cleans and splits the
text into words, and computes word frequencies, word-length histograms,
initial-letter counts and the reports built on them, as DataFrame jobs.

Command lines:

* ``python -m wordmill.plans.jobs``: counting jobs over folders of text files.
* ``python -m wordmill.plans.report``: any report over a folder of tables.
* ``python -m wordmill.streaming.run``: streaming jobs over landing lines or files.
"""

__version__ = "0.1.0"
