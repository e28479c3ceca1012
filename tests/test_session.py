"""Helpers that decide parallelism and where scratch data goes."""

from wordmill.session import checkpoint_root, new_scratch_dir
from wordmill.sources.tables import spread


def test_spread_only_when_too_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == 2 * cores
    wide = spark.range(1000).repartition(cores + 3)
    assert spread(wide) is wide


def test_scratch_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_scratch_dir(spark, "t"), new_scratch_dir(spark, "t")
    assert a != b
    bare = root[len("file:"):] if root.startswith("file:") else root
    assert a.startswith(bare) and b.startswith(bare)
