"""Work on groups of rows inside tasks of bounded size, and components of links between rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.session import checkpoint_root, new_run_dir

# Makes Spark remove the shuffle files of a query when it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, folder: str | None = None, **options: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps never compute it again.

    ``folder`` may be one from ``new_run_dir``, for tables that go together, and
    ``options`` are those of the Parquet writer. What Spark shuffled for ``df`` is
    given free once it is written.
    """
    spark = df.sparkSession
    path = f"{folder or new_run_dir(spark, 'llm')}/{name}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run took from ``new_run_dir``, or one that it wrote there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def large_groups(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Groups of more than ``limit`` rows, and how many blocks of half that size each needs."""
    return df.groupBy(key).count().where(F.col("count") > limit).select(
        key, F.ceil(F.col("count") / max(limit // 2, 1)).cast("int").alias("_blocks"))


def split_groups(df: DataFrame, key: str, member: str, large: DataFrame) -> DataFrame:
    """Add ``part`` so that each (key, part) is of bounded size, given the ``large_groups``.

    The members of a large group are dealt into its blocks, and each pair of
    blocks is a part of its own. Any two members of a group thus still meet in
    some part. Members are told apart by the column ``member``. If ``large`` is
    a stored table, a hot group is not gathered in one task for the join.
    """
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    return df.join(large, key, "left").withColumn("part", F.explode(F.when(
        F.col("_blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
            F.sequence(F.lit(0), F.col("_blocks") - 1),
            lambda other: F.least(own, other) * F.col("_blocks") + F.greatest(own, other))))).drop("_blocks")


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table],
               schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each group of equal whole numbers in ``keys``.

    Groups are streamed one after another from sorted partitions, which suits
    very many small groups. A group must fit in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def done(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
            out = [function(table.slice(a, b - a)) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            if out:
                yield from pa.concat_tables(out).combine_chunks().to_batches()

        for batch in batches:
            if not len(batch):
                continue
            changes = np.zeros(len(batch), bool)
            for key in keys:
                values = batch[key].to_numpy()
                changes[1:] |= values[1:] != values[:-1]
                if waiting:
                    changes[0] |= values[0] != waiting[-1][key][-1].as_py()
            starts = np.flatnonzero(changes)
            if len(starts):
                table = pa.Table.from_batches([*waiting, batch])
                before = len(table) - len(batch)
                bounds = np.concatenate(([0], starts + before)) if waiting or starts[0] else starts
                yield from done(table, np.unique(bounds))
                waiting = [batch.slice(int(starts[-1]))]
            else:
                waiting.append(batch)
        if waiting:
            table = pa.Table.from_batches(waiting)
            yield from done(table, np.array([0, len(table)]))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable over ``links`` (a, b), as (node, component) for all nodes but that smallest one.

    Alternates the two star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond": each node hands the smallest id it knows to its
    neighbours, until every node points straight at its component's smallest
    id. The links stay in tables; nothing is collected.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct().checkpoint()
    while not _all_stars(edges):
        both = edges.union(edges.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.where("other > node").join(least, "node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("component")).distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("component")),
            F.struct(F.col("component").alias("node"), F.col("least").alias("component")))).alias("edge"))
        edges = small.select("edge.*").where("node != component").distinct().checkpoint()
    return edges


def _all_stars(edges: DataFrame) -> bool:
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("component", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up = 1 and down = 1").isEmpty()
