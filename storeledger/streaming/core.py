"""Shared pieces of the streaming jobs.

Sale lines arrive as Parquet files in a folder. Replayed sale_ids are
dropped with ``dropDuplicates`` keyed by sale_id; its state lives in the
state store (RocksDB in the recommended settings), spread over shuffle
partitions by sale_id. A report of few groups is a streaming aggregate, which
each micro-batch publishes whole (rounded means, ranks, running totals). Of a
report with many groups, a micro-batch stores the sums of its own lines, and
reading adds them up, so that no group has to be looked up and stored anew in
a state store. Either way a late line counts in its own group.
Progress and state are in the checkpoint folder, so a stopped query resumes
where it stopped and a re-run micro-batch rewrites the same output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class KeptReport:
    """A streaming aggregate of few groups and the function that turns them into the finished report."""

    aggregate: DataFrame
    finish: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SummedReport:
    """Arriving rows, their sums per group of ``keys``, and the function that makes the report of them.

    For reports of many groups. ``sums`` are aggregates that can be added up over
    micro-batches; of those named in ``largest``, the largest counts instead.
    """

    arriving: DataFrame
    keys: tuple[str, ...]
    sums: tuple[Column, ...]
    finish: Callable[[DataFrame], DataFrame]
    largest: tuple[str, ...] = ()

    @property
    def aggregate(self) -> DataFrame:
        return self.sum_up(self.arriving)

    def sum_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.sums)


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a table stored at ``path``, as one file or as a folder."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a single file only where the path is a pattern.
    return reader.parquet(f"{folder}/{{{name}}}")


def publish_complete(aggregate: DataFrame, finish: Callable[[DataFrame], DataFrame],
                     out_path: str, checkpoint: str, available_now: bool = True,
                     name: str | None = None) -> StreamingQuery:
    """Keep ``aggregate`` in complete mode; each micro-batch stores ``finish`` of it.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs until stopped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(out_path)

    writer = (aggregate.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def store_sums(report: SummedReport, out_path: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Each micro-batch stores the sums of the rows that it brought, for the groups that these belong to.

    A micro-batch has a folder of its own, which a rerun writes again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        report.sum_up(batch).write.mode("overwrite").parquet(f"{out_path}/micro_batch={batch_id}")

    writer = (report.arriving.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def added_up(spark: SparkSession, report: SummedReport, out_path: str) -> DataFrame:
    """Every group that ``store_sums`` has stored, over all micro-batches."""
    rows = spark.read.parquet(out_path)
    values = [f for f in rows.schema if f.name not in (*report.keys, "micro_batch")]
    return rows.groupBy(*report.keys).agg(*[
        (F.max if f.name in report.largest else F.sum)(f.name).cast(f.dataType).alias(f.name) for f in values])


def drain(report: KeptReport | SummedReport, folder: str) -> DataFrame:
    """Bring ``report`` up to date with all that has arrived, and return it.

    ``folder`` holds its output and progress; a later call goes on from there.
    """
    out, checkpoint = f"{folder}/out", f"{folder}/checkpoint"
    spark = report.aggregate.sparkSession
    if isinstance(report, SummedReport):
        run_to_end(store_sums(report, out, checkpoint))
        return report.finish(added_up(spark, report, out))
    run_to_end(publish_complete(report.aggregate, report.finish, out, checkpoint))
    return spark.read.parquet(out)


def append_files(rows: DataFrame, out_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append stream rows to Parquet files exactly once (the file sink logs commits)."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
