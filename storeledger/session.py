"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution to coalesce small
# shuffle partitions and split skewed join partitions, UTC dates and ANSI
# arithmetic so a decimal overflow raises instead of turning into null.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "storeledger",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster, pass no master and let the launcher decide; shuffle
    partitions should then be sized so each holds roughly 100-200 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or published tables put them here, because
    every executor can reach it. When the setting is absent and Spark runs in
    local mode (tests, a laptop), a fresh temporary folder is taken and set as
    the checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="storeledger-ckpt-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "storeledger", job, uuid.uuid4().hex)


def sizing_conf(sales_bytes: int, partition_bytes: int = 192 << 20) -> dict[str, str]:
    """Shuffle sizing for a run over ``sales_bytes`` of stored sale lines.

    The largest shuffle of every exact report carries the projected sale
    lines (for the replay collapse), so the partition count is set from the
    fact size to keep each shuffle partition near ``partition_bytes``;
    adaptive execution then coalesces the later, much smaller shuffles.
    Pass the result as ``extra_conf`` to ``build_session``.
    """
    partitions = max(200, -(-sales_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
    }
