"""Session helpers: a configured local session for tests and tools, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "corpdesk.work.dir"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "corpdesk") -> SparkSession:
    """A session with adaptive execution and skew handling switched on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


MiB = 1024 * 1024
# Target bytes per task for scans and shuffles; fits comfortably in a 4-8 GiB executor slot.
PARTITION_BYTES = 256 * MiB


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of Parquet with ``cores`` executor cores.

    Shuffle partitions start at one per 512 MiB of input, since shuffles carry projected
    and pre-aggregated rows (at least three waves of tasks); adaptive execution
    coalesces them to the advisory size at run time, and skewed join
    partitions over 5x the median are split; streaming state lives in RocksDB so large
    de-duplication state spills to disk.
    """
    partitions = max(3 * cores, -(-input_bytes // (2 * PARTITION_BYTES)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MiB),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without the
    setting gets a fresh private folder, since there every task runs on one machine.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session checkpoints into the server's configured folder.
        shared = spark.conf.get("spark.checkpoint.dir", "")
        if not shared:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from None
        return shared
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="corpdesk-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``.

    Lives under ``corpdesk.work.dir`` when set, else next to the shared checkpoint folder.
    Each call returns a fresh path, so concurrent or repeated runs never collide.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-work"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"
