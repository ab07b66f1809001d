"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (the setting a cluster names for
    lineage cuts), or from the checkpoint folder already set on the context.
    Jobs never fall back to a machine-local folder: on a cluster that would
    lose state when an executor or the driver moves.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared work folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_work_dir(spark))
    return sc.getCheckpointDir()


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def parsed_once(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used when one plan needs the same parsed rows on two sides: without it
    both sides would scan and parse the raw values again.  Callers project
    the compact columns they need first, so the stored copy is a small
    fraction of the raw topic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Target bytes per shuffle partition and per scan split at scale.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of landed logs on ``cores`` cores.

    Shuffles carry compact parsed columns, not the raw documents: after the
    map-side reductions they are a sixteenth of the input or less.  The
    initial shuffle partition count gives about ``PARTITION_BYTES`` of that
    per partition, between two and ten per core, which bounds the number of
    shuffle blocks (map tasks times partitions); adaptive execution then
    coalesces small partitions and splits skewed join partitions, such as a
    device that sends a large share of all records.  Scan splits stay at
    ``PARTITION_BYTES`` so a task's decoded values fit in executor memory.
    """
    shuffled = input_bytes // 16
    partitions = max(2 * cores, min(10 * cores, -(-shuffled // PARTITION_BYTES)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
