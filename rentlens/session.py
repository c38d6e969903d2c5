"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  AQE re-plans joins from runtime sizes
# (broadcasting a side only once its materialised size is known to be small)
# and splits skewed shuffle partitions; timestamps are naive wall clock.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored pages can be large; smaller Arrow batches bound a parser's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    # Stream state (per-feed candidates, per-group outcomes) lives in RocksDB,
    # off the JVM heap, so large state does not pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rentlens",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package's settings.

    On a cluster, pass ``master=None`` and let ``spark-submit`` decide; the
    shuffle partition count should then be sized to the input (about 128 MB
    of shuffle data per partition), which AQE coalesces when smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there.  Only when the setting is unset, as
    in a local session, is a fresh private folder created and recorded.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="rentlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def materialize(df):
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where an expensive result (parsed pages) feeds two branches of one
    plan.  The table cuts the lineage, survives executor loss and is computed
    once (an unpersisted ``checkpoint()`` would compute it twice).
    """
    path = scratch_dir(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_in_turns(parts: tuple[DataFrame, ...]) -> str:
    """Write all parts to one new folder; the shuffle files behind a part are removed before the next one begins."""
    spark = parts[0].sparkSession
    path = scratch_dir(spark, "table")
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        for part in parts:
            part.write.mode("append").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(key, before)
    return path


def materialize_in_turns(*parts: DataFrame) -> DataFrame:
    """The rows of all ``parts`` as one table, with room on disk for the shuffle of one part at a time."""
    return parts[0].sparkSession.read.schema(parts[0].schema).parquet(_write_in_turns(parts))


@contextmanager
def stored(*parts: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_in_turns``, but the table is removed at the end of the ``with`` block."""
    spark = parts[0].sparkSession
    path = _write_in_turns(parts)
    try:
        yield spark.read.schema(parts[0].schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def scratch_dir(spark, name: str) -> str:
    """A new folder path for ``name`` below the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
