"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "scriptorium", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    AQE stays on so that shuffle partitions are coalesced and skewed joins split at
    run time. Session time zone is UTC: every timestamp in the data is UTC wall-clock.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts, stream checkpoints and intermediate tables below it, so it
    must be a folder every executor can reach (a distributed file system on a cluster).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        # A single-machine session has one file system, so a fresh local folder is shared.
        import tempfile
        root = tempfile.mkdtemp(prefix="scriptorium-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` when it is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, tag: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/{tag}-{uuid.uuid4().hex}"


def stored_table(spark: SparkSession, df: DataFrame, tag: str, *partitions: str) -> DataFrame:
    """``df`` written to a fresh folder below the checkpoint root and read back, so that it is worked out once."""
    path = run_folder(spark, tag)
    df.write.partitionBy(*partitions).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utc_now() -> _dt.datetime:
    """The run timestamp: current UTC time without time zone, microsecond precision."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def load_table(spark: SparkSession, base: str, name: str):
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
