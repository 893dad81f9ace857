"""Spark session setup, and helpers for materializing intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.folder import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same plans, and they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state holds one row per invoice, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. They can also run in any existing session."""
    builder = SparkSession.builder.appName("tillbook")
    spark = builder.config(map={**_DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
    allow_duplicate_json_keys(spark)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of rejecting the page.

    This is the only setting that jobs change in a caller's session. They set it when opening a
    response table or the API source.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tillbook-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as temporary Parquet files that are deleted when the application exits.

    Use this instead of ``materialize`` in loops. A checkpoint inherits its plan's size estimate and
    each join multiplies estimates, so after a dozen iterations the optimizer would spend minutes on
    numbers with millions of digits.
    """
    shared_dir = Folder(df.sparkSession, get_shared_dir(df.sparkSession))
    path = shared_dir / f"{shared_dir.until_exit()}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
