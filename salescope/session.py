"""Session helpers: building a session for command-line runs and finding
the shared folders that jobs write to.

Operators take the session the caller supplies.  Jobs that write outputs resolve their folder from the
session, so one setting points a whole deployment at shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Session setting that names the root folder for written outputs.
OUTPUT_DIR_KEY = "spark.salescope.output.dir"


def build_session(app_name: str = "salescope", master: str | None = None,
                  event_log_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Time zone is UTC because the feeds carry UTC wall-clock text.  When
    ``event_log_dir`` is given, the run writes an uncompressed event log
    there, which ``sources.eventlog`` can read back.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Streams keep a row per purchase id and customer: on disk, not in memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Remove checkpoint files once the checkpointed DataFrames are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if event_log_dir:
        conf.update({
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": event_log_dir,
            "spark.eventLog.compress": "false",
        })
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the SparkContext, and fails if
    there is none: it never picks a folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return folder.rstrip("/")


def output_dir(spark: SparkSession, name: str | None = None) -> str:
    """Folder for a named output: ``spark.salescope.output.dir`` if set, else a
    subfolder of the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or f"{shared_dir(spark)}/salescope-output"
    root = root.rstrip("/")
    return f"{root}/{name}" if name else root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue
    from the stored rows.

    Use before a DataFrame feeds several branches of one job: each branch
    then reads the stored rows instead of recomputing the lineage, and a
    lost executor costs a re-read rather than a recomputation.  Requires
    ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/salescope-checkpoints")
    return df.checkpoint(eager=True)
