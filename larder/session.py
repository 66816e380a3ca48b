"""Spark session settings and shared-folder lookup."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins and coalesces shuffle
# partitions at run time, and skew-join splitting handles hot keys such as the
# store owners' account.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[8]",
    app_name: str = "larder",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the context). Jobs never fall back to a machine-local folder: if nothing
    is configured they stop with an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return path.rstrip("/")


def cut_lineage(df):
    """Checkpoint ``df`` into the shared folder and continue from the copy.

    Used before a step that reads its input several times (for example a
    quantile pass and then the main pass), so the input is computed once
    and a lost executor re-reads the checkpoint instead of recomputing it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
