"""Session-level settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All dates, hours and weekdays are computed in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables put them below this folder,
    so that every executor can reach them and they survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect exposes no SparkContext
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`shared_root`."""
    return "/".join([shared_root(spark), *parts])
