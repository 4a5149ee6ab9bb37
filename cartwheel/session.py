"""Session settings the jobs are designed for.

Jobs never create or configure a session themselves; these are the settings
a deployment is expected to start from. Adaptive execution coalesces small
shuffle partitions, splits skewed join partitions (a single user or courier
can hold a large share of the events) and turns joins into broadcasts when
a side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}


def builder(app: str = "cartwheel", conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with :data:`SCALE_CONF` plus ``conf`` overrides."""
    b = SparkSession.builder.appName(app)
    for k, v in {**SCALE_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b
