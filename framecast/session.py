"""Spark session setup and the default configuration that the jobs expect."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, so a wide stage generated as one such method
# runs about seven times slower. This limit makes Spark skip whole-stage codegen for those stages.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let AQE split skewed join partitions, even if that introduces an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts come from the cluster config."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("framecast").config(map=settings).getOrCreate()


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
