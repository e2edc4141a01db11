"""SparkSession creation. The CLI builds its session here; the library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so falling back to smaller ones is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reuse generated classes across stages and iterations so that each is compiled only once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up the checkpoints of iterative jobs once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("raisebook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def create_observation_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same cluster and config, for jobs that use an `Observation`.

    In Spark 4.1 a session that has used an `Observation` can no longer be serialised, which breaks
    MLlib models with a training summary. A separate session leaves the caller's unaffected.
    """
    observation_session = spark.newSession()
    inherited_conf = observation_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            observation_session.conf.set(key, value)
    return observation_session
