"""SparkSession helpers. Library functions use the caller's session and leave it running with its config unchanged."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Adaptive query execution sizes shuffle partitions and splits a large month across many write tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Loops, loads and micro-batches repeat the same stages. These settings reuse one generated class per stage,
    # regardless of its position in the plan or which of the application's sessions runs it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "meterlake", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`, overridden by `conf`.

    Master and memory settings come from spark-submit unless set in `conf`.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, conf: Mapping[str, str | int]) -> SparkSession:
    """Create a session with the SparkContext and config of `spark`, overridden by `conf`. `spark` is not modified."""
    new_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in {**inherited_conf, **conf}.items():
        new_session.conf.set(key, value)
    return new_session
