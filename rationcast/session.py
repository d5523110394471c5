"""SparkSession setup for the CLI. Every job can also run in a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JIT skips larger methods, and whole-stage codegen for the 80-column tables exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries never drop late rows, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the web UI off. ``options`` and cluster config override the defaults."""
    settings = {"spark.ui.enabled": "false", **(options or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    defaults = dict(SQL_DEFAULTS)
    spark_conf = spark.sparkContext.getConf()
    if is_local(spark):
        # Streams keep one state store per partition; the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
