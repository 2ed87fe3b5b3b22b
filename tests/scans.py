"""Physical plan metrics and session helpers for tests that inspect plans or run many small batches."""

from pyspark.sql import DataFrame, SparkSession


def new_session_with_conf(spark: SparkSession, **conf) -> SparkSession:
    """Create a new session on the same SparkContext. Config keys omit the "spark.sql." prefix and use _ for dots."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(f"spark.sql.{key.replace('_', '.')}", value)
    return session


def get_scan_metric(df: DataFrame, metric: str = "numOutputRows") -> int:
    """Execute `df` and sum a metric (output rows by default) over its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def get_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute `df` and sum a metric (records written by default) over its shuffles. AQE must be disabled."""

    def sum_subtree(node) -> int:
        node_metric = node.metrics().get(metric)
        children = node.children()
        child_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            node_metric.get().value() if node.nodeName() == "Exchange" else 0
        )

    df.toArrow()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
