"""Where jobs keep checkpoints, state and written results.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without one gets a fresh
temporary folder, since there driver and executors share one machine.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RESULTS_CONF = "cardwatch.results.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="cardwatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def results_dir(spark: SparkSession) -> str:
    """Folder of written result datasets: ``cardwatch.results.dir``, else a new one under the checkpoint folder.

    A new folder for each call keeps the results of an earlier run readable.
    """
    return spark.conf.get(RESULTS_CONF, None) or fresh_dir(spark, "results")


def lasting_dir(spark: SparkSession) -> str:
    """Folder that later sessions find again: ``cardwatch.results.dir``, else the configured checkpoint folder itself."""
    configured = spark.conf.get(RESULTS_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    return configured or checkpoint_dir(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint folder, for one run's state."""
    return f"{checkpoint_dir(spark)}/cardwatch-{purpose}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return it read back.

    For jobs that read one intermediate result in several branches: each
    branch then scans only the columns it needs from the written files instead
    of recomputing the shuffles behind them, and the lineage is cut, so a lost
    executor costs a re-read rather than a recomputation.
    """
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
