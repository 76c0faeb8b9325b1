"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session falls back to one that ends with it."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(
            prefix="tillbook-", dir=SparkFiles.getRootDirectory()
        )
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to avoid recomputation and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(
    df: DataFrame, *partition_by: str, session: SparkSession | None = None
) -> DataFrame:
    """Materialize `df` as Parquet, enabling column pruning, predicate pushdown and accurate size estimates for joins.

    A streaming micro-batch can be read back in another `session`, where adaptive query execution is available.
    """
    path = new_temp_path(df.sparkSession, "staged")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)
