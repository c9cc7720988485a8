"""Session helpers: tuned session for local runs, a shared work folder, tables kept between runs."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lotflow") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder). Only a local
    session without one gets a fresh temporary folder; on a cluster it must be configured.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="lotflow-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def table_place(spark: SparkSession, data_dir: str, name: str) -> str:
    """The lasting place of a table, log or stream that a job keeps for one input folder."""
    return f"{work_dir(spark)}/{name}/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def publish(df: DataFrame, place: str, *partition_by: str) -> DataFrame:
    """Write `df` as the newest version of the table at `place` and return it as written.

    Readers take the newest complete version, so a rerun replaces what they see while earlier
    files stay untouched.
    """
    path = f"{place}/version={time.time_ns():020d}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_published(spark: SparkSession, place: str) -> DataFrame:
    """The newest complete version of a table written by `publish`."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(place)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{place}/version=*/_SUCCESS"))
    return spark.read.parquet(max(str(f.getPath().getParent()) for f in done))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at `path`, which is empty as long as nothing has been written there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
