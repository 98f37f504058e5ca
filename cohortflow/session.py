"""Session helpers: the shared work folder and a session for local runs.

Stores the engine writes (send sets, ledger appends, outboxes, stream
checkpoints) live under the cluster's shared ``spark.checkpoint.dir``. A
local session without that setting gets a fresh folder in the system temp
area; a cluster session without it is refused, because a machine-local
folder is not visible to the executors.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def local_session(app_name: str = "cohortflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the engine expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stores, taken from the session's checkpoint dir."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cohortflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of ``name``."""
    return f"{work_root(spark)}/cohortflow/{name}/{uuid.uuid4().hex}"


#: Whether Spark drops the shuffle files of a query as soon as it ends.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``. The shuffle files behind the rows are of
    no more use and go at once; otherwise they fill disks until the driver
    happens to collect garbage."""
    spark = df.sparkSession
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it
    back: later steps that use it several times read the stored rows instead
    of re-running its plan, and a lost executor cannot force a recompute."""
    return _write(df, f"{new_run_dir(spark, name)}/data")


@contextlib.contextmanager
def stored_meanwhile(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored`` for a large table that is of no use after the ``with``
    block, whose end removes it. What is made of it must be stored by then."""
    path = f"{new_run_dir(spark, name)}/data"
    try:
        yield _write(df, path)
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def empty_table(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """An empty DataFrame with ``schema``, built in the JVM (no Python
    worker is started, unlike a DataFrame made from a Python list)."""
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])


def calendar(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive, built in the JVM."""
    return spark.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the entries of ``path`` that begin with ``prefix``."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return sorted(n for n in (status.getPath().getName() for status in found) if n.startswith(prefix))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")
