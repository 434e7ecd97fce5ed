"""Reading source extracts and keeping warehouse tables as Parquet folders.

A :class:`Warehouse` is a root folder on shared storage holding one Parquet
folder per table (``bronze_orders``, ``silver_orders``, ``fact_orders`` ...).
Appends are plain Parquet appends. Replacing a table that the new content is
computed from goes through a staging folder first, because Spark cannot
overwrite a path it is still reading.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Deletes the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Limits the rows that a Python function is sent at a time.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# For functions of whole texts or long lists: Spark's usual 10,000 rows take hundreds of MB in each worker.
SMALL_BATCH = 4 << 20


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed source table, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and staging (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh temporary
    folder is set as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="emporium-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> "Warehouse":
    """An empty warehouse in a new folder under the shared work folder."""
    return Warehouse(spark, f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex}")


def scratch_table(df: DataFrame, label: str, batch_bytes: int | None = None) -> DataFrame:
    """``df`` written once to a new folder under the shared work folder, and read back.

    Cuts lineage: later steps read finished files, which survive the loss of
    any executor and give every retry the same rows. The shuffle files of the
    write are of no use afterwards and are deleted at once, the folder when
    the application ends. ``batch_bytes`` bounds the rows that Python functions
    in ``df`` are sent at a time; a single larger row still arrives whole.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/scratch/{label}-{uuid.uuid4().hex}"
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


class Warehouse:
    """Tables stored as Parquet folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The table, or None when it was never written."""
        if not self.exists(name):
            return None
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether a committed table folder exists (checked on the file system, no query)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return False
        return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(folder))

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Append rows and return how many were written (counted during the write)."""
        counted, observation = _observed(df)
        writer = counted.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return int(observation.get["rows"])

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Replace the table's content; returns the row count.

        The new content is staged first, so ``df`` may be computed from the
        table it replaces, and its files then move into the emptied table. A
        table that does not exist yet is written at once.
        """
        if not self.exists(name):
            return self.append(name, df, partition_by)
        staging = f"_staging/{uuid.uuid4().hex}"
        n = self.append(staging, df, partition_by)
        empty = self.spark.createDataFrame([], df.schema).write.mode("overwrite")
        (empty.partitionBy(*partition_by) if partition_by else empty).parquet(self.path(name))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        table = path(self.path(name))
        fs = table.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for file in fs.listStatus(path(self.path(staging))):
            part = file.getPath().getName()
            if not part.startswith(("_", ".")) and not fs.rename(file.getPath(), path(table, part)):
                raise OSError(f"{file.getPath()} could not be moved to {table}")
        return n

    def overwrite_partitions(self, name: str, df: DataFrame, column: str, touched: DataFrame) -> int:
        """Overwrite the partitions in ``touched`` (values of ``column``) with ``df``; other partitions stay.

        A touched partition without rows in ``df`` is left empty.
        """
        staged, n = self.stage(df)
        held = staged.select(F.col(column).alias("_held")).distinct()
        emptied = touched.select(column).distinct().join(held, F.col(column).eqNullSafe(F.col("_held")), "left_anti").collect()
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(self.path(name))
        )
        for (value,) in emptied:
            folder = f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
            staged.drop(column).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")
        return n

    def stage(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialise ``df`` in a new staging folder; returns it read back and its row count."""
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        counted, observation = _observed(df)
        counted.write.parquet(path)
        return self.spark.read.parquet(path), int(observation.get["rows"])


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
