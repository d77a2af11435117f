"""Reading and writing tables.

Inputs are Parquet tables named after their content (``listings.parquet``,
``catalog.parquet`` ...) inside one data folder, always read with the declared
schema so that column pruning and filter push-down reach the scan.  Written
intermediates go under the cluster's shared checkpoint folder, which is read
from the session (``spark.checkpoint.dir``), never a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.sources.schemas import SCHEMAS

#: Folders that ``materialize`` made in this process and that still exist.
_intermediates: list[str] = []


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder.

    ``Tables(spark, path).listings`` reads ``listings.parquet`` with its
    schema.  Nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running session; a job never invents a local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure the shared checkpoint folder "
            "for the session before running a job that writes intermediates")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused path for one written intermediate table."""
    return f"{checkpoint_root(spark)}/pricebook/{uuid.uuid4().hex}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store the path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage, so several later stages reuse the stored rows instead of
    recomputing them, and a lost executor only re-reads files.  The table
    stays until ``remove_intermediates``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _intermediates.append(path.rsplit("/", 1)[0])
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_intermediates(spark: SparkSession) -> None:
    """Delete the tables that ``materialize`` wrote in this process, and nothing else.

    Results of jobs may still read them, so call it once all results are written.
    """
    context = spark.sparkContext
    while _intermediates:
        folder = context._jvm.org.apache.hadoop.fs.Path(_intermediates.pop())
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def read_csv_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read UTF-8 CSV with a header.  NaN in double columns becomes null.

    With a schema no inference pass runs; without one types are inferred.
    """
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", True).csv(path)
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    if doubles:
        df = df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in doubles})
    return df


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a stage output as UTF-8 CSV with a header (overwrite or append)."""
    df.write.mode(mode).option("header", True).option("encoding", "UTF-8").csv(path)


def read_jdbc_table(spark: SparkSession, options: dict, table: str | None = None,
                    query: str | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Extract a table or query result over JDBC.

    Connection settings (url, user, password, driver) come only from
    ``options``.  With a partition column and bounds, Spark issues one range
    query per partition in parallel; rows outside the bounds still land in the
    first or last range, so every stored row is read exactly once.
    """
    reader = spark.read.format("jdbc").options(**options)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def load_jdbc_table(df: DataFrame, options: dict, table: str, mode: str = "truncate",
                    batch_size: int = 50000) -> None:
    """Reload a serving table over JDBC in batches.

    ``mode="truncate"`` empties the table and reloads it without dropping it,
    so its indexes and grants survive; ``mode="append"`` adds rows.
    """
    w = df.write.format("jdbc").options(**options).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    if mode == "truncate":
        w.option("truncate", "true").mode("overwrite").save()
    else:
        w.mode("append").save()
