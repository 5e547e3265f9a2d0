"""Named Parquet tables inside a source folder (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whichever store the path names; other errors are raised."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(location)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)


def save_table(df: DataFrame, layer: str, name: str, path: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Materialise a query as ``layer.name`` in the session catalog (the layer is a schema).

    With ``path`` the table's files live there (an external table), otherwise in
    the catalog's warehouse folder.  ``mode="append"`` adds rows to a table.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    writer = df.write.mode(mode).format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(f"{layer}.{name}")
    return spark.table(f"{layer}.{name}")


def add_table_column(spark: SparkSession, table: str, name: str, kind: str, default: str) -> bool:
    """Add a column to a stored table; False if it is there already.

    No file is rewritten: rows stored before show ``default`` (a SQL literal),
    and appended rows bring their own value.
    """
    if name in spark.table(table).columns:
        return False
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({name} {kind} DEFAULT {default})")
    return True


class VersionedTable:
    """A Parquet table whose every state has a folder of its own.

    The next state can be computed from the one it replaces, readers keep the
    state they opened, and a state counts only once it is completely written.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark, self.path, self.schema, self.version = spark, path, schema, 0
        while path_exists(spark, f"{path}/{self.version + 1}/_SUCCESS"):
            self.version += 1

    def read(self) -> DataFrame:
        """The newest state; no rows before the first write."""
        if not self.version:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{self.version}")

    def replace(self, df: DataFrame) -> None:
        columns = self.spark.createDataFrame([], self.schema).columns
        df.select(*columns).write.mode("overwrite").parquet(f"{self.path}/{self.version + 1}")
        self.version += 1
