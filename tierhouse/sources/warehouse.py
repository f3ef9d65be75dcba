"""Access to a warehouse, stored as a root folder with a subfolder per layer and table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tierhouse.sources import catalog, scratch
from tierhouse.sources.files import HadoopFileSystem
from tierhouse.sources.keyed import KeyedTable
from tierhouse.sources.schemas import LANDING_TABLES, LAYERS, TABLES, TableSpec
from tierhouse.sources.tables import Table


def is_warehouse(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains a bronze layer."""
    return HadoopFileSystem(spark, root).exists(f"{root}/bronze")


class Warehouse:
    """Gives access to tables by spec or name: ``warehouse["gold.mart_sales_daily"].read()``.

    Opening one makes the session write Parquet timestamps as microseconds. Spark's default
    encoding has no statistics, so a filter on a time range could skip no file.
    """

    def __init__(self, spark: SparkSession, root: str):
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._tables: dict[str, Table] = {}

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open a warehouse, raising if it is missing so that a mistyped path is not read as empty."""
        if not is_warehouse(spark, root):
            raise FileNotFoundError(f"No warehouse at {root}")
        return cls(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, session-scoped warehouse on shared scratch storage."""
        return cls(spark, scratch.create_session_folder(spark, "warehouse"))

    def __getitem__(self, table: TableSpec | str) -> Table:
        spec = TABLES[table] if isinstance(table, str) else table
        if spec.name not in self._tables:
            table_cls = KeyedTable if spec.key else Table
            path = f"{self.root}/{spec.name.replace('.', '/')}"
            self._tables[spec.name] = table_cls(
                self.spark, self.files, path, spec, catalog.follow
            )
        return self._tables[spec.name]

    def create(self) -> None:
        """Create the layer folders and landing tables if they do not exist."""
        for layer in LAYERS:
            self.files.make_folder(f"{self.root}/{layer}")
        for spec in LANDING_TABLES:
            self[spec].create()

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/checkpoints/{stream_name}"
