"""Input tables for the queries. Each table is a Parquet file or folder ``<name>.parquet``.

===================  ==================================================================
``bronze_events``    landed events, with the schema of ``bronze.events``
``customers_raw``    landed customer rows, with the schema of ``bronze.customers_raw``
``orders_raw``       landed order rows, with the schema of ``bronze.orders_raw``
``event_messages``   JSON messages awaiting ingestion, see :mod:`tierhouse.sources.messages`
``csv_files``        CSV deliveries awaiting ingestion, see :mod:`tierhouse.sources.archive`
``csv_lines``        the records of those deliveries
===================  ==================================================================

``partner_customers_raw`` and ``partner_orders_raw`` hold the same kinds of landed rows from partner
shops, which use mixed timestamp formats. Only the best-effort build reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.plans.parallel import run_in_parallel
from tierhouse.sources import archive, scratch
from tierhouse.sources.deliveries import Delivery
from tierhouse.sources.schemas import (
    CUSTOMERS_RAW,
    EVENTS,
    MESSAGE_COLUMNS,
    ORDERS_RAW,
    TableSpec,
    to_ddl,
)
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.replay import replayed

# The default cut-off for point-in-time comparisons: the May 2025 month-end close.
LAST_CLOSE_DATE = date(2025, 6, 1)

INPUT_COLUMNS = {
    "bronze_events": EVENTS.columns,
    "customers_raw": CUSTOMERS_RAW.columns,
    "orders_raw": ORDERS_RAW.columns,
    "partner_customers_raw": CUSTOMERS_RAW.columns,
    "partner_orders_raw": ORDERS_RAW.columns,
    "event_messages": MESSAGE_COLUMNS,
    "csv_files": archive.FILE_COLUMNS,
    "csv_lines": archive.LINE_COLUMNS,
}

_LANDING_INPUT_NAMES = {
    EVENTS: "bronze_events",
    CUSTOMERS_RAW: "customers_raw",
    ORDERS_RAW: "orders_raw",
}


@dataclass(frozen=True)
class InputTables:
    """Exposes the tables in ``data_dir`` as DataFrames, streams and temporary warehouses."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(
            self.path(name)
        )

    def stream(self, name: str) -> AbstractContextManager[DataFrame]:
        """Replay a whole table as a stream of several micro-batches."""
        return replayed(self.spark, self.path(name), INPUT_COLUMNS[name])

    def landed(self, table: TableSpec) -> DataFrame:
        return self.table(_LANDING_INPUT_NAMES[table])

    def messages(self) -> DataFrame:
        return self.table("event_messages")

    @contextmanager
    def deliveries(self, dataset: str | None = None) -> Iterator[list[Delivery]]:
        """Restore the archived deliveries of one or both datasets as temporary CSV files."""
        files_df = self.table("csv_files")
        selected_df = (
            files_df
            if dataset is None
            else files_df.filter(F.col("dataset") == dataset)
        )
        with scratch.temporary_folder(self.spark, "csv") as folder:
            yield archive.restore_deliveries(
                selected_df, self.table("csv_lines"), f"{folder}/files"
            )

    def warehouse(self, *landing_tables: TableSpec) -> Warehouse:
        """Create a temporary warehouse whose given landing tables read the input files in place."""
        warehouse = Warehouse.temporary(self.spark)
        for table in landing_tables:
            warehouse[table].adopt(self.path(_LANDING_INPUT_NAMES[table]))
        return warehouse

    def loaded_warehouse(self, *landing_tables: TableSpec) -> Warehouse:
        """Like :meth:`warehouse`, but copy the inputs in, partitioned by month and sorted."""
        warehouse = Warehouse.temporary(self.spark)
        warehouse.create()
        run_in_parallel(
            self.spark,
            lambda table: warehouse[table].append(self.landed(table)),
            landing_tables,
        )
        return warehouse

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
