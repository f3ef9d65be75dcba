"""Access to bronze, silver and gold data for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.models import gold, silver
from tierhouse.plans.models import Model
from tierhouse.queries.inputs import InputTables
from tierhouse.sources import schemas
from tierhouse.sources.schemas import TableSpec
from tierhouse.sources.scratch import materialize
from tierhouse.sources.warehouse import Warehouse, is_warehouse


def load_tiers(spark: SparkSession, data_dir: str) -> DerivedTiers | StoredTiers:
    """Return stored tiers if ``data_dir`` is a warehouse; otherwise derive them from its inputs."""
    if is_warehouse(spark, data_dir):
        return StoredTiers(Warehouse(spark, data_dir))
    return DerivedTiers(InputTables(spark, data_dir))


class DerivedTiers:
    """Silver and gold tables computed on demand from the input tables."""

    def __init__(self, inputs: InputTables):
        self._inputs = inputs

    def landed(self, table: TableSpec) -> DataFrame:
        return self._inputs.landed(table)

    def events(self) -> DataFrame:
        return silver.current_events(self.landed(schemas.EVENTS))

    def unparsed_events(self) -> DataFrame:
        """Return events without parsing JSON, for reports that need no product, page or revenue."""
        return silver.deduplicated_events(self.landed(schemas.EVENTS))

    def customers(self) -> DataFrame:
        return silver.current_customers(self.landed(schemas.CUSTOMERS_RAW))

    def orders(self) -> DataFrame:
        return silver.current_orders(self.landed(schemas.ORDERS_RAW))

    def funnel(self) -> DataFrame:
        return gold.funnel_daily(self.unparsed_events())

    def sales(self) -> DataFrame:
        return gold.sales_daily(self.orders())

    def popularity(self) -> DataFrame:
        return gold.product_popularity(self.events())

    def for_rereading(self, df: DataFrame, *columns: str) -> DataFrame:
        """Materialize the selected columns so that repeated scans are cheap."""
        return materialize(df.select(*columns))

    def warehouse_with(self, *models: Model) -> Warehouse:
        """Build a warehouse from a landing table and models that each depend on the previous one."""
        warehouse = self._inputs.warehouse(models[0].source)
        for model in models:
            model.rebuild(warehouse)
        return warehouse


class StoredTiers:
    """The :class:`DerivedTiers` interface, backed by a warehouse's latest published tables."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def landed(self, table: TableSpec) -> DataFrame:
        return self._warehouse[table].read()

    def events(self) -> DataFrame:
        return self._warehouse[schemas.FCT_EVENTS].read()

    def unparsed_events(self) -> DataFrame:
        return self.events()

    def customers(self) -> DataFrame:
        return self._warehouse[schemas.DIM_CUSTOMER].read_stored()

    def orders(self) -> DataFrame:
        return self._warehouse[schemas.FCT_ORDERS].read_stored()

    def funnel(self) -> DataFrame:
        return self._warehouse[schemas.FUNNEL_DAILY].read()

    def sales(self) -> DataFrame:
        return self._warehouse[schemas.SALES_DAILY].read()

    def popularity(self) -> DataFrame:
        return self._warehouse[schemas.PRODUCT_POPULARITY].read()

    def for_rereading(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*columns)

    def warehouse_with(self, *_models: Model) -> Warehouse:
        return self._warehouse
