"""SQL access: the warehouse's tables as catalog views such as ``gold.mart_sales_daily``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import TYPE_CHECKING
from urllib.parse import quote

from tierhouse.sources.files import without_wildcards
from tierhouse.sources.keyed import UPSERT_NUMBER_COLUMN, is_correction
from tierhouse.sources.schemas import TABLES
from tierhouse.sources.tables import Table, is_external_folder

if TYPE_CHECKING:
    from tierhouse.sources.warehouse import Warehouse

# View property that identifies the backing table.
_OWNER_PROPERTY = "tierhouse.table"


def register_views(warehouse: Warehouse, table_names: Iterable[str] = TABLES) -> None:
    """Create a database per layer and a view that tracks the latest version of each given table.

    The writer updates the view when it publishes a version, so readers never need to refresh.
    The update is visible to every session in the writer's application, and to other applications
    that share its metastore. Tables that were never written appear empty.
    """
    spark = warehouse.spark
    for layer in dict.fromkeys(spec.layer for spec in TABLES.values()):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    for name in table_names:
        table = warehouse[name]
        table.files.make_folder(_view_marker_path(table))
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {_build_view_sql(table, [])}")
        spark.sql(
            f"ALTER VIEW {name} SET TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{quote(table.data_path)}')"
        )
        _refresh_view(table)


def follow(table: Table) -> None:
    """Refresh the table's view after a publish, if this warehouse still owns the view."""
    spark, name = table.spark, table.spec.name
    if table.files.exists(_view_marker_path(table)) and spark.catalog.tableExists(name):
        owner = spark.sql(f"SHOW TBLPROPERTIES {name} ('{_OWNER_PROPERTY}')").first()[
            "value"
        ]
        if owner == quote(table.data_path):
            _refresh_view(table)


def _view_marker_path(table: Table) -> str:
    """Return the path of the view registration marker; writers skip the catalog if it is absent."""
    return f"{table.data_path}/_has_view"


def _refresh_view(table: Table) -> None:
    """Alter the view in place so it stays available, retrying if a newer version is published."""
    view_version = None
    while (latest_version := table.version()).number != view_version:
        table.spark.sql(
            f"ALTER VIEW {table.spec.name} AS {_build_view_sql(table, latest_version.folders)}"
        )
        view_version = latest_version.number


def _build_view_sql(table: Table, folders: Sequence[str]) -> str:
    spec = table.spec
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
        )
        return f"SELECT {null_columns} WHERE false"
    columns = ", ".join(spec.columns)
    base_sql = _build_select_sql(
        table, columns, [folder for folder in folders if not is_correction(folder)]
    )
    correction_folders = list(filter(is_correction, folders))
    if not correction_folders:
        return base_sql
    row_number_sql = f"row_number() OVER (PARTITION BY {spec.key} ORDER BY {UPSERT_NUMBER_COLUMN} DESC) AS age"
    return f"""
        WITH plain AS ({base_sql}), corrections AS ({_build_select_sql(table, f"{columns}, {row_number_sql}", correction_folders)})
        SELECT {columns} FROM plain LEFT ANTI JOIN corrections USING ({spec.key})
        UNION ALL
        SELECT {columns} FROM corrections WHERE age = 1
    """


def _build_select_sql(table: Table, columns: str, folders: Sequence[str]) -> str:
    patterns = [
        without_wildcards(folder) for folder in folders if is_external_folder(folder)
    ]
    if managed_folders := [
        folder for folder in folders if not is_external_folder(folder)
    ]:
        patterns.append(
            f"{without_wildcards(table.data_path)}/{{{','.join(managed_folders)}}}"
        )
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.`{pattern}`" for pattern in patterns
    )
