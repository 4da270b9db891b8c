"""Publishing the core-customers result: as a view that stores the query, or as a
stored snapshot that later base-table changes do not alter until it is refreshed.

A view is cheap to keep current and right when it answers fast enough; a snapshot is
for when it does not, at the price of being only as fresh as its last refresh. A
refresh writes a complete new version folder and then repoints the table to it, so a
reader sees either the old rows or the new ones, never a mix.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.orders import core_customers
from tablewright.operators.sinks import drop_external_table
from tablewright.session import fresh_dir
from tablewright.sources.tables import table_path

LIVE_DATABASE = "orders_live"
VIEW_NAME = "core_customers_view"
SNAPSHOT_NAME = "core_customers_snapshot"

# The core-customers rule as stored view text: orders within ``max_gap`` days of the
# previous one that reached cart position ``min_position``, counted once per user.
CORE_CUSTOMERS_VIEW_SQL = """
CREATE OR REPLACE VIEW {database}.{view} AS
SELECT o.user_id, count(*) AS orders_placed
FROM (
  SELECT DISTINCT order_id, user_id
  FROM {database}.shop_orders
  WHERE days_since_prior_order <= {max_gap}
) o
LEFT SEMI JOIN (
  SELECT DISTINCT order_id
  FROM {database}.order_products
  WHERE add_to_cart_order >= {min_position}
) l ON o.order_id = l.order_id
GROUP BY o.user_id
HAVING count(*) >= {min_orders}
"""


def register_source_tables(spark: SparkSession, base_dir: str, database: str, names: tuple[str, ...]) -> None:
    """Catalog tables over the Parquet files of a data folder (no copy)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        drop_external_table(spark, f"{database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{table_path(base_dir, name)}'")


def create_core_customers_view(
    spark: SparkSession,
    database: str,
    view: str = VIEW_NAME,
    max_gap: float = 7,
    min_position: int = 5,
    min_orders: int = 10,
) -> None:
    """Register the unlimited core-customers query as a catalog view over
    ``database.shop_orders`` and ``database.order_products``."""
    spark.sql(
        CORE_CUSTOMERS_VIEW_SQL.format(
            database=database, view=view, max_gap=float(max_gap), min_position=int(min_position), min_orders=int(min_orders)
        )
    )


def read_core_customers(spark: SparkSession, name: str) -> DataFrame:
    """Rows of the published view or snapshot, most orders first."""
    return spark.table(name).orderBy(F.desc("orders_placed"), F.asc("user_id"))


def refresh_core_customers_snapshot(
    spark: SparkSession,
    database: str,
    root_dir: str,
    table: str = SNAPSHOT_NAME,
    max_gap: float = 7,
    min_position: int = 5,
    min_orders: int = 10,
) -> str:
    """Compute the unlimited core-customers result from the catalog tables, store it as a
    new version under ``root_dir`` and point ``database.table`` at it. Returns the version
    folder."""
    result = core_customers(
        spark.table(f"{database}.shop_orders"),
        spark.table(f"{database}.order_products"),
        max_gap,
        min_position,
        min_orders,
        k=None,
    )
    version = os.path.join(root_dir, f"v-{uuid.uuid4().hex}")
    result.write.parquet(version)
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")
    return version


def core_customers_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish core customers as a view over the data folder's order tables and read it."""
    register_source_tables(spark, base_dir, LIVE_DATABASE, ("shop_orders", "order_products"))
    create_core_customers_view(spark, LIVE_DATABASE)
    return read_core_customers(spark, f"{LIVE_DATABASE}.{VIEW_NAME}")


def core_customers_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store core customers as a snapshot table and read it."""
    register_source_tables(spark, base_dir, LIVE_DATABASE, ("shop_orders", "order_products"))
    refresh_core_customers_snapshot(spark, LIVE_DATABASE, fresh_dir(spark, "core_customers_snapshot"))
    return read_core_customers(spark, f"{LIVE_DATABASE}.{SNAPSHOT_NAME}")
