"""Gold tables by name for SQL users, with statistics for the query planner."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shopstar.plans.layers import write_model_tables
from shopstar.plans.model import GOLD_TABLES, RetailModel
from shopstar.session import run_concurrently
from shopstar.sources.warehouse import Warehouse


def register_gold(warehouse: Warehouse, database: str = "gold") -> None:
    """Let SQL read the published gold tables as ``database``.``table``.

    Call it again after each refresh: a known name then points to the new files. Statistics of all
    columns are recorded in the catalog; the planner uses them with ``spark.sql.cbo.enabled``.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse.root}/{database}'")

    def register(table: str) -> None:
        name = f"{database}.{table}"
        path = warehouse.table_path(warehouse.run_holding("gold", table), "gold", table)
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")

    run_concurrently({table: (lambda t=table: register(t)) for table in GOLD_TABLES})


def planner_rows(spark: SparkSession, name: str) -> int | None:
    """The row count that the catalog holds for a table, None if it was never analysed."""
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Statistics'").first()
    found = about and re.search(r"(\d+) rows", about["data_type"])
    return int(found[1]) if found else None


def gold_sql_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and register the gold tables; per table, the rows read by name and those recorded."""
    warehouse, _, _ = write_model_tables(
        spark, RetailModel.from_folder(spark, source_dir), GOLD_TABLES)
    register_gold(warehouse)
    return spark.createDataFrame(
        [(t, spark.table(f"gold.{t}").count(), planner_rows(spark, f"gold.{t}")) for t in GOLD_TABLES],
        "table_name string, row_count long, planner_rows long")
