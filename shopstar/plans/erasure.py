"""Erasing people from the warehouse, as if their data had never arrived."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.plans.erased import PERSON, kept_rows, record_erased
from shopstar.plans.model import GOLD_TABLES, SILVER_TABLES
from shopstar.plans.pipeline import nightly_refresh_run
from shopstar.session import run_concurrently
from shopstar.sources.raw import RAW_TABLES, as_raw
from shopstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = {"bronze": RAW_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}
#: People who haven't bought since are erased by default.
KEPT_SINCE = dt.date(2017, 1, 1)


@dataclass
class Erasure:
    """Rows by layer and table before and after, and runs of earlier jobs that still hold erased rows."""

    report: DataFrame
    older_runs: list[str]


def inactive_people(facts: DataFrame, since: dt.date = KEPT_SINCE) -> DataFrame:
    """People (customer_unique_id) whose last purchase was before ``since``."""
    return (facts.groupBy(PERSON).agg(F.max("order_purchase_timestamp").alias("last"))
            .where(F.col("last") < F.lit(since)).select(PERSON))


def _row_counts(wh: Warehouse) -> dict[tuple[str, str], int]:
    counts = [wh.read(layer, name).agg(F.lit(layer).alias("layer"), F.lit(name).alias("name"),
                                       F.count("*").alias("n"))
              for layer, names in LAYERS.items() for name in names]
    return {(r["layer"], r["name"]): r["n"] for r in reduce(DataFrame.union, counts).collect()}


def erase_people(wh: Warehouse, people: DataFrame | None = None) -> Erasure:
    """Erase ``people`` (customer_unique_id; default: those inactive since 2017) from every layer.

    They are listed first, so that no later refresh brings them back, even if this job stops. Then a new run
    takes the bronze rows that remain and builds silver and gold from them; publishing it switches all
    tables at once. Last, superseded runs are deleted as far as ``wh`` wrote them itself; ``older_runs``
    names the others, which must be deleted for the erasure to be complete. Repeating an erasure changes
    no row.
    """
    before = _row_counts(wh)
    bronze = {t: wh.read("bronze", t) for t in RAW_TABLES}
    raw = as_raw(bronze)
    if people is None:
        people = inactive_people(wh.read("gold", "fact_orders"))
    record_erased(wh, people, raw["order_customers"], raw["shop_orders"])

    run_id = wh.new_run_id()
    with kept_rows(wh, raw.__getitem__) as keep:
        run_concurrently({t: (lambda t=t: wh.write(keep(t, bronze[t]), run_id, "bronze", t))
                          for t in RAW_TABLES})
    nightly_refresh_run(wh.spark, lambda spark, table: raw[table], wh, run_id=run_id)

    after = _row_counts(wh)
    older = wh.drop_superseded()
    if older:
        log.warning("runs of earlier jobs still hold erased rows, delete them: %s", older)
    return Erasure(wh.spark.createDataFrame(
        [(*table, n, after[table]) for table, n in before.items()],
        "layer string, table_name string, rows_before bigint, rows_after bigint"), older)


def erase_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full refresh, then the erasure of everyone who hasn't bought since 2017."""
    return erase_people(nightly_refresh_run(spark, source_dir).warehouse).report
