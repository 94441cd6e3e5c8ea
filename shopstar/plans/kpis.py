"""The seven headline KPIs and payment summaries, sliced through the star schema.

Measures (all over the slice's rows of their fact):

- total_revenue: sum of item price, every status, nulls ignored; null if none.
- total_orders: distinct orders, orders without lines included.
- total_customers: distinct people (customer_unique_id), not per-order buyer records.
- average_order_value: revenue / orders, 0 when there are no orders.
- delivery_rate: distinct delivered orders / orders, 0 when there are no orders.
- avg_delivery_days: mean delivery days over order-line rows, so an order weighs by its number
  of lines; in the overview an order without lines counts once.
- total_payments: sum of payment value from the payment fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.functions import exact_total
from shopstar.functions.money import MONEY_DECIMAL
from shopstar.operators.measures import (
    Base, Distinct, Measure, Relationship, Slice, Star, Sums, slice_measures)
from shopstar.plans.model import RetailModel
from shopstar.plans.star_sql import money_total_sql, with_tables

RELATIONSHIPS = (
    Relationship("fact_orders", "order_purchase_date", "dim_date", "date_key"),
    Relationship("fact_payments", "order_purchase_date", "dim_date", "date_key"),
    Relationship("fact_orders", "order_status", "dim_order_status", "order_status"),
    Relationship("fact_payments", "order_status", "dim_order_status", "order_status"),
    Relationship("fact_orders", "customer_unique_id", "dim_customer", "customer_unique_id"),
    Relationship("fact_orders", "product_id", "dim_product", "product_id"),
    Relationship("fact_orders", "seller_id", "dim_sellers", "seller_id"),
)


def retail_star(model: RetailModel) -> Star:
    """The gold star: two facts, five dimensions, seven relationships."""
    return Star(
        facts={"fact_orders": model.order_lines, "fact_payments": model.fact_payments},
        dimensions={"dim_date": model.dim_date, "dim_order_status": model.dim_order_status,
                    "dim_customer": model.dim_customer, "dim_product": model.dim_product,
                    "dim_sellers": model.dim_sellers},
        relationships=RELATIONSHIPS,
        # dim_sellers may hold two rows per seller (two city spellings), so it is deduplicated.
        unique_keys=frozenset({"dim_date", "dim_order_status", "dim_customer", "dim_product"}),
        nested={"fact_orders": ("customer_unique_id", "order_id")},
        small=frozenset({"dim_date", "dim_order_status"}),
    )


def _delivered() -> F.Column:
    return F.col("order_status") == "delivered"


def _mean(total: F.Column, n: F.Column) -> F.Column:
    return F.when(n > 0, total / n)


def _days(rows: F.Column) -> list[F.Column]:
    days = F.when(rows, F.col("delivery_days"))
    return [days, days.isNotNull().cast("long")]


REVENUE = Sums("fact_orders", lambda: [F.col("price").cast(MONEY_DECIMAL)], lambda total: total.cast("double"))
ORDERS = Distinct("fact_orders", "order_id")
CUSTOMERS = Distinct("fact_orders", "customer_unique_id")
DELIVERED = Distinct("fact_orders", "order_id", _delivered)
DELIVERED_ANY_STATUS = Distinct("fact_orders", "order_id", _delivered, ignore=frozenset({"dim_order_status"}))
LINE_DELIVERY_DAYS = Sums("fact_orders", lambda: _days(F.col("order_item_id") != 0), _mean)
DELIVERY_DAYS = Sums("fact_orders", lambda: _days(F.lit(True)), _mean)
PAYMENTS = Base("fact_payments", lambda: exact_total("payment_value"))


def _ratio(num: str, den: str):
    return lambda c: F.when(c[den] == 0, F.lit(0.0)).otherwise(c[num] / c[den])


def kpi_measures(with_payments: bool = True, status_free_delivery: bool = False,
                 delivery_days: Sums = LINE_DELIVERY_DAYS) -> dict:
    """The seven KPIs (six without payments). With ``status_free_delivery`` the delivery rate's
    numerator ignores a status slice: delivered orders of the whole (otherwise filtered) fact
    over the slice's orders, so the rate can exceed 1 when sliced by status."""
    delivered = DELIVERED_ANY_STATUS if status_free_delivery else DELIVERED
    m = {
        "total_revenue": Measure({"revenue": REVENUE}, lambda c: c["revenue"]),
        "total_orders": Measure({"orders": ORDERS}, lambda c: c["orders"]),
        "total_customers": Measure({"customers": CUSTOMERS}, lambda c: c["customers"]),
        "average_order_value": Measure({"revenue": REVENUE, "orders": ORDERS},
                                       _ratio("revenue", "orders")),
        "delivery_rate": Measure({"delivered": delivered, "orders": ORDERS},
                                 _ratio("delivered", "orders")),
        "avg_delivery_days": Measure({"days": delivery_days}, lambda c: c["days"]),
    }
    if with_payments:
        m["total_payments"] = Measure({"payments": PAYMENTS}, lambda c: c["payments"])
    return m


PAYMENT_LINES = Base("fact_payments", lambda: F.count(F.lit(1)), empty=0)
PAYMENT_ORDERS = Base("fact_payments", lambda: F.countDistinct("order_id"), empty=0)
AVG_INSTALLMENTS = Base("fact_payments", lambda: F.avg("payment_installments"))


def _kpis(spark: SparkSession, source_dir: str, by=(), where=None, **opts) -> DataFrame:
    model = RetailModel.from_folder(spark, source_dir)
    return slice_measures(retail_star(model), kpi_measures(**opts), Slice(by, where or {}))


def kpi_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven KPIs over everything, one row."""
    return _kpis(spark, source_dir, delivery_days=DELIVERY_DAYS)


def kpis_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven KPIs per calendar month of purchase (through dim_date)."""
    return _kpis(spark, source_dir, by=["dim_date.year", "dim_date.month_number"])


def kpis_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order KPIs per buyer state from dim_customer (each person in one state)."""
    return _kpis(spark, source_dir, by=["dim_customer.customer_state"], with_payments=False)


def kpis_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order KPIs per readable product category from dim_product."""
    return _kpis(spark, source_dir, by=["dim_product.product_category"], with_payments=False)


def kpis_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order KPIs per seller known to dim_sellers, without fan-out from repeated sellers."""
    return _kpis(spark, source_dir, by=["dim_sellers.seller_id"], with_payments=False)


def kpis_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven KPIs per order status; the delivery rate's numerator ignores the status."""
    return _kpis(spark, source_dir, by=["dim_order_status.order_status"],
                 status_free_delivery=True)


def kpis_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven KPIs per day of week of purchase, with day number and weekend flag."""
    return _kpis(spark, source_dir, by=["dim_date.day_of_week", "dim_date.day_number",
                                        "dim_date.is_weekend"])


def kpis_by_seller_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order KPIs per seller state; a seller with several city spellings counts once."""
    return _kpis(spark, source_dir, by=["dim_sellers.seller_state"], with_payments=False)


def kpis_by_quarter_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order KPIs per purchase quarter and readable product category."""
    return _kpis(spark, source_dir, by=["dim_date.year", "dim_date.quarter",
                                        "dim_product.product_category"], with_payments=False)


def monthly_kpis_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order KPIs per purchase month and buyer state (from dim_customer)."""
    return _kpis(spark, source_dir, by=["dim_date.year", "dim_date.month_number",
                                        "dim_customer.customer_state"], with_payments=False)


def payments_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment lines, orders, totals and mean installments per type and purchase month."""
    model = RetailModel.from_folder(spark, source_dir)
    measures = {
        "payment_lines": Measure({"lines": PAYMENT_LINES}, lambda c: c["lines"]),
        "distinct_orders": Measure({"orders": PAYMENT_ORDERS}, lambda c: c["orders"]),
        "total_payments": Measure({"payments": PAYMENTS}, lambda c: c["payments"]),
        "avg_installments": Measure({"inst": AVG_INSTALLMENTS}, lambda c: c["inst"]),
    }
    spec = Slice(["dim_date.year", "dim_date.month_number", "fact_payments.payment_type"])
    return slice_measures(retail_star(model), measures, spec)


def payments_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment totals per buyer state as carried on each payment row."""
    model = RetailModel.from_folder(spark, source_dir)
    measures = {
        "payment_lines": Measure({"lines": PAYMENT_LINES}, lambda c: c["lines"]),
        "distinct_orders": Measure({"orders": PAYMENT_ORDERS}, lambda c: c["orders"]),
        "total_payments": Measure({"payments": PAYMENTS}, lambda c: c["payments"]),
        "avg_payment": Measure({"payments": PAYMENTS, "orders": PAYMENT_ORDERS},
                               lambda c: c["payments"] / c["orders"]),
    }
    return slice_measures(retail_star(model), measures, Slice(["fact_payments.customer_state"]))


def delivered_revenue_by_quarter_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """An example slice: delivered orders' KPIs per purchase year, quarter and category.

    The status filter reaches fact_orders through dim_order_status; payments are left out
    because product attributes do not slice the payment fact.
    """
    model = RetailModel.from_folder(spark, source_dir)
    chosen = {k: v for k, v in kpi_measures(with_payments=False).items()
              if k in ("total_revenue", "total_orders", "average_order_value",
                       "avg_delivery_days")}
    spec = Slice(["dim_date.year", "dim_date.quarter", "dim_product.product_category"],
                 {"dim_order_status.order_status": "delivered"})
    return slice_measures(retail_star(model), chosen, spec)


# Reference SQL ---------------------------------------------------------------------------

def _orders_agg_sql(by: list[str], joins: str) -> str:
    group = f"GROUP BY {', '.join(by)}" if by else ""
    sel = ", ".join(by) + ", " if by else ""
    delivered = "count(DISTINCT CASE WHEN f.order_status = 'delivered' THEN f.order_id END)"
    return f"""SELECT {sel}{money_total_sql('f.price')} AS revenue,
  count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_unique_id) AS customers,
  {delivered} AS delivered,
  avg(f.delivery_days){' FILTER (WHERE f.order_item_id <> 0)' if by else ''} AS avg_days
  FROM fact_orders f {joins} {group}"""


def _kpi_select(keys: list[str], src: str, payments: bool, delivered: str = "delivered") -> str:
    k = ", ".join(keys) + ", " if keys else ""
    pay = ", payments AS total_payments" if payments else ""
    return f"""SELECT {k}revenue AS total_revenue, CAST(coalesce(orders, 0) AS BIGINT) AS total_orders,
  CAST(coalesce(customers, 0) AS BIGINT) AS total_customers,
  CASE WHEN coalesce(orders, 0) = 0 THEN 0.0 ELSE revenue / orders END AS average_order_value,
  CASE WHEN coalesce(orders, 0) = 0 THEN 0.0 ELSE coalesce({delivered}, 0) / orders END
    AS delivery_rate,
  avg_days AS avg_delivery_days{pay} FROM {src}"""


_GOLD = with_tables("fact_orders", "fact_payments", "dim_date", "dim_customer", "dim_product",
                    "dim_sellers", "dim_order_status")

KPI_OVERVIEW_SQL = _GOLD + ", o AS (" + _orders_agg_sql([], "") + """),
p AS (SELECT """ + money_total_sql("payment_value") + """ AS payments FROM fact_payments)
""" + _kpi_select([], "o CROSS JOIN p", True)

KPIS_BY_MONTH_SQL = _GOLD + ", o AS (" + _orders_agg_sql(
    ["d.year", "d.month_number"], "JOIN dim_date d ON d.date_key = f.order_purchase_date") + """),
p AS (SELECT d.year, d.month_number, """ + money_total_sql("payment_value") + """ AS payments
  FROM fact_payments x JOIN dim_date d ON d.date_key = x.order_purchase_date
  GROUP BY d.year, d.month_number),
j AS (SELECT coalesce(o.year, p.year) AS year, coalesce(o.month_number, p.month_number)
  AS month_number, o.revenue, o.orders, o.customers, o.delivered, o.avg_days, p.payments
  FROM o FULL JOIN p ON o.year = p.year AND o.month_number = p.month_number)
""" + _kpi_select(["year", "month_number"], "j", True)

KPIS_BY_CUSTOMER_STATE_SQL = _GOLD + ", o AS (" + _orders_agg_sql(
    ["c.customer_state"], "JOIN dim_customer c ON c.customer_unique_id = f.customer_unique_id"
) + ")\n" + _kpi_select(["customer_state"], "o", False)

KPIS_BY_CATEGORY_SQL = _GOLD + ", o AS (" + _orders_agg_sql(
    ["dp.product_category"], "JOIN dim_product dp ON dp.product_id = f.product_id"
) + ")\n" + _kpi_select(["product_category"], "o", False)

KPIS_BY_SELLER_SQL = _GOLD + ", o AS (" + _orders_agg_sql(
    ["f.seller_id"], "WHERE f.seller_id IN (SELECT seller_id FROM dim_sellers)"
) + ")\n" + _kpi_select(["seller_id"], "o", False)

KPIS_BY_STATUS_SQL = _GOLD + ", o AS (" + _orders_agg_sql(
    ["s.order_status"], "JOIN dim_order_status s ON s.order_status = f.order_status") + """),
p AS (SELECT s.order_status, """ + money_total_sql("payment_value") + """ AS payments
  FROM fact_payments x JOIN dim_order_status s ON s.order_status = x.order_status
  GROUP BY s.order_status),
a AS (SELECT count(DISTINCT CASE WHEN order_status = 'delivered' THEN order_id END) AS all_delivered
  FROM fact_orders),
j AS (SELECT coalesce(o.order_status, p.order_status) AS order_status, o.revenue, o.orders,
  o.customers, o.avg_days, p.payments, a.all_delivered
  FROM o FULL JOIN p ON o.order_status = p.order_status CROSS JOIN a)
""" + _kpi_select(["order_status"], "j", True, delivered="all_delivered")

KPIS_BY_WEEKDAY_SQL = _GOLD + ", o AS (" + _orders_agg_sql(
    ["d.day_of_week", "d.day_number", "d.is_weekend"],
    "JOIN dim_date d ON d.date_key = f.order_purchase_date") + """),
p AS (SELECT d.day_of_week, d.day_number, d.is_weekend, """ + money_total_sql("payment_value") + """
  AS payments FROM fact_payments x JOIN dim_date d ON d.date_key = x.order_purchase_date
  GROUP BY d.day_of_week, d.day_number, d.is_weekend),
j AS (SELECT coalesce(o.day_of_week, p.day_of_week) AS day_of_week,
  coalesce(o.day_number, p.day_number) AS day_number, coalesce(o.is_weekend, p.is_weekend)
  AS is_weekend, o.revenue, o.orders, o.customers, o.delivered, o.avg_days, p.payments
  FROM o FULL JOIN p ON o.day_of_week = p.day_of_week)
""" + _kpi_select(["day_of_week", "day_number", "is_weekend"], "j", True)

MONTHLY_KPIS_BY_STATE_SQL = _GOLD + ", o AS (" + _orders_agg_sql(
    ["d.year", "d.month_number", "c.customer_state"],
    "JOIN dim_date d ON d.date_key = f.order_purchase_date "
    "JOIN dim_customer c ON c.customer_unique_id = f.customer_unique_id"
) + ")\n" + _kpi_select(["year", "month_number", "customer_state"], "o", False)

PAYMENTS_BY_TYPE_MONTH_SQL = _GOLD + """SELECT d.year, d.month_number, x.payment_type,
  CAST(count(*) AS BIGINT) AS payment_lines, CAST(count(DISTINCT x.order_id) AS BIGINT)
  AS distinct_orders, """ + money_total_sql("x.payment_value") + """ AS total_payments,
  avg(x.payment_installments) AS avg_installments
FROM fact_payments x JOIN dim_date d ON d.date_key = x.order_purchase_date
GROUP BY d.year, d.month_number, x.payment_type"""

PAYMENTS_BY_STATE_SQL = _GOLD + """SELECT customer_state, CAST(count(*) AS BIGINT) AS payment_lines,
  CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
  """ + money_total_sql("payment_value") + """ AS total_payments,
  """ + money_total_sql("payment_value") + """ / count(DISTINCT order_id) AS avg_payment
FROM fact_payments GROUP BY customer_state"""
