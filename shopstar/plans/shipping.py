"""Places, distances and what buyers say about their deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions import plain_name, title_case
from shopstar.operators.clean import cast_timestamps
from shopstar.operators.dedup import keep_first_per_key
from shopstar.plans.gold import delivery_metrics
from shopstar.plans.layers import materialize
from shopstar.plans.model import RetailModel

EARTH_RADIUS_KM = 6371


def exact_median(df: DataFrame, key: str, column: str, cell: float) -> DataFrame:
    """The median of ``column`` per ``key``, for groups of any size.

    Values are first counted in cells of width ``cell``; only the cells that hold a middle rank
    are then looked at value by value, so no task holds or sorts a whole group.
    """
    key_of, place = Window.partitionBy(key), F.floor(F.col(column) / cell)
    values = (df.where(F.col(column).isNotNull()).groupBy(key, column)
              .agg(F.count("*").alias("n")).withColumn("cell", place))

    def middle(counts: DataFrame, upto: Column, total: Column) -> DataFrame:
        ranked = counts.withColumns({"upto": upto, "total": total})
        return ranked.where("upto >= (total + 1) div 2 and upto - n < total div 2 + 1")

    cells = middle(values.groupBy(key, "cell").agg(F.sum("n").alias("n")),
                   F.sum("n").over(key_of.orderBy("cell")), F.sum("n").over(key_of))
    near = cells.select(F.col(key).alias("_key"), F.col("cell").alias("_cell"),
                        (F.col("upto") - F.col("n")).alias("before"), "total")
    inside = values.join(near, F.col(key).eqNullSafe(F.col("_key")) & (F.col("cell") == F.col("_cell")))
    running = F.sum("n").over(Window.partitionBy(key, "cell").orderBy(column))
    return middle(inside, F.col("before") + running, F.col("total")).groupBy(key).agg(
        ((F.min(column) + F.max(column)) / 2).alias(column))


def dim_geography_of(model: RetailModel) -> DataFrame:
    """One row per zip prefix: median position, most frequent city and state, number of places."""
    key = "geolocation_zip_code_prefix"
    places = model.geolocation
    named = (places.select(key, F.lower(plain_name("geolocation_city")).alias("city"),
                           F.upper(plain_name("geolocation_state")).alias("state"))
             .where("city is not null and state is not null")
             .groupBy(key, "city", "state").agg(F.count("*").alias("n")))
    parts = [
        places.groupBy(key).agg(F.count("*").alias("places")),
        exact_median(places, key, "geolocation_lat", 0.001),
        exact_median(places, key, "geolocation_lng", 0.001),
        named.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), "city", "state")).alias("name")),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # each part has one row per prefix, so max only picks the value that is there
    return merged.groupBy(F.col(key).alias("zip_code_prefix")).agg(
        F.max("geolocation_lat").alias("latitude"), F.max("geolocation_lng").alias("longitude"),
        title_case(F.max("name")["city"]).alias("city"), F.max("name")["state"].alias("state"),
        F.max("places").alias("places"))


def dim_geography_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The geography dimension, written and read back."""
    model = RetailModel.from_folder(spark, source_dir)
    return materialize(spark, dim_geography_of(model), "gold", "dim_geography")


def fact_reviews_of(model: RetailModel) -> DataFrame:
    """One row per review and order, with the order's delivery beside score and answer time."""
    reviews = cast_timestamps(keep_first_per_key(model.order_reviews, ["review_id", "order_id"]),
                              ["review_creation_date", "review_answer_timestamp"])
    review_date = F.to_date("review_creation_date")
    orders = delivery_metrics(model.orders.join(model.customers, "customer_id"))
    return reviews.join(orders, "order_id").select(
        "review_id", "order_id", "customer_unique_id", "order_status",
        F.to_date("order_purchase_timestamp").alias("order_purchase_date"), "customer_state",
        "review_score", review_date.alias("review_date"),
        F.datediff(F.to_date("review_answer_timestamp"), review_date).alias("answer_days"),
        "delivery_days", "is_late_delivery")


def fact_reviews_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review fact, written and read back."""
    model = RetailModel.from_folder(spark, source_dir)
    return materialize(spark, fact_reviews_of(model), "gold", "fact_reviews")


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance between two positions in degrees, by the haversine formula; null if a
    coordinate is missing."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)
    chord = half(lat_a, lat_b) + (F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
                                  * half(lng_a, lng_b))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def shipping_lanes_of(model: RetailModel, geography: DataFrame) -> DataFrame:
    """Per seller state and buyer state: distance, freight, delivery time and lateness.

    Lines are summed per pair of zip prefixes first, so only these pairs meet the positions.
    """
    sellers = keep_first_per_key(model.sellers, ["seller_id"]).select(
        "seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("from_zip"))
    buyers = model.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_zip"))
    delivered = F.col("order_delivered_customer_date").isNotNull()
    pairs = (model.order_lines.join(sellers, "seller_id").join(buyers, "customer_id")
             .groupBy("seller_state", "customer_state", "from_zip", "to_zip").agg(
                 F.count("*").alias("lines"),
                 F.sum("freight_value").alias("freight"), F.count("freight_value").alias("n_freight"),
                 F.sum("delivery_days").alias("days"), F.count("delivery_days").alias("n_days"),
                 F.count_if("is_late_delivery").alias("late"), F.count_if(delivered).alias("arrived")))
    for end in ("from", "to"):
        pairs = pairs.join(geography.select(
            F.col("zip_code_prefix").alias(f"{end}_zip"), F.col("latitude").alias(f"{end}_lat"),
            F.col("longitude").alias(f"{end}_lng")), f"{end}_zip", "left")
    km = distance_km("from_lat", "from_lng", "to_lat", "to_lng")
    located = F.sum(F.when(F.col("km").isNotNull(), F.col("lines")).otherwise(0))

    def ratio(total: Column, n: Column) -> Column:
        return F.when(n > 0, total / n)

    return pairs.withColumn("km", km).groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("lines"), located.alias("located_lines"),
        ratio(F.sum(F.col("km") * F.col("lines")), located).alias("avg_distance_km"),
        ratio(F.sum("freight"), F.sum("n_freight")).alias("avg_freight"),
        ratio(F.sum("days"), F.sum("n_days")).alias("avg_delivery_days"),
        ratio(F.sum("late"), F.sum("arrived")).alias("late_share"))


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_lanes_of(RetailModel.from_folder(spark, source_dir),
                             dim_geography_table(spark, source_dir))
