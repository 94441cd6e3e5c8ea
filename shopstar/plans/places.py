"""Misspelt city names, and the sellers nearest to each buyer area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.functions import plain_name
from shopstar.operators.dedup import keep_first_per_key
from shopstar.plans.layers import materialize
from shopstar.plans.model import RetailModel
from shopstar.plans.shipping import dim_geography_table, distance_km


def neighbouring_names(names: DataFrame) -> DataFrame:
    """Pairs of ``names`` (name, records) that one inserted, deleted or replaced character parts.

    Such names are equal after dropping at most one character from each, so they meet in a join on what
    is left: a name gives a row for each of its characters, and no others are compared.
    """
    name, at = F.col("name"), F.sequence(F.lit(1), F.char_length("name"))
    shorter = F.transform(at, lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))
    variants = names.select("name", "records", F.explode(
        F.array_distinct(F.concat(F.array("name"), shorter))).alias("variant"))
    pairs = variants.alias("a").join(variants.alias("b"), "variant").where("a.name < b.name").select(
        F.struct("a.records", "a.name").alias("a"), F.struct("b.records", "b.name").alias("b")).distinct()
    rarer = F.when(F.col("b.records") <= F.col("a.records"), F.col("b")).otherwise(F.col("a"))
    other = F.when(F.col("b.records") <= F.col("a.records"), F.col("a")).otherwise(F.col("b"))
    return pairs.where(F.levenshtein("a.name", "b.name") == 1).select(
        rarer["name"].alias("city"), other["name"].alias("suggestion"), rarer["records"].alias("records"),
        other["records"].alias("suggestion_records"))


def misspelt_cities_of(model: RetailModel) -> DataFrame:
    """City names that differ in one character from a more common one, without case, accents and spacing."""
    columns = {"customer_city": model.customers, "seller_city": model.sellers,
               "geolocation_city": model.geolocation}
    found = reduce(DataFrame.union, (df.select(F.lower(plain_name(c)).alias("name"))
                                     for c, df in columns.items()))
    return neighbouring_names(materialize(
        model.spark, found.where("name <> ''").groupBy("name").agg(F.count("*").alias("records")),
        "silver", "city_names"))


def misspelt_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return misspelt_cities_of(RetailModel.from_folder(spark, source_dir))


def _on_sphere(df: DataFrame) -> DataFrame:
    """Positions as points on a sphere of radius 1, without impossible ones."""
    lat, lng = F.radians("latitude"), F.radians("longitude")
    return df.where("abs(latitude) <= 90 and abs(longitude) <= 180").withColumns({
        "x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def nearest(areas: DataFrame, sellers: DataFrame, k: int = 5, cell: float = 0.004) -> DataFrame:
    """The ``k`` sellers closest to each area: area, rank, seller_id, distance_km.

    ``areas`` has area, ``sellers`` seller_id, both latitude and longitude. Points on the sphere lie in cubes
    of edge ``cell``; an area is compared with the sellers in its own and the neighbouring cubes. It is done
    when its k-th seller is nearer than any seller outside can be. The rest go on with cubes four times as
    large, until these hold the whole sphere. So places without a seller far and wide are found too, and
    only they look far.
    """
    spark = areas.sparkSession
    best = Window.partitionBy("area").orderBy("distance_km", "seller_id")
    # of many sellers at one position only the first k can be among an area's nearest
    here = Window.partitionBy("latitude", "longitude").orderBy("seller_id")
    sellers = materialize(spark, _on_sphere(sellers).withColumn("n", F.row_number().over(here))
                          .where(F.col("n") <= k).drop("n"), "gold", "seller_points")
    waiting = materialize(spark, _on_sphere(areas), "gold", "area_points")
    found = []
    while True:
        whole = cell >= 2  # neighbouring cubes then hold every point
        cubes = [F.floor(F.col(c) / cell).alias(f"cube_{c}") for c in "xyz"]
        around = waiting.select("area", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), *cubes)
        for c in "xyz":
            cube = F.col(f"cube_{c}")
            around = around.withColumn(f"cube_{c}", F.explode(F.sequence(cube - 1, cube + 1)))
        near = around.join(sellers.select("seller_id", "latitude", "longitude", *cubes),
                           [f"cube_{c}" for c in "xyz"]).select(
            "area", "seller_id", distance_km("lat", "lng", "latitude", "longitude").alias("distance_km"))
        ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked = materialize(spark, ranked, "gold", "nearest_candidates")
        if whole:
            found.append(ranked)
            break
        # a straight line of one cube's edge cuts this arc off the sphere; a little less, against rounding
        reach = 2 * 6371 * F.asin(F.lit(cell / 2)) * (1 - 1e-9)
        done = materialize(spark, ranked.where((F.col("rank") == k) & (F.col("distance_km") < reach))
                           .select("area"), "gold", "nearest_done")
        found.append(ranked.join(done, "area", "left_semi"))
        waiting = materialize(spark, waiting.join(done, "area", "left_anti"), "gold", "area_points")
        if waiting.isEmpty():
            break
        cell *= 4
    return reduce(DataFrame.unionByName, found).select("area", "rank", "seller_id", "distance_km")


def nearest_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five sellers closest to each buyers' zip prefix."""
    model = RetailModel.from_folder(spark, source_dir)
    geography = dim_geography_table(spark, source_dir).select("zip_code_prefix", "latitude", "longitude")
    areas = model.customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct()
    sellers = keep_first_per_key(model.sellers, ["seller_id"]).select(
        "seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"))
    return nearest(areas.join(geography, "zip_code_prefix").withColumnRenamed("zip_code_prefix", "area"),
                   sellers.join(geography, "zip_code_prefix").drop("zip_code_prefix")
                   ).withColumnRenamed("area", "customer_zip_code_prefix")
