"""shopstar: a Spark-native retail analytics pipeline.

Raw marketplace tables (orders, buyers, order lines, payments, reviews, products, sellers,
places, category names) are loaded to a bronze layer with lineage, cleaned deterministically
into silver, modelled as a star schema in gold, checked, laid out for data skipping and
summarised as KPIs. Everything is expressed with the DataFrame API so Catalyst plans the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
