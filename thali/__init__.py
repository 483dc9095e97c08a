"""thali: food-delivery order analytics on Spark.

The library loads a five-table order star (one order fact and four
dimensions), profiles and cleans it, reduces the landed order rows to the
current version of each order, and answers sales questions over it: headline
KPIs, price and rating bands, top restaurants, dishes, categories and cities,
median-based segmentation, month-over-month growth, weekday and weekend
comparisons, outliers, correlation and streaming maintenance of these figures.

Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's own expressions so that Catalyst can prune, push down and plan it.
"""

__all__ = ["schema", "sources", "functions", "operators", "plans", "streaming"]
