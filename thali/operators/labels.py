"""Canonical display labels for dimension names.

The business reports group restaurants, cities and states by name compared
without case and trailing spaces, and show the smallest original spelling (by
code point) found in the dimension for each such group. The label is resolved
on the dimension, never on the fact: the fact is aggregated by id first and
only the per-id partial aggregates meet the label map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.names import fold_label


def label_map(dim: DataFrame, key: str, name: str, label: str | None = None) -> DataFrame:
    """``key -> label``: the smallest spelling of ``name`` among dim rows sharing its folded form.

    A NULL name gets a NULL label. Since every label folds to its own group's
    key, grouping by the label is the same as grouping by the folded name.
    The label table has one row per folded name, so the join back to the
    dimension is many-to-one; a name shared by a very large chain is a skewed
    key of a join between tables as small as the dimension.
    """
    label = label or name
    folded = dim.select(key, name, fold_label(name).alias("_fold"))
    labels = (folded.where(F.col(name).isNotNull())
              .groupBy("_fold").agg(F.min(name).alias("_label")))
    return folded.join(labels, "_fold", "left").select(key, F.col("_label").alias(label))


def restaurant_labels(dim_restaurants: DataFrame) -> DataFrame:
    """``restaurant_id -> restaurant_name`` (canonical)."""
    return label_map(dim_restaurants, "restaurant_id", "restaurant_name")


def city_labels(dim_locations: DataFrame) -> DataFrame:
    """``location_id -> city`` (canonical), for reports that never show the state."""
    return label_map(dim_locations, "location_id", "city")


def state_labels(dim_locations: DataFrame) -> DataFrame:
    """``location_id -> state`` (canonical), for reports by state alone."""
    return label_map(dim_locations, "location_id", "state")


def location_labels(dim_locations: DataFrame) -> DataFrame:
    """``location_id -> state, city`` with both names canonical, each folded on its own."""
    return city_labels(dim_locations).join(state_labels(dim_locations), "location_id")


def canonical_names(dim_restaurants: DataFrame) -> DataFrame:
    """Every restaurant row with its canonical name and the size of its name group.

    Null names form one group of their own with a NULL canonical name.
    """
    folded = dim_restaurants.select("restaurant_id", "restaurant_name",
                                    fold_label("restaurant_name").alias("_fold"))
    groups = (folded.groupBy("_fold")
              .agg(F.min("restaurant_name").alias("canonical_name"),
                   F.count(F.lit(1)).alias("group_size")))
    return (folded.join(groups, folded["_fold"].eqNullSafe(groups["_fold"]), "left")
            .select("restaurant_id", "restaurant_name", "canonical_name", "group_size"))


def name_clusters(dim_restaurants: DataFrame) -> DataFrame:
    """Restaurant ids grouped by a name key insensitive to case, accents, punctuation and spacing.

    ``restaurant_id, name_key, cluster_id, cluster_size``: the cluster id is the
    smallest id sharing the key. A NULL or empty key forms a cluster of its own.
    """
    from thali.functions.names import match_key

    keyed = dim_restaurants.select("restaurant_id", match_key("restaurant_name").alias("name_key"))
    clusters = (keyed.where(F.col("name_key").isNotNull()).groupBy("name_key")
                .agg(F.min("restaurant_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")))
    return (keyed.join(clusters, "name_key", "left")
            .select("restaurant_id", "name_key",
                    F.coalesce(F.col("cluster_id"), F.col("restaurant_id")).alias("cluster_id"),
                    F.coalesce(F.col("cluster_size"), F.lit(1)).cast("long").alias("cluster_size")))
