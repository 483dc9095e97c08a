"""Names that differ by one slip of the pen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.names import match_key


def near_pairs(names: DataFrame, column: str = "name") -> DataFrame:
    """Pairs (``a`` < ``b``) of different names in which one letter is changed, left out, added or moved.

    Two such names are equal once one letter is taken out of either or both. So
    each name meets others at its own text and at every text with one letter
    less, which few other names share, and no name is compared with all.
    """
    short = F.transform(F.sequence(F.lit(0), F.length(column)), lambda i: F.xxhash64(
        F.concat(F.substring(column, F.lit(1), i), F.substring(column, i + 2, F.length(column)))))
    met = names.select(F.col(column).alias("a"), F.explode(F.array_distinct(short)).alias("text")).distinct()
    pairs = met.join(met.withColumnRenamed("a", "b"), "text").where("a < b").select("a", "b").distinct()
    # Hashes can collide; a moved letter counts as two edits.
    return pairs.where(F.levenshtein("a", "b", 2) > 0)


def near_restaurant_names(dim_restaurants: DataFrame, least_letters: int = 6) -> DataFrame:
    """Restaurant names that look like a slip in writing a name that more restaurants have.

    Names are compared without case, accents, signs and spaces; those with fewer
    than ``least_letters`` letters are too short to tell. Of two names that as
    many restaurants have, the one that sorts first counts as right.
    """
    keyed = dim_restaurants.select("restaurant_name", match_key("restaurant_name").alias("name")).where(F.length("name") >= least_letters)
    groups = keyed.groupBy("name").agg(F.min("restaurant_name").alias("shown"), F.count(F.lit(1)).alias("n"))
    sides = {side: groups.select(F.col("name").alias(side), F.struct(-F.col("n"), F.col("shown"), F.col("n").alias("size")).alias(f"{side}_group"))
             for side in ("a", "b")}
    pairs = near_pairs(groups).join(sides["a"], "a").join(sides["b"], "b")
    right, wrong = F.least("a_group", "b_group"), F.greatest("a_group", "b_group")
    return pairs.select(wrong["shown"].alias("restaurant_name"), right["shown"].alias("likely_name"),
                        wrong["size"].alias("n_restaurants"), right["size"].alias("n_likely"))
