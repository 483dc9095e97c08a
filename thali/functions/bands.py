"""Price and rating bands used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper edges and labels of the five price bands, lower edges inclusive.
# A price at or above the last edge, or a null price, falls in "1000+".
PRICE_BAND_EDGES = (100, 250, 500, 1000)
PRICE_BAND_LABELS = ("Under 100", "100-249", "250-499", "500-999", "1000+")


def price_band(price="price", edges=PRICE_BAND_EDGES, labels=PRICE_BAND_LABELS) -> Column:
    """Label a price by the first band whose upper edge lies above it."""
    p = F.col(price) if isinstance(price, str) else price
    expr = None
    for edge, label in zip(edges, labels):
        cond = p < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def half_star_band(rating="rating") -> Column:
    """Rating rounded down to a multiple of 0.5, as a double (4.9 -> 4.5)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (F.floor(r * 2) / 2).cast(T.DoubleType())


def whole_star_band(rating="rating") -> Column:
    """Rating rounded to a whole star, halves to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.bround(r, 0).cast(T.IntegerType())
