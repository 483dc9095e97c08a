"""Profiling star tables as they land: shape, columns, nulls, duplicates and numeric summaries.

Each profile runs one aggregate per table and turns its single wide row into
one row per column with ``inline`` over an array of structs, so the column
metadata rides along as literals and no data passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.operators.quantiles import rank_values


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _is_null(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each table."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_cols"))
        for name, df in tables.items()])


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Name, 0-based position, type name and non-null count of every column."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        wide = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
        cols = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(i).alias("position"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"),
                                  F.col(f"c{i}").alias("n_non_null")) for i, f in enumerate(fields)])
        frames.append(wide.select(F.lit(name).alias("table"), F.inline(cols)))
    return _union(frames)


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count per column (NaN counts as null in floating-point columns)."""
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        wide = df.agg(*[F.count_if(_is_null(f)).alias(f"c{i}") for i, f in enumerate(fields)])
        cols = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").alias("n_null"))
                         for i, f in enumerate(fields)])
        frames.append(wide.select(F.lit(name).alias("table"), F.inline(cols)))
    return _union(frames)


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_duplicates`` (rows minus distinct rows; NULLs compare equal)."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(F.coalesce(F.sum("_k"), F.lit(0)).alias("n_rows"),
                      (F.coalesce(F.sum("_k"), F.lit(0)) - F.count(F.lit(1))).alias("n_duplicates"))


def profile_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Number of rows repeating an earlier row in every column, per table."""
    return _union([duplicate_count(df).select(F.lit(name).alias("table"), "n_duplicates")
                   for name, df in tables.items()])


def table_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns, null cells over all columns, and duplicate rows."""
    frames = []
    for name, df in tables.items():
        nulls = df.agg(reduce(lambda a, b: a + b, [F.count_if(_is_null(f)) for f in df.schema.fields])
                       .alias("n_null"))
        frames.append(duplicate_count(df).crossJoin(nulls).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_cols"),
            F.col("n_null").cast("long").alias("n_null"), "n_duplicates"))
    return _union(frames)


def _numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                                       T.FloatType, T.DoubleType))


QUARTILES = (0.25, 0.5, 0.75)
# Size of the sketches, whose quantiles are hardly ever off by more than AROUND of all ranks.
_SKETCH = 2_000
_AROUND = 0.004


def _moments(df: DataFrame) -> list[tuple]:
    """Count, mean, deviation, least and greatest value of each column, and values that lie around its quartiles.

    One row comes to the driver from each of two passes: sketches would keep the
    sums out of compiled code.
    """
    around = F.array(*(F.lit(p + side * _AROUND) for p in QUARTILES for side in (-1, 1)))
    sums = df.agg(*(F.struct(F.count(c), F.avg(c), F.stddev_samp(c), F.min(c), F.max(c)).alias(c) for c in df.columns)).first()
    filled = [c for c, (n, *_) in zip(df.columns, sums) if n]
    sketched = df.agg(*(F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double(c, F.lit(_SKETCH)), around).alias(c) for c in filled)
                      ).first().asDict() if filled else {}
    return [(*own, sketched.get(c)) for c, own in zip(df.columns, sums)]


def _quartiles(df: DataFrame, moments: list[tuple]) -> dict[tuple[str, float], float]:
    """The exact quartiles of each column that has values, interpolated between the two nearest ranks."""
    tried = [(c, p, *around[2 * q:2 * q + 2], least, most, (n - 1) * p)
             for c, (n, _, _, least, most, around) in zip(df.columns, moments) for q, p in enumerate(QUARTILES) if n]
    if not tried:
        return {}
    counts = df.agg(*(F.struct(F.count_if(F.col(c) < low), F.count_if(F.col(c) <= high)) for c, _, low, high, *_ in tried)).first()
    known, ranges, below = {}, [], []
    for (c, p, low, high, least, most, place), (under, up_to) in zip(tried, counts):
        if not under <= place <= up_to - 1:  # the sketch was off
            low, high, under = least, most, 0
        if low == high:
            known[c, p] = low
        else:
            ranges.append((f"{c}/{p}", c, p, low, high, place))
            below.append(under)
    if not ranges:
        return known
    inside = [F.col(c).between(low, high) for _, c, _, low, high, _ in ranges]
    cells = F.array(*(F.struct(F.lit(r[0]).alias("range"), F.when(held, F.col(r[1])).alias("value")) for r, held in zip(ranges, inside)))
    between = df.where(reduce(Column.__or__, inside)).select(F.inline(cells)).where("value is not null")
    ranks = [(r[0], rank - under) for r, under in zip(ranges, below) for rank in {math.floor(r[5]), math.ceil(r[5])}]
    wanted = F.broadcast(df.sparkSession.createDataFrame(ranks, "range string, rank long"))  # two rows a quartile at most
    at = {(r["range"], r["rank"]): r["value"] for r in rank_values(between, "value", ["range"]).join(wanted, "range")
          .where("before <= rank and rank < before + count").select("range", "rank", "value").collect()}
    for (name, c, p, *_, place), under in zip(ranges, below):
        low, high = at[name, math.floor(place) - under], at[name, math.ceil(place) - under]
        known[c, p] = low + (high - low) * (place - math.floor(place))
    return known


def profile_describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column.

    Quartiles are exact. A sketch tells between which two values each one lies;
    values below are only counted, and the few between are ranked.
    """
    rows = []
    for table, df in tables.items():
        names = [f.name for f in df.schema.fields if _numeric(f)]
        if names:
            values = df.select(*(F.col(f"`{name}`").cast("double").alias(f"v{k}") for k, name in enumerate(names)))
            moments = _moments(values)
            quartiles = _quartiles(values, moments)
            for c, name, (n, mean, std, least, most, _) in zip(values.columns, names, moments):
                rows.append((table, name, n, mean, std, least, *(quartiles.get((c, p)) for p in QUARTILES), most))
    # One row per numeric column: bounded by the schemas, not the data.
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, (
        "table string, column string, n long, mean double, std double, min double, p25 double, p50 double, p75 double, max double"))
