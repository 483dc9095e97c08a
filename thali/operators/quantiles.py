"""Exact order statistics computed across the cluster.

An exact quantile needs the values at given ranks. Spark's ``percentile``
aggregate merges every distinct value of a group into one task, and a window
ordered over a whole group also runs that group in one task. Here the ranks are
found without either:

1. count each distinct value per group (a hash aggregate with map-side combine,
   so a value repeated a billion times is one row);
2. range-partition those counts by (group, value) and sort within partitions,
   so a large group spreads over many tasks in order;
3. in each partition, keep a running count per group (vectorised with pandas);
4. checkpoint, so both uses below see the same partitioning;
5. add to every row the counts of the group held by earlier partitions
   (a small table of one row per partition and group).

Every distinct value then knows how many smaller values its group has, which
gives quantiles, ranks and box-plot statistics with bounded work per task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.operators.persist import materialize


def _running_counts(by: Sequence[str]):
    """mapInPandas body: per-group running count of ``_c`` over sorted rows of one partition."""

    def key_of(row) -> tuple:
        return tuple(None if pd.isna(v) else v for v in row)

    def run(batches):
        pid = TaskContext.get().partitionId()
        last_key: tuple | None = None
        carry = 0
        for pdf in batches:
            if pdf.empty:
                continue
            c = pdf["_c"].to_numpy(dtype=np.int64)
            if by:
                keys = pdf[list(by)]
                changed = np.zeros(len(pdf), dtype=bool)
                for name in by:
                    k = keys[name]
                    prev = k.shift()
                    same = (k == prev) | (k.isna() & prev.isna())
                    changed |= ~same.to_numpy(dtype=bool)
                changed[0] = key_of(keys.iloc[0]) != last_key
                last_key = key_of(keys.iloc[-1])
            else:
                changed = np.zeros(len(pdf), dtype=bool)
                changed[0] = last_key is None
                last_key = ()
            group = np.cumsum(changed)
            cum = np.cumsum(c)
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            base = cum[starts] - c[starts]
            before = cum - c - np.repeat(base, np.diff(np.r_[starts, len(c)]))
            if not changed[0]:
                before[group == group[0]] += carry
            carry = int(before[-1] + c[-1])
            yield pdf.assign(_pid=np.int32(pid), _local=before.astype(np.int64))

    return run


def rank_values(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Distinct non-null values per group with their rank positions.

    Returns ``*by, value, count, before, n``: ``count`` copies of the value,
    ``before`` values of its group strictly smaller, ``n`` non-null values in
    the group. The 0-based ranks held by the value are ``before .. before+count-1``.
    With ``weight``, each row of ``df`` stands for that many copies (rows
    already counted per value), so callers can rank a pre-aggregated table.
    """
    by = list(by)
    spark = df.sparkSession
    copies = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")
    vc = (df.where(F.col(value).isNotNull())
          .groupBy(*by, value).agg(copies.alias("_c")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (vc.repartitionByRange(parts, *by, value)
               .sortWithinPartitions(*by, value))
    schema = T.StructType(vc.schema.fields + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_local", T.LongType())])
    ranked = materialize(ordered.mapInPandas(_running_counts(by), schema))
    per_part = ranked.groupBy("_pid", *by).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", *by,
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*by)).alias("n"))
    if not by:
        # One row per partition: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    r, o = ranked.alias("r"), offsets.alias("o")
    cond = [F.col("r._pid") == F.col("o._pid")] + [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in by]
    return r.join(o, cond).select(
        *[F.col(f"r.{c}").alias(c) for c in by],
        F.col(f"r.{value}").alias(value),
        F.col("r._c").alias("count"),
        (F.col("o._off") + F.col("r._local")).alias("before"),
        F.col("o.n").alias("n"))


def _covers(rank: Column) -> Column:
    return (F.col("before") <= rank) & (rank < F.col("before") + F.col("count"))


def quantiles_from_ranked(ranked: DataFrame, value: str, probs: Sequence[float],
                          names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles (position ``p*(n-1)``, 0-based) per group.

    Returns ``*by, n, <names>`` as doubles; groups without values are absent.
    """
    by = list(by)
    pos = {p: (F.col("n") - 1).cast("double") * F.lit(float(p)) for p in probs}
    wanted = None
    aggs = []
    for p, name in zip(probs, names):
        lo, hi = F.floor(pos[p]), F.ceil(pos[p])
        cond = _covers(lo) | _covers(hi)
        wanted = cond if wanted is None else (wanted | cond)
        v = F.col(value).cast("double")
        aggs += [F.max(F.when(_covers(lo), v)).alias(f"_lo_{name}"),
                 F.max(F.when(_covers(hi), v)).alias(f"_hi_{name}")]
    picked = ranked.where(wanted).groupBy(*by, "n").agg(*aggs)
    out = [*by, "n"]
    for p, name in zip(probs, names):
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        frac = pos[p] - F.floor(pos[p])
        out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)


def upper_fence(q1: str = "q1", q3: str = "q3", k: float = 1.5) -> Column:
    """``q3 + k * (q3 - q1)`` for money values, such that a value equal to the fence compares equal.

    Quartiles of values with two decimals have at most four and the fence has
    at most five, so rounding removes what floating point added and nothing else.
    """
    return F.round(F.col(q3) + F.lit(k) * (F.col(q3) - F.col(q1)), 5)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, by: Sequence[str] = (),
                    weight: str | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group (see :func:`quantiles_from_ranked`)."""
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    return quantiles_from_ranked(rank_values(df, value, by, weight), value, probs, names, by)


def box_stats(df: DataFrame, value: str, by: Sequence[str] = (), whis: float = 1.5,
              weight: str | None = None) -> DataFrame:
    """Box-plot statistics per group.

    ``*by, n, q1, median, q3, lower_fence, upper_fence, whisker_low, whisker_high,
    n_fliers``: fences at ``whis`` interquartile ranges beyond the quartiles,
    whiskers at the most extreme values within the fences, fliers strictly
    outside them. Computed from the distinct-value counts, never raw rows.
    """
    by = list(by)
    ranked = rank_values(df, value, by, weight)
    q = quantiles_from_ranked(ranked, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by)
    q = q.withColumns({"lower_fence": upper_fence("q3", "q1", whis), "upper_fence": upper_fence("q1", "q3", whis)})
    if not by:
        q = F.broadcast(q)  # a single row
    r, f = ranked.alias("r"), q.alias("f")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in by] or F.lit(True)
    v = F.col(f"r.{value}").cast("double")
    lo, hi = F.col("f.lower_fence"), F.col("f.upper_fence")
    stats = r.join(f, cond).groupBy(*[F.col(f"f.{c}").alias(c) for c in by]).agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.sum(F.when((v < lo) | (v > hi), F.col("r.count")).otherwise(0)).alias("n_fliers"))
    return q.join(stats, [q[c].eqNullSafe(stats[c]) for c in by] or F.lit(True)).select(
        *[q[c] for c in by], "n", "q1", "median", "q3", "lower_fence", "upper_fence",
        "whisker_low", "whisker_high", F.col("n_fliers").cast("long").alias("n_fliers"))


def descending_rank(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Attach ``rank``: 1 + rows of the group with a strictly greater ``value``.

    Equal values share a rank and the next rank skips (1, 1, 3); NULL values
    rank after all others. Distributed: no window over the whole group.
    """
    by = list(by)
    ranked = rank_values(df, value, by).select(
        *by, value, (F.col("n") - F.col("before") - F.col("count") + 1).alias(name))
    d, r = df.alias("d"), ranked.alias("k")
    cond = [F.col(f"d.{c}").eqNullSafe(F.col(f"k.{c}")) for c in by] + [F.col(f"d.{value}") == F.col(f"k.{value}")]
    joined = d.join(r, cond, "left").select("d.*", F.col(f"k.{name}").alias(name))
    non_null = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("_nn"))
    if by:
        joined = joined.join(non_null, [joined[c].eqNullSafe(non_null[c]) for c in by], "left").drop(
            *[non_null[c] for c in by])
    else:
        joined = joined.crossJoin(F.broadcast(non_null))
    return joined.withColumn(name, F.coalesce(F.col(name), F.coalesce(F.col("_nn"), F.lit(0)) + 1)
                             .cast("int")).drop("_nn")
