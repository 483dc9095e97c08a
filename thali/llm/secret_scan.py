"""Finding credentials in whole texts, and telling live-looking ones from examples by who has them.

Patterns find candidates. A value that many owners hold has been copied from a
manual or a tutorial; one that a single owner holds looks like that owner's own.
Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.llm.shared import shared_table

# Kind, pattern, and the group that holds the value. The value's least length is checked after matching.
ASSIGN = ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS = ("access", r"AKIA[A-Z0-9]+", 0, 16)
HEX = ("hex", r"[0-9a-f]{32,}", 0, 32)
# A long run with a digit: too common to be reported alone, so it counts only if a single owner has it.
OWNED = ("owned", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}", 0, 24)
KINDS = [ASSIGN, ACCESS, HEX, OWNED]
EXAMPLE_OWNERS = 3


def _matches(text: Column, number: int) -> Column:
    """All matches of a kind as (start, kind, end, value), in code points with ``end`` exclusive.

    Splitting at the pattern gives the stretches between matches, whose lengths
    and those of the matches add up to positions.
    """
    _, pattern, group, least = KINDS[number]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), F.lit(number).alias("kind"), end.cast("long").alias("end"),
                        match["value"].alias("value"))
        spans = F.when(F.length(match["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.cast("long").alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda state: state["spans"])).otherwise(none)


def _written(spans: Column) -> Column:
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, repository: Column, owner: Column, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per row of ``docs`` with the credentials in its whole text.

    ``spans`` lists (start, kind, end, value, owners, repositories, live) by start, then kind.
    A value held by ``example_owners`` owners or more is an example, any other is
    ``live``. Spans of the last kind are listed only if one owner alone has the
    value and no other span covers them. Counting runs over all rows; a missing
    owner or repository isn't counted. Missing and empty texts have no spans.
    Repeated rows keep a row each, numbered by ``row``.
    """
    return _judged(docs, [F.col("doc_id").cast("long").alias("doc_id")], repository, owner, example_owners)


def _judged(docs: DataFrame, keys: list[Column], repository: Column, owner: Column, example_owners: int) -> DataFrame:
    """The ``row``, ``keys`` and ``spans`` of every row of ``docs``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(*keys, repository.cast("string").alias("repository"),
                        owner.cast("string").alias("owner"),
                        F.concat(*(_matches(text, k) for k in range(len(KINDS)))).alias("found"))
    table = shared_table(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    spans = table.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("s"))
    spans = spans.select("row", "repository", "owner", "s.*", F.sha2("s.value", 256).alias("hash"))
    # One row per value, repository and owner before anything is counted, so a value copied everywhere stays small.
    held = spans.groupBy("hash", "repository", "owner").agg(F.lit(1).alias("one"))
    counts = held.groupBy("hash").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    # Joined as a plain table, so that a value which very many texts hold is split over several tasks.
    counts = shared_table(counts, "secret-owners")
    judged = spans.join(counts, "hash").select("row", F.struct(
        "start", "kind", "end", "value", "owners", "repositories", (F.col("owners") < example_owners).alias("live")).alias("s"))
    by_row = judged.groupBy("row").agg(F.sort_array(F.collect_list("s")).alias("spans"))
    last = len(KINDS) - 1

    def listed(s: Column) -> Column:
        covered = F.exists("spans", lambda o: (o["kind"] < last) & (o["start"] < s["end"]) & (s["start"] < o["end"]))
        return (s["kind"] < last) | ((s["owners"] <= 1) & ~covered)

    by_row = by_row.withColumn("spans", F.filter("spans", listed))
    empty = F.array().cast(by_row.schema["spans"].dataType)
    return (table.drop("repository", "owner", "found").join(by_row, "row", "left")
            .withColumn("spans", F.coalesce("spans", empty)))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text, one row per row of ``find_secrets``.

    A span is written kind:start:end. ``base_sha256`` covers the spans that the
    patterns report by themselves, ``spans`` lists all.
    """
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{KINDS[number][0]}")

    return found.select("doc_id", count(0), count(1), count(2), F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
                        count(3), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def mask_secrets(docs: DataFrame, repository: Column, owner: Column, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``mask``; widely copied examples stay.

    Rows without one are unchanged. Spans that overlap are masked once. Each row
    is masked by its own text's spans, also where a ``doc_id`` is missing or repeated.
    """
    holds = F.coalesce(reduce(Column.__or__, (F.col("text").cast("string").rlike(pattern) for _, pattern, _, _ in KINDS)), F.lit(False))
    # Only texts that hold a candidate are compared and shuffled; the others pass by.
    return _masked(docs.where(holds), repository, owner, mask).union(docs.where(~holds))


def _masked(docs: DataFrame, repository: Column, owner: Column, mask: str) -> DataFrame:
    text = docs["text"]
    # Equal texts have equal spans, so the text's hash tells which places are a row's own; the doc_id spreads copies.
    doc_id, text_hash = docs["doc_id"].cast("long"), F.sha2(text.cast("string").cast("binary"), 256)
    found = _judged(docs, [doc_id.alias("masked_id"), text_hash.alias("masked_hash")], repository, owner, EXAMPLE_OWNERS)
    live = F.filter("spans", lambda s: s["live"])
    # The value ends where its span does; what names it stays.
    values = F.transform(live, lambda s: F.struct((s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end")))
    places = (found.where(F.size(live) > 0).groupBy("masked_id", "masked_hash")
              .agg(F.first(F.array_sort(values)).alias("places")))

    def step(state: Column, span: Column) -> Column:
        gap = text.substr((state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["out"], gap, F.when(span["start"] >= state["at"], mask).otherwise("")).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(places["places"], start, step, lambda s: F.concat(
        s["out"], text.substr((s["at"] + 1).cast("int"), F.length(text))))
    joined = docs.join(places, doc_id.eqNullSafe(places["masked_id"]) & (text_hash == places["masked_hash"]), "left")
    new_text = F.when(places["places"].isNull(), text).otherwise(masked).alias("text")
    return joined.select(*(new_text if c == "text" else docs[c] for c in docs.columns))
