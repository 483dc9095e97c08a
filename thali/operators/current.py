"""Reducing landed order rows to the current version of each order.

Order rows are delivered at least once and corrected later: one order_id can
land several times, and the row with the greatest ``ingested_at`` is the
current one. Rows equal in order_id and ingested_at are identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_KEY = "order_id"
VERSION = "ingested_at"


def current_orders(fact: DataFrame, key: str = ORDER_KEY, version: str = VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns unchanged.

    The rows of a key are sorted by version and the last one stays. Most orders
    land once, so hash tables would hold nearly all rows, twice and each column
    with its version; a sort takes less memory, can move to disk, and shuffles
    the rows as they are. Catalyst drops every column a report does not read.
    The shuffle is on the order id, which has at most a handful of rows per key.
    """
    arrival = Window.partitionBy(key).orderBy(version)
    return (fact.withColumn("_has_next", F.lead(F.lit(True)).over(arrival))
            .where("_has_next is null").select(*fact.columns))
