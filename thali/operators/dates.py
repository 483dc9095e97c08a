"""The date dimension, parsed and enriched with calendar attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.calendar import calendar_columns, parse_date


def enrich_dates(dim_date: DataFrame) -> DataFrame:
    """``date_id, order_date (date), year, month, month_name, day_of_week, is_weekend``.

    The text date is parsed strictly, so an unparsable value stops the job.
    """
    parsed = dim_date.select("date_id", parse_date("order_date").alias("order_date"))
    return parsed.withColumns(calendar_columns("order_date"))


def date_lookup(dim_date: DataFrame) -> DataFrame:
    """Enriched dates, marked for broadcast.

    The date dimension holds one row per calendar day of the reporting span and
    does not grow with the order volume, so shipping it to every task is safe
    and keeps the fact side of every date join free of shuffles.
    """
    return F.broadcast(enrich_dates(dim_date))
