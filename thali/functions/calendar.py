"""Calendar attributes of a parsed order date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def parse_date(text="order_date", fmt: str = DATE_FORMAT) -> Column:
    """Parse a text date strictly: an unparsable value stops the job, in ANSI mode or not."""
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.to_date(t, fmt)
    bad = F.raise_error(F.concat(F.lit("not a date: "), t)).cast("date")
    return F.when(parsed.isNotNull() | t.isNull(), parsed).otherwise(bad)


def month_name(d) -> Column:
    """English three-letter month name, capitalised (Jan .. Dec)."""
    return F.date_format(d, "MMM")


def day_name(d) -> Column:
    """Full English weekday name (Monday .. Sunday)."""
    return F.date_format(d, "EEEE")


def is_weekend(d) -> Column:
    """True on Saturday and Sunday; ``weekday`` counts Monday as 0."""
    return F.weekday(d) >= 5


def calendar_columns(d="order_date") -> dict[str, Column]:
    """The five calendar attributes added to the date dimension, by name."""
    c = F.col(d) if isinstance(d, str) else d
    return {
        "year": F.year(c),
        "month": F.month(c),
        "month_name": month_name(c),
        "day_of_week": day_name(c),
        "is_weekend": is_weekend(c),
    }
