"""Name keys for grouping dimension labels."""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_label(c) -> Column:
    """Case- and trailing-space-insensitive key: Unicode lower case, trailing spaces removed.

    Leading and inner spaces are kept. NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.rtrim(F.lower(col))


def _nfkd_batch(s: pd.Series) -> pd.Series:
    """Unicode compatibility decomposition (NFKD), the one step Spark has no built-in for."""
    return s.map(lambda v: unicodedata.normalize("NFKD", v) if isinstance(v, str) else None)


@functools.cache
def _nfkd():
    # Built on first use: declaring a pandas UDF needs a running session.
    return F.pandas_udf(_nfkd_batch, StringType())


def match_key(c) -> Column:
    """Key under which names match regardless of case, accents, punctuation and spacing.

    NFKD decomposition, then combining marks removed, lower-cased, and every
    character that is not a letter or digit removed. An empty key is NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(_nfkd()(col), r"\p{M}+", "")
    key = F.regexp_replace(F.lower(stripped), r"[^\p{L}\p{N}]+", "")
    return F.when(F.length(key) > 0, key)
