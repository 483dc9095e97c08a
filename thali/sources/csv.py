"""Headed CSV export and import of star tables that read back to equal values.

Written fields are quoted only where needed (a delimiter, a quote, a line break,
or an empty string), quotes are doubled inside quoted fields, and a NULL is an empty
unquoted field, so NULL and the empty string stay apart. Spaces are never
trimmed. Timestamps carry microseconds and an explicit UTC offset. As a field may
hold line breaks, one task reads a whole file; tables are written in files of
bounded length, so that many tasks can read them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali import schema as S

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Parser-level marker that never occurs in text: an unquoted empty field is
# parsed to it and then read as NULL, while a quoted empty field stays "".
_NO_TEXT = "\u0000"

ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    "maxRecordsPerFile": ROWS_PER_FILE,
    "header": True, "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "emptyValue": '""', "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": True, "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "nullValue": _NO_TEXT, "emptyValue": "", "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST", "encoding": "UTF-8", "multiLine": True,
    # Parse every field even if few are read, and hold the header against the schema.
    "columnPruning": False, "enforceSchema": False,
}


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS, lineSep=line_sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; a malformed line or header fails any query.

    Line ends may be LF or CRLF.
    """
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    # Spark converts only the fields that a query uses. This condition always holds and uses all of them.
    return df.where(F.size(F.array(*(F.col(f"`{c}`").cast("string") for c in df.columns))) == len(df.columns))


def export_star(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write every table to ``<out_dir>/<name>`` as CSV."""
    for name, df in tables.items():
        write_csv(df, os.path.join(out_dir, name))


def import_star(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """Read the five star tables back from ``<csv_dir>/<name>`` with their declared schemas."""
    return {name: read_csv(spark, os.path.join(csv_dir, name), schema) for name, schema in S.STAR_TABLES.items()}
