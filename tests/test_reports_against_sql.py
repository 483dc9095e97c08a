"""Every report with reference SQL returns what DuckDB returns for that SQL: columns, types, rows and any order it states."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, column_types, data_root, duck
from thali.plans import jobs
from thali.plans.reference_sql import available, reference_sql

# Report name -> job function, where the two names differ.
JOB_FOR = {"validation_quarantine": "validation_quarantine"}


def _dirs() -> list[str]:
    root = data_root()
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, name):
    job = getattr(jobs, JOB_FOR.get(name, name))
    for star_dir in _dirs():
        sql, got = reference_sql(name), job(spark, star_dir)
        assert [t for _, t in got.dtypes] == column_types(star_dir, sql)
        assert_same(got.toPandas(), duck(star_dir, sql), in_order="\nORDER BY" in sql)
