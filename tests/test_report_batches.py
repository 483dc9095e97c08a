"""Reports give the same rows from shared sums as from single orders."""

from __future__ import annotations

import pytest

from thali.operators.current import current_orders
from thali.operators.sales import measures_by
from thali.plans import pipelines as PL
from thali.sources.star import load_star


@pytest.mark.parametrize("name", sorted(PL.SUMMED_BY))
def test_report_from_shared_sums(spark, sf001_dir, name):
    star = load_star(spark, sf001_dir)
    orders = current_orders(star.fact_orders)
    build = (PL.EDA_REPORTS | PL.SQL_REPORTS)[name]
    summed, plain = build(measures_by(orders, PL.SUMMED_BY[name]), star), build(orders, star)
    assert summed.dtypes == plain.dtypes
    found = sorted(map(str, summed.collect()))
    assert found and found == sorted(map(str, plain.collect()))
