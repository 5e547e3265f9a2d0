"""Cohorts and product pairs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import buying
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn, sql", [(buying.customer_cohort_retention, buying.COHORT_RETENTION_SQL),
                                     (buying.products_bought_together, buying.BOUGHT_TOGETHER_SQL)])
def test_against_reference_sql(spark, root, name, fn, sql):
    folder = os.path.join(root, name)
    assert_same(fn(spark, folder), duck(folder), sql)
