"""Every job with a reference statement gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from pawlytics import jobs
from pawlytics.plans import reference_sql as ref

from oracle import assert_same

NAMES = sorted(
    n[: -len("_SQL")].lower() for n in dir(ref) if n.endswith("_SQL") and hasattr(jobs, n[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("name", NAMES)
def test_small_sample(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same(df, small_dir, getattr(ref, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, odd_dir, getattr(ref, name.upper() + "_SQL"))
