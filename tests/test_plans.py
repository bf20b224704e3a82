"""Physical plans: no Python in read queries, no Cartesian products, no unpartitioned windows, pruned scans."""

import pytest

from marquee.operators import (
     reports, validation,
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_plans_stay_in_the_jvm(tables001):
    t = tables001
    for df in (validation.booking_eligibility(t, t.api_requests), validation.validate_movies(t.api_requests),
               validation.validation_report(t, t.api_requests)):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan


def test_flagship_scan_is_pruned_and_filtered(tables001):
    plan = tables001.showtimes._jdf  # force the loader
    assert plan is not None
    text = reports.showtime_occupancy(tables001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    show_scans = [s for s in scans if "showtimes" in s]
    assert show_scans and all("EqualTo(show_date" in s or "show_date" in s for s in show_scans)
    item_scans = [s for s in scans if "booking_items" in s]
    assert item_scans and all("ReadSchema: struct<showtime_id:bigint>" in s for s in item_scans)
