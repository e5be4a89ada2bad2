"""Physical-plan properties of the main jobs."""

import os

from homestat.plans import curated, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def test_no_python_udfs_and_pruned_scans(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(reports.top_regions_by_demand(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    rows = curated.market_rows(spark, data_dir, ("sales_volume",))
    scan = next(n for n in _nodes(rows._jdf.queryExecution().sparkPlan()) if "requiredSchema" in dir(n))
    read = set(scan.requiredSchema().fieldNames())
    assert {"region", "sales_volume"} < read and not read & {"notes", "inventory", "avg_rent"}


def test_fact_windows_are_partitioned(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(curated.market_rows(spark, data_dir))
    assert "SinglePartition" not in plan


def test_ratios_are_computed_on_reading_and_not_stored(spark, data_root, monkeypatch):
    stored = []
    monkeypatch.setattr(curated, "materialize", lambda df, *_: stored.extend(df.columns) or df)
    fact = curated.curated_fact(spark, f"{data_root}/sf0.001")
    ratios = {"affordability_index", "months_of_supply", "rent_yield"}
    assert "avg_price" in stored and not ratios & {*stored} and ratios <= {*fact.columns}
