"""Physical plans of the indicator and feature jobs: JVM-only, partitioned windows, pruned scans."""

import re

import pytest

from tidemark.plans import features, indicators


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [indicators.indicator_rows, features.feature_matrix])
def test_no_python_and_no_unpartitioned_window(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not re.search(r"EvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(part.strip() for part in windows)


def test_scans_read_only_needed_columns(spark, sf001):
    from tidemark.plans import mentions

    plan = _plan(mentions.aliases(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("asset_type" not in s and "vendor_code" not in s for s in schemas)
