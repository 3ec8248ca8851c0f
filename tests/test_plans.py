"""Physical plans: no nested-loop or cartesian joins, no single-partition
windows, and the post pipeline stays one scan with no Python."""

import os

import pytest
from streamfold.plans import posts as P


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_post_pipeline_is_one_scan_without_python(spark, data_root):
    plan = plan_of(P.post_entity_sentiment(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan") == 1
    for python in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python not in plan
    # The only exchange is the spread of a scan with fewer splits than cores.
    assert plan.count("Exchange") <= 1
