"""Helpers for running a test module's jobs. Jobs on tiny tables are mostly idle, so several run concurrently."""

import pytest

from rollbook.catalog import jobs
from tests.support import physical_plan

NON_SCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


def _check_plan(df):
    plan = physical_plan(df)
    assert [
        operator for operator in NON_SCALABLE_PLAN_NODES if operator in plan
    ] == [], plan
    return df
