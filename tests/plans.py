"""Helpers for capturing the physical plans Spark executes, including staging and table writes."""

import uuid
from contextlib import contextmanager


def get_plans_by_description(spark, n_latest=None):
    """Return the physical plans of the actions run so far, grouped by job description."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = {}
    for index in range(executions.size())[::-1][:n_latest]:
        execution = executions.apply(index)
        plans.setdefault(execution.description(), []).append(
            execution.physicalPlanDescription()
        )
    return plans


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the plan of each action run in the block."""
    description, plans = uuid.uuid4().hex, []
    spark.sparkContext.setJobDescription(description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    plans += get_plans_by_description(spark, n_latest=200)[description]
