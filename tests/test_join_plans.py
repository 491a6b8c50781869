"""Documents are joined with what is known about runs without being moved."""

from gridmill.plans.runs import RunPlan
from gridmill.plans.state import FinalState
from gridmill.sources.landed import LandedInputs


def test_documents_are_read_where_they_are(spark, sf_small):
    requests = LandedInputs(spark, sf_small).runs
    # A plan over given runs shares no table with other tests.
    plan = RunPlan(LandedInputs(spark, sf_small, runs=requests))
    for rows in (plan.clean_price_rows, FinalState(plan).prices):
        steps = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in steps
        assert "Exchange hashpartitioning" not in steps
        assert rows.count()
