"""Sketches of many groups."""

from __future__ import annotations

from starloader.plans import sketches


def test_sketches_are_not_shuffled(spark, tiny):
    """Otherwise each task would hold a sketch of every film."""
    plan = sketches.approx_distinct_renters_per_film(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    final = plan.index("functions=[approx_count_distinct")
    partial = plan.index("partial_approx_count_distinct")
    assert "Exchange" not in plan[final:partial] and "Exchange" in plan[partial:]
