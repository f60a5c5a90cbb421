from __future__ import annotations

from kiln.plans import marts, temperature


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indoor_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(temperature.daily_indoor_mean(spark, sf0001))
    assert "EqualTo(out_in,In)" in plan
    assert "ReadSchema: struct<noted_date:string,temp:double,out_in:string>" in plan


def test_activity_mart_builds_no_join_and_no_python(spark, sf0001):
    plan = _plan(marts.user_activity_plain_mean(spark, sf0001))
    assert "Join" not in plan and "Python" not in plan and "ArrowEval" not in plan
