"""Feed profiles, on rows made up for the test."""

from salesflow.plans import feeds


def test_large_feeds_are_dealt_to_more_tasks(spark, monkeypatch):
    feed = spark.range(90).coalesce(1).selectExpr("id as line_no", "cast(id % 30 as string) as customer_id")
    whole = feeds.feed_profile({"customers": feed}).collect()
    monkeypatch.setattr(feeds, "_PROFILED_ROWS", 20)
    dealt = feeds.feed_profile({"customers": feed})
    assert dealt.collect() == whole and whole[0]["distinct_values"] == 30
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
