"""Customers over time and event properties on small made-up rows, beside the SQL comparisons."""

from __future__ import annotations

import datetime

from pricebook.operators import book, event_properties, timeline

DAY = datetime.date


def test_cover_gaps_touching_overlapping_and_open(spark):
    rows = [
        ("a1", "a", "2020-01-01", "lapsed", "2020-03-01"),
        ("a2", "a", "2020-03-01", "lapsed", "2020-04-01"),  # starts on the day the other lapses
        ("a3", "a", "2020-03-10", "lapsed", "2020-03-15"),  # within the second
        ("a4", "a", "2020-04-03", "lapsed", "2020-05-01"),
        ("b1", "b", "2020-01-01", "in_force", None),
        ("b2", "b", "2020-02-01", "lapsed", "2020-03-01"),
        ("c1", "c", "2020-01-01", "lapsed", "2020-01-01"),  # covers no day
        ("d1", None, "2020-01-01", "lapsed", "2020-02-01"),
    ]
    policies = spark.createDataFrame(rows, "pol_no string, user_id string, buy string, status string, lapse string").selectExpr(
        "pol_no", "user_id", "cast(buy as timestamp) buy_ts", "status", "cast(lapse as date) elapse_date"
    )
    got = {tuple(r) for r in timeline.customer_cover_gaps(policies).collect()}
    assert got == {("a", DAY(2020, 4, 1), DAY(2020, 4, 2), 2), ("a", DAY(2020, 5, 1), None, None)}


def test_a_group_account_is_reduced_to_days_before_it_is_ordered(spark, small):
    """Windows over a customer see at most one row per day, whatever it holds."""
    from pricebook.sources.tables import Tables

    t = Tables(spark, small)
    review = timeline.claim_review_file(book.policy_clean(t.policy_benefit), t.policy_cover, book.claim_clean(t.claim_info))
    plan = review._jdf.queryExecution().optimizedPlan().toString()
    before_window = plan[plan.index("Window"):].split("\n", 2)[1:]
    assert "Aggregate [user_id" in "".join(before_window)[:400]


def test_properties_of_odd_json(spark):
    """Made-up property texts: text after the object, repeated names, closing brackets inside strings."""
    texts = [
        '{"a": 1}', '{"a": "5", " b ": null}', '{"a": [1], "c": {}}', '{"t": "}]"}', "{}", "[1]", "7", "",
        '{"a": 1} x', '{"a": 1}] x', '{"a": 1},{"a": 2}', '{"a": 1, "a": 2}', '{"a": tru', None,
    ]
    events = spark.createDataFrame([("click", t) for t in texts] + [(None, '{"a": 2.5}'), (None, '{"a": 1}')], "event_type string, props string")
    got = {(r.event_type, r.property, r.value_type): (r.events, r.total) for r in event_properties.event_property_profile(events).collect()}
    assert got == {
        ("click", "a", "number"): (1, 1.0), ("click", "a", "string"): (1, None), ("click", " b ", "null"): (1, None),
        ("click", "a", "array"): (1, None), ("click", "c", "object"): (1, None), ("click", "t", "string"): (1, None),
        ("click", None, "empty"): (1, None), ("click", None, "missing"): (1, None), ("click", None, "invalid"): (8, None),
        (None, "a", "number"): (2, 3.5),
    }
