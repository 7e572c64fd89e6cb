"""Cohort retention and the churn trend against direct counting, on generated subscriptions.

Subscriptions are made up by hypothesis: starts and ends inside and outside
the calendar, ends before starts, unparseable or missing dates, and
customers holding several subscriptions.
"""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailpulse.model import TABLE_SCHEMAS
from retailpulse.operators import subscriptions
from tests.fixtures import edge_star

# The fixture calendar runs 2023-01-01 to 2024-03-15, so the spine is 2023-01 to 2024-02.
SPINE = [dt.date(2023 + (m // 12), m % 12 + 1, 1) for m in range(14)]

day = st.dates(min_value=dt.date(2022, 10, 1), max_value=dt.date(2024, 6, 30))
text = st.one_of(day.map(dt.date.isoformat), st.sampled_from([None, "", "N/A", "2023-02-30", "2023-05-05 10:00:00"]))
subscription = st.tuples(st.integers(min_value=1, max_value=6), text, text)


def parse(value):
    if value is None:
        return None
    try:
        return dt.date.fromisoformat(value[:10]) if len(value) in (10, 19) else None
    except ValueError:
        return None


def month(d):
    return dt.date(d.year, d.month, 1)


def month_end(m):
    return dt.date(m.year, m.month, calendar.monthrange(m.year, m.month)[1])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(subs=st.lists(subscription, min_size=0, max_size=25))
def test_cohorts_and_churn_trend_match_direct_counts(spark, subs):
    rows = [(i, cust, 9001, start, end) for i, (cust, start, end) in enumerate(subs)]
    star = edge_star(spark).replace(fact_subscriptions=spark.createDataFrame(rows, TABLE_SCHEMAS["fact_subscriptions"]))
    parsed = [(cust, parse(start), parse(end)) for cust, start, end in subs]

    cohorts = {}
    for _, s, e in parsed:
        if s is not None:
            cohorts.setdefault(month(s), []).append(e)
    expected = {}
    for c, ends in cohorts.items():
        for m in SPINE:
            kept = sum(1 for e in ends if c <= m and (e is None or month(e) >= m))
            expected[(c, m)] = (kept, len(ends))
    got = {(r.Cohort, r.Month): (r.Retained, r.CohortSize) for r in subscriptions.cohort_retention(star).collect()}
    assert got == expected

    trend = {r.AsOf: (r.Active, r.New, r.Churned) for r in subscriptions.churn_rate_monthly(star).collect()}
    for m in SPINE:
        e = month_end(m)
        active = {c for c, s, end in parsed if s is not None and s <= e and (end is None or end >= e)}
        new = {c for c, s, _ in parsed if s is not None and month(s) == m}
        churned = {c for c, _, end in parsed if end is not None and month(end) == m}
        assert trend[e] == (len(active), len(new), len(churned)), e
