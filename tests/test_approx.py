"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

from tillwise import jobs
from tillwise.plans import approx, customers, kpis


def test_weekly_distinct_estimates(spark, odd_dir):
    s = jobs.sales(spark, odd_dir)
    exact = {r.week_date: r for r in kpis.weekly_sales(s).collect()}
    est = {r.week_date: r for r in approx.weekly_sales_approx(s).collect()}
    assert set(exact) == set(est)
    for col in ("orders", "customers", "products"):
        errors = []
        for week, e in exact.items():
            a, b = e[col], est[week][col]
            errors.append(0.0 if a == b == 0 else abs(b - a) / a)
        assert max(errors) <= 0.10
        assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)
    for week, e in exact.items():
        assert (e.items, e.revenue) == (est[week].items, est[week].revenue)


def test_spend_quantiles_rank_error(spark, odd_dir):
    spend = customers.customer_spend(jobs.sales(spark, odd_dir))
    values = sorted(r.lifetime for r in spend.collect())
    n = len(values)
    for row in approx.spend_quantiles(spend).collect():
        below = sum(v < row.value for v in values)
        at_most = sum(v <= row.value for v in values)
        assert below <= n * (row.p + 0.01) and at_most >= n * (row.p - 0.01)
        assert row.value in values
