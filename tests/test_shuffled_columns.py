"""Sales are shuffled once, and only with the fields that a report uses, so tasks need little memory."""

from __future__ import annotations

import pytest

from ticketflow.operators import cleaning, journey_totals, quality
from ticketflow.plans import jobs
from ticketflow.sources.tables import read_ticket_sales

REPORTS = [
    jobs.refund_share,
    jobs.refund_share_by_period,
    jobs.ticket_type_counts,
    jobs.upload_kpis,
    jobs.booking_curve,
    jobs.busiest_routes,
    jobs.price_by_refund_status,
    jobs.price_by_ticket_railcard,
    jobs.price_mean_interval,
    jobs.price_mean_normal_interval,
]


def aggregates(df):
    """The lines of the optimized plan that say what is grouped."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate [" in line]


def held_before_the_shuffle(df):
    """The steps below the only shuffle that keep all rows of a task in memory."""
    above, below = df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    return [line for line in below.splitlines() if "Aggregate" in line or "Sort" in line]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_reports_group_sales_without_unused_fields(spark, sf001, report):
    found = aggregates(report(spark, sf001))
    assert found and not any("time_of_purchase" in line or "payment_method" in line for line in found)


def test_digest_tells_rows_apart(spark):
    # Made-up rows whose joined texts are equal although their fields differ.
    rows = [("a", "b1:c"), ("a1:b", "c"), ("ab", None), (None, "ab"), ("ab", ""), ("", "ab"), ("-", None), (None, "-"), (None, None)]
    table = spark.createDataFrame(rows + rows, "x string, y string")
    found = cleaning.deduplicate(table, by_digest=True)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)
    assert found.columns == ["x", "y"]


def test_distinct_positions_carry_fields_as_one_value(spark, sf001):
    (grouped,) = aggregates(quality.distinct_positions(read_ticket_sales(spark, sf001)))
    assert grouped.count("first(") == 1


def test_new_sales_are_not_shuffled_before_they_meet_known_ones(spark, sf001):
    assert not aggregates(journey_totals._sales(read_ticket_sales(spark, sf001)))


@pytest.mark.parametrize("by_digest", [True, False])
def test_copies_are_removed_after_the_shuffle_only(spark, sf001, by_digest):
    sales = cleaning.drop_identifiers(read_ticket_sales(spark, sf001))
    assert not held_before_the_shuffle(cleaning.deduplicate(sales, by_digest))
