"""Bootstrap and normal intervals for mean prices."""

from __future__ import annotations

import math

import pytest
from ticketflow.plans import jobs


def test_peak_interval_counts_and_means_match_the_peak_report(spark, sf001):
    boot = {(r[0], r[1]): (r.journeys, round(r.avg_price, 9)) for r in jobs.price_refund_interval_peak(spark, sf001).collect()}
    exact = {(r[0], r[1]): (r.journeys, round(r.avg_price, 9)) for r in jobs.price_by_refund_status_peak(spark, sf001).collect()}
    assert boot == exact
