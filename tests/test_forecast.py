"""The payment forecast: its curve against a plain life table, and its ranking
and total against what was paid later."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from revcycle.plans import forecast
from revcycle.plans import silver as S

AS_OF = forecast.AS_OF


def test_curve_equals_a_plain_life_table(spark, sf0001):
    exposed = forecast.with_exposure(forecast.known_charges(spark.read.parquet(f"{sf0001}/transactions.parquet")))
    rows = [r for r in exposed.select("seen_open", "entry", "age", "paid").collect() if r.seen_open and r.entry < r.age]
    hazard, total = [], 0.0
    for day in range(500):
        at_risk = sum(r.entry < day <= r.age for r in rows)
        total += sum(r.paid and r.age == day for r in rows) / at_risk if at_risk else 0
        hazard.append(total)
    curve = {r.age: r for r in forecast.payment_curve(exposed).collect()}
    assert len(curve) == forecast.LONGEST_DAYS + 1
    assert all(abs(curve[d].hazard - hazard[d]) < 1e-9 for d in range(500))
    assert all(abs(curve[d].ahead - (hazard[d + 90] - hazard[d])) < 1e-9 for d in range(400))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_ranks_and_counts_later_payments(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    found = forecast.receivable_payment_forecast(spark, source).collect()
    assert all(0 <= r.p_paid <= 1 for r in found) and len({r.TransactionID for r in found}) == len(found)
    end = AS_OF + dt.timedelta(days=90)
    paid = {r.TransactionID for r in S.silver_transactions(spark, source).filter("TransactionID IS NOT NULL AND PaidDate IS NOT NULL").collect()
            if AS_OF < r.PaidDate <= end}
    ranked = defaultdict(lambda: [0, 0])
    for r in found:
        ranked[r.p_paid][r.TransactionID in paid] += 1
    below = won = 0
    for _, (unpaid, later) in sorted(ranked.items()):
        won += later * (below + unpaid / 2)
        below += unpaid
    positives = len(found) - below
    assert positives >= 100 and won / (positives * below) >= 0.9
    if positives >= 1000:
        assert abs(sum(r.p_paid for r in found) - positives) <= 0.15 * positives


def test_later_rows_are_not_known(spark, sf0001):
    """Changing everything that was recorded after the day changes no forecast."""
    raw = spark.read.parquet(f"{sf0001}/transactions.parquet")
    known = raw.filter(forecast.parse_date("ModifiedDate") <= AS_OF)
    assert sorted(map(tuple, forecast.payment_forecast(raw).collect())) == sorted(map(tuple, forecast.payment_forecast(known).collect()))
    assert forecast.payment_forecast(raw.limit(0)).count() == 0
