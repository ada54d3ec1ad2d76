"""When open charges will be paid.

Time to payment is learnt from every charge that was seen open by a given day,
those still open included: an open charge says that it was not paid at any age up
to now. Leaving it out would make payment look faster and more certain than it
is. So would counting a charge before it was first seen open: many charges reach
the extracts only once they are paid, and say nothing about open ones.

The curve is a life table. For every age in days it has the share of the charges
known to be open at that age that were paid on that day; summed up this is the
cumulative hazard H. Payors pay at their own pace, so each has a factor: its
payments over the number expected from H, drawn towards 1 for payors with few
payments. An open charge of age a is then paid within the next n days with
probability 1 - exp(-factor * (H(a + n) - H(a))).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcycle.functions.dates import date_lit, parse_date
from revcycle.functions.money import MONEY, money
from revcycle.operators.history import collapse_keyed
from revcycle.operators.joins import broadcast_if_small
from revcycle.plans import entities as E
from revcycle.sources.scans import scan_table

AS_OF = _dt.date(2024, 9, 30)
HORIZON_DAYS = 90
# Payments that every payor is credited with at the common pace.
PRIOR_PAYMENTS = 20.0
# Ages beyond this many days count as this many.
LONGEST_DAYS = 3650


def known_charges(transactions: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Clean billing lines as they stood on ``as_of``, with ``seen_open``, the
    day when an extract first had them without a payment. Raw rows modified
    later, or at an unreadable date, are not known yet."""
    spec = E.TRANSACTIONS_HISTORY
    known = E.conform_transactions(transactions.filter(parse_date("ModifiedDate") <= date_lit(as_of)))
    opened = (known.filter("TransactionID IS NOT NULL AND PaidDate IS NULL")
              .groupBy("TransactionID").agg(F.min("SRC_ModifiedDate").alias("seen_open")))
    return collapse_keyed(known, spec).filter(~F.col("is_quarantined")).join(opened, "TransactionID", "left")


def with_exposure(charges: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Adds ``paid`` and two ages in days since the service: ``entry``, when the
    charge was first seen open, and ``age``, when it was paid or, while open, on
    ``as_of``. Charges without a service date have no age and are left out."""
    def days(until):
        return F.greatest(F.lit(0), F.least(F.datediff(until, F.col("ServiceDate")), F.lit(LONGEST_DAYS)))

    return (charges.filter(F.col("ServiceDate").isNotNull())
            .withColumn("paid", F.col("PaidDate").isNotNull())
            .withColumn("entry", days(F.col("seen_open")))
            .withColumn("age", days(F.coalesce("PaidDate", date_lit(as_of)))))


def observed_open(exposed: DataFrame) -> DataFrame:
    """Charges that were seen open for at least a day."""
    return exposed.filter("seen_open IS NOT NULL AND entry < age")


def payment_curve(exposed: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``age`` in days, the cumulative ``hazard`` of payment up to that age and
    ``ahead``, what the next ``horizon`` days add. One row per day up to the
    greatest age, so its size does not depend on the number of charges."""
    moves = F.explode(F.array(F.struct(F.col("entry").alias("age"), F.lit(1).alias("change"), F.lit(0).alias("paid")),
                              F.struct("age", F.lit(-1).alias("change"), F.col("paid").cast("int").alias("paid"))))
    counts = (observed_open(exposed).select(moves.alias("m")).groupBy("m.age")
              .agg(F.sum("m.change").alias("change"), F.sum("m.paid").alias("payments")))
    days = exposed.sparkSession.range(LONGEST_DAYS + horizon + 1).select(F.col("id").cast("int").alias("age"))
    in_order = Window.orderBy("age")
    open_ = F.sum(F.coalesce("change", F.lit(0))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    share = F.when(open_ > 0, F.coalesce("payments", F.lit(0)) / open_).otherwise(0.0)
    curve = days.join(F.broadcast(counts), "age", "left").select("age", share.alias("share"))
    curve = curve.select("age", F.sum("share").over(in_order).alias("hazard"))
    return curve.withColumn("ahead", F.lead("hazard", horizon).over(in_order) - F.col("hazard")).filter(F.col("age") <= LONGEST_DAYS)


def payor_pace(exposed: DataFrame, curve: DataFrame, prior: float = PRIOR_PAYMENTS) -> DataFrame:
    """``PayorID`` and its ``pace``: payments received over payments expected
    while its charges were open."""
    before = curve.select(F.col("age").alias("entry"), F.col("hazard").alias("before"))
    return (observed_open(exposed).filter(F.col("PayorID").isNotNull())
            .join(F.broadcast(curve), "age").join(F.broadcast(before), "entry").groupBy("PayorID")
            .agg(((F.count_if("paid") + prior) / (F.sum(F.col("hazard") - F.col("before")) + prior)).alias("pace")))


def payment_forecast(transactions: DataFrame, as_of: _dt.date = AS_OF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Every open charge known on ``as_of`` with its ``outstanding`` amount and
    ``p_paid``, the chance that it is paid in the following ``horizon`` days."""
    exposed = with_exposure(known_charges(transactions, as_of), as_of)
    curve = payment_curve(exposed, horizon)
    pace = broadcast_if_small(payor_pace(exposed, curve))
    chance = 1 - F.exp(-F.coalesce("pace", F.lit(1.0)) * F.col("ahead"))
    return (exposed.filter(~F.col("paid")).join(F.broadcast(curve), "age").join(pace, "PayorID", "left")
            .select("TransactionID", (money("Amount") - money("PaidAmount")).cast(MONEY).alias("outstanding"), chance.alias("p_paid")))


def receivable_payment_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each charge open on 2024-09-30 is to be paid within 90 days."""
    return payment_forecast(scan_table(spark, source_dir, "transactions"))
