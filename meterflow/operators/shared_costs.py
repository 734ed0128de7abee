"""Invoices that share site-level costs among the meters billed in a month.

The site pays, per month, for power above what it has contracted in each tariff period, and
fixed capacity and admin costs.  Excess charges are shared by each meter's energy in that
period, fixed costs equally.  Shares are exact decimals; cents are balanced per cost line by
the largest remainder method, so the meters' shares add up to the site's total to the cent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.decimals import KW, dec, multiplier
from ..functions.tariff import PERIODS
from ..runtime import materialize
from .billing import CYCLE_KEY, PRICE, Billing, Month, assign_tariff_period, months_span_utc
from .ordering import close_gaps, in_global_order

MONEY = "decimal(18,2)"
SHARE = "decimal(38,10)"
LINE = ["year", "month", "line"]


def site_cost_lines(readings: DataFrame, meters: DataFrame, site_meter_id: int, site_costs: DataFrame, months: Sequence[Month], tz: str) -> DataFrame:
    """``year, month, line, total``: what the site pays each month for every period (its meter's peak
    power above the contracted one, priced per kW) and for capacity and admin.  A month that
    ``site_costs`` lacks has no lines."""
    first, end = months_span_utc(months, tz)
    site = meters.filter(F.col("id") == site_meter_id).select(F.col("id").alias("meter_id"), multiplier("multiplier").alias("mult"))
    r = readings.filter((F.col("meter_id") == site_meter_id) & (F.col("ts_utc") >= first) & (F.col("ts_utc") < end)).join(F.broadcast(site), "meter_id")
    r = assign_tariff_period(r, tz)
    peak = r.groupBy(F.year("local_ts").alias("year"), F.month("local_ts").alias("month"), F.col("period").alias("line")).agg(
        F.max(dec("power_kw", KW) * F.col("mult")).alias("peak"))
    terms = [F.struct(F.lit(p).alias("line"), dec(f"{p.lower()}_contracted_kw", KW).alias("contracted"), dec(f"{p.lower()}_excess_price", PRICE).alias("price"),
                      F.lit(None).cast(MONEY).alias("fixed")) for p in PERIODS]
    terms += [F.struct(F.lit(c).alias("line"), F.lit(None).cast(KW).alias("contracted"), F.lit(None).cast(PRICE).alias("price"), dec(f"{c}_cost", MONEY).alias("fixed"))
              for c in ("capacity", "admin")]
    lines = site_costs.dropDuplicates(["year", "month"]).select("year", "month", F.inline(F.array(*terms))).join(peak, LINE, "left")
    excess = F.round(F.greatest(F.col("peak") - F.col("contracted"), F.lit(0)) * F.col("price"), 2)
    return lines.select(*LINE, F.coalesce("fixed", excess, F.lit(0)).cast(MONEY).alias("total"))


def share_out(weights: DataFrame, totals: DataFrame, folder: str) -> DataFrame:
    """``weights`` (``meter_id, year, month, line, w``) with the meter's ``share`` of the line's total:
    in proportion to the weights, or equally if all are 0.

    Shares are rounded down to cents; what is left goes, a cent each, to the largest fractions
    (equal ones by meter id).  Rows are ordered across tasks and counted, so no task holds all
    meters of a month.  The order is written under ``folder``."""
    sums = weights.groupBy(*LINE).agg(F.sum("w").alias("_all"), F.count("*").alias("_n"))
    lines = F.broadcast(totals.join(sums, LINE))      # at most eight rows for each month
    part = F.when(F.col("_all") > 0, F.col("total") * F.col("w") / F.col("_all")).otherwise(F.col("total") / F.col("_n")).cast(SHARE) * 100
    j = weights.join(lines, LINE, "left").withColumn("_part", F.coalesce(part, F.lit(0)))
    j = j.withColumn("_cents", F.floor("_part")).withColumn("_after", F.col("_cents") - F.col("_part"))
    j = close_gaps(materialize(in_global_order(j, [*LINE, "_after", "meter_id"]), f"{folder}/shares"))
    left = j.groupBy(*LINE).agg(F.min("place").alias("_first"), (F.max(F.col("total") * 100) - F.sum("_cents")).alias("_left"))
    j = j.join(F.broadcast(left), LINE)
    more = F.when(F.col("place") - F.col("_first") < F.col("_left"), F.lit(1)).otherwise(F.lit(0))
    return j.select(*weights.columns, ((F.col("_cents") + more) / 100).cast(MONEY).alias("share"))


LINES = [*PERIODS, "capacity", "admin"]


def shared_cost_invoices(billing: Billing, cost_lines: DataFrame, folder: str) -> DataFrame:
    """Per billable meter and month: period energy and its cost, the meter's share of the site's
    excess charges and of its capacity and admin costs, and the total.  In a month without
    ``cost_lines`` nothing is shared and ``site_costs_known`` is false."""
    key = CYCLE_KEY
    mon = billing.cycles.select(*key).join(billing.monthly, key, "left")
    for p in PERIODS:
        mon = mon.withColumn(p.lower(), F.coalesce(F.col(p.lower()), F.lit(0)).cast(SHARE))
    weights = mon.select(*key, F.inline(F.array(
        *[F.struct(F.lit(p).alias("line"), F.col(p.lower()).alias("w")) for p in PERIODS],
        *[F.struct(F.lit(c).alias("line"), F.lit(1).cast(SHARE).alias("w")) for c in ["capacity", "admin"]])))
    j = share_out(weights, cost_lines, folder)
    wide = j.groupBy(*key).agg(*[F.sum(F.when(F.col("line") == ln, F.col("share"))).alias(f"_s_{ln}") for ln in LINES])
    charges = billing.charges().select(*key, "energy_cost_total")
    known = cost_lines.select("year", "month", F.lit(True).alias("_known")).distinct()
    out = mon.join(wide, key).join(charges, key, "left").join(F.broadcast(known), ["year", "month"], "left")
    excess_total = sum((F.col(f"_s_{p}") for p in PERIODS[1:]), F.col("_s_P1"))
    energy = sum((F.col(p.lower()) for p in PERIODS[1:]), F.col("p1"))
    total = F.col("energy_cost_total") + excess_total + F.col("_s_capacity") + F.col("_s_admin")
    return out.select(
        *key, *[F.round(p.lower(), 3).cast("decimal(20,3)").alias(f"{p.lower()}_kwh") for p in PERIODS],
        F.round(energy, 3).cast("decimal(20,3)").alias("energy_kwh"), F.col("energy_cost_total").alias("energy_eur"),
        *[F.col(f"_s_{p}").cast(MONEY).alias(f"{p.lower()}_excess_eur") for p in PERIODS],
        excess_total.cast(MONEY).alias("excess_eur"), F.col("_s_capacity").cast(MONEY).alias("capacity_eur"),
        F.col("_s_admin").cast(MONEY).alias("admin_eur"), total.cast(MONEY).alias("total_eur"),
        F.coalesce("_known", F.lit(False)).alias("site_costs_known"))
