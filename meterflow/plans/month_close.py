"""Month close: bill every billable meter for every month, write the invoices (partitioned
by year and month) and their documents, check counter continuity, and report fleet totals
per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.billing import CYCLE_KEY, Billing
from ..operators.quality import month_continuity
from ..runtime import materialize
from ..sources.writers import invoice_documents, write_documents


def metered_cycles(billing: Billing) -> DataFrame:
    """Cycles whose meter has any stamped reading inside the month."""
    from ..operators.billing import assign_tariff_period
    r = billing.readings.filter(F.col("meter_id").isNotNull()).select("meter_id", "ts_utc")
    r = assign_tariff_period(r, billing.tz).select("meter_id", F.year("local_ts").alias("year"), F.month("local_ts").alias("month"))
    return r.distinct()


def month_close(billing: Billing, out_dir: str) -> DataFrame:
    inv = materialize(billing.invoices(), f"{out_dir}/invoices", ["year", "month"])
    docs = invoice_documents(inv, billing.energy_by_period(), billing.max_power_by_period(), billing.daily_breakdown())
    write_documents(docs, f"{out_dir}/documents")
    materialize(month_continuity(inv, billing.months[0]), f"{out_dir}/continuity")
    metered = metered_cycles(billing).withColumn("_metered", F.lit(True))
    j = inv.join(metered, CYCLE_KEY, "left")
    out = j.groupBy("year", "month").agg(
        F.count("*").alias("invoices"), F.count_if(F.coalesce("_metered", F.lit(False))).alias("metered"),
        F.sum("total_energy_from_periods_kwh").alias("period_kwh"), F.sum("energy_cost_total").alias("energy_cost"),
        F.sum("invoice_total").alias("invoice_total"))
    months = inv.sparkSession.createDataFrame(billing.months, "year int, month int")
    out = months.join(out, ["year", "month"], "left")
    return out.select("year", "month", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
                      F.coalesce("metered", F.lit(0)).cast("bigint").alias("metered"),
                      F.coalesce("period_kwh", F.lit(0)).cast("decimal(20,3)").alias("period_kwh"),
                      F.coalesce("energy_cost", F.lit(0)).cast("decimal(18,2)").alias("energy_cost"),
                      F.coalesce("invoice_total", F.lit(0)).cast("decimal(18,2)").alias("invoice_total"))
