"""Invoices kept beside the reading store and renewed where new readings change them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import DEFAULT_TZ
from ..operators.billing import CYCLE_KEY, Billing, Month, counted_energy, join_ends, month_ends, renew_counted_energy
from .ingest import sync_store
from .store import Store

COMPARED = {"total_energy_from_periods_kwh": "kwh", "current_month_end_reading_kwh": "end_kwh", "invoice_total": "total"}


def _bill_all(store: Store, meters: DataFrame, prices: DataFrame, months: Sequence[Month], tz: str, batch: str) -> None:
    stored = store.readings(before=batch)
    ends = store.write_table("month_ends", month_ends(stored, tz), batch)
    counted = store.write_table("counted_energy", counted_energy(stored, ends, tz), batch)
    store.write_table("invoices", Billing(stored, meters, prices, months, tz, ends=ends, counted=counted).invoices(), batch)


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Invoices of ``new`` that differ from ``old``, and the amount to charge or, below 0, to credit."""
    named = lambda rows, name: rows.select(*CYCLE_KEY, *[F.col(c).alias(f"{name}_{short}") for c, short in COMPARED.items()])
    both = named(new, "new").join(named(old, "old"), CYCLE_KEY, "left")
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in COMPARED.values()]
    difference = (F.coalesce("new_total", F.lit(0)) - F.coalesce("old_total", F.lit(0))).cast("decimal(18,2)")
    return both.filter(~(same[0] & same[1] & same[2])).select(
        *CYCLE_KEY, "old_kwh", "new_kwh", "old_end_kwh", "new_end_kwh", "old_total", "new_total", difference.alias("difference"))


def renew_invoices(store: Store, lines: DataFrame, payloads: DataFrame, meters: DataFrame, prices: DataFrame, months: Sequence[Month], batch: str,
                   tz: str = DEFAULT_TZ) -> DataFrame:
    """Bring the store up to date from every source and renew the saved invoices of ``months`` that
    this touches.  Returns each changed invoice with its old and new figures.

    The first run bills everything.  Later runs bill the meters with new counters, from the
    first month that one of them touches on, as a month's last counter is the next one's base.
    Month ends and energy are saved, and only months with new counters and the next are counted again."""
    if not store.latest("counted_energy"):
        with store.batch(f"{batch}-first-invoices") as first:
            _bill_all(store, meters, prices, months, tz, first)
    sync_store(store, lines, payloads, meters, batch)
    with store.batch(f"{batch}-renewed-invoices") as now:
        last = store.latest("invoices", before=now)
        saved, ends, counted = (store.written_table(t, last) for t in ("invoices", "month_ends", "counted_energy"))
        fresh = store.write_table("fresh_month_ends", month_ends(store.readings_since(last, now), tz), now)
        ends = store.write_table("month_ends", join_ends(ends, fresh), now)
        counted = store.write_table("counted_energy", renew_counted_energy(counted, store.readings(before=now), ends, fresh, tz), now)
        touched = fresh.join(meters.select(F.col("id").alias("meter_id")), "meter_id", "left_semi")
        start = touched.agg(F.min(F.struct("year", "month"))).first()[0]
        since = [m for m in months if start and m >= tuple(start)]
        if since:
            owners = touched.select("meter_id").distinct()
            billed = meters.join(owners.withColumnRenamed("meter_id", "id"), "id", "left_semi").select(*meters.columns)
            bills = Billing(store.readings(before=now), billed, prices, since, tz, ends=ends, counted=counted)
            renewed = store.write_table("renewed_invoices", bills.invoices(), now)
        else:
            renewed = saved.limit(0)
        changes = store.write_table("invoice_changes", _changes(saved, renewed), now)
        store.write_table("invoices", saved.join(renewed, CYCLE_KEY, "left_anti").select(*saved.columns).unionByName(renewed), now)
    return changes
