"""Imports into the reading store under the four ingest profiles.

Every import has the same shape: type the batch (profile rules), register unseen gateways,
stamp meters, decide first-wins outcomes against the store and earlier batch rows, then write
outcomes in arrival order, readings and ledgers.  ``ingest_seq`` rises in arrival order across
all batches; rows that are not inserted leave gaps in it.

First-wins needs no join: the store's keys for the time the batch spans are unioned with
the batch, and one window per reading key (tiny partitions, no skew) keeps the earliest,
store rows first.  Outcomes are written before anything is appended, so the returned
results never change when the store grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import close_gaps, in_global_order, number_in_order
from ..operators.readings import (gateway_ids, lowest_meter_by_address, normalize_backfill, normalize_bulk_items,
                                  normalize_readings, normalize_run_items, register_gateways, resolve_meter_by_serial)
from ..sources.landed import backfill_files, readings_files, scan_backfill_csv, scan_readings_csv
from ..sources.payloads import BULK, RUN, bulk_headers, parse_bodies, quarantine, run_headers, scan_run_payloads
from .store import Store

KEY = ["ts_utc", "gateway_id", "_kind", "_kval"]


def _key_cols(df: DataFrame) -> DataFrame:
    unit_known = F.col("unit").isNotNull()
    return df.withColumn("_kind", F.when(unit_known, F.lit("u")).otherwise(F.lit("s"))).withColumn(
        "_kval", F.when(unit_known, F.col("unit").cast("string")).otherwise(F.col("serial") if "serial" in df.columns else F.lit(None)))


def first_wins(accepted: DataFrame, store_keys: DataFrame, order: Sequence[str]) -> DataFrame:
    """``outcome`` inserted/duplicate for accepted batch rows: a key already in the store,
    or held by an earlier batch row, is a duplicate even when the earlier copy failed.
    Readings without a unit are keyed by their serial instead."""
    b = _key_cols(accepted).withColumn("_src", F.lit(1)).withColumn("_day", F.col("ts_utc").cast("date"))
    days = F.broadcast(b.select("_day").distinct())      # one row for each calendar day at most
    s = store_keys.filter(F.col("gateway_id").isNotNull() & (F.col("unit_id").isNotNull() | F.col("serial").isNotNull()))
    s = s.select("ts_utc", "gateway_id",
                 F.when(F.col("unit_id").isNotNull(), F.lit("u")).otherwise(F.lit("s")).alias("_kind"),
                 F.when(F.col("unit_id").isNotNull(), F.col("unit_id").cast("string")).otherwise(F.col("serial")).alias("_kval"),
                 F.col("day").alias("_day"))
    s = s.join(days, "_day", "left_semi").withColumn("_src", F.lit(0))
    u = b.unionByName(s, allowMissingColumns=True)
    w = Window.partitionBy(*KEY).orderBy("_src", *order)
    u = u.withColumn("_first", F.row_number().over(w) == 1).filter(F.col("_src") == 1)
    u = u.withColumn("outcome", F.when(F.col("_first"), F.lit("inserted")).otherwise(F.lit("duplicate")))
    return u.drop("_kind", "_kval", "_src", "_day", "_first")


def import_batch(store: Store, typed: DataFrame, meters: DataFrame, order: Sequence[str], batch: str,
                 register: bool = True, by_serial: bool = False) -> DataFrame:
    """Outcomes (inserted, duplicate, skipped) of one typed batch, written under the store's
    ``outcomes`` table; inserted rows are appended to the store."""
    with store.batch(batch) as batch:
        typed = store.write_table("typed", typed, batch)
        gws = store.gateways(before=batch)
        if register:
            gws = store.write_gateways(register_gateways(typed, gws).drop("is_new"), batch)
        t = typed.join(gateway_ids(gws), ["host", "port"], "left")
        if by_serial:
            t = resolve_meter_by_serial(t.drop("gateway_id"), meters, gws).withColumnRenamed("resolved_meter_id", "meter_id")
            t = t.drop("serial_meter_id", "address_meter_id", "via")
        else:
            addr = lowest_meter_by_address(meters).select("gateway_id", F.col("unit_id").alias("unit"), F.col("address_meter_id").alias("meter_id"))
            t = t.join(addr, ["gateway_id", "unit"], "left")
        reason = F.coalesce(F.col("reject_reason"), F.when(F.col("gateway_id").isNull(), F.lit("unknown_gateway")))
        t = t.withColumn("reject_reason", reason)
        first, last = typed.filter(F.col("reject_reason").isNull()).agg(F.min("ts_utc"), F.max("ts_utc")).first()
        acc = first_wins(t.filter(F.col("reject_reason").isNull()), store.reading_keys(first, last, before=batch), order)
        rej = t.filter(F.col("reject_reason").isNotNull()).withColumn("outcome", F.lit("skipped"))
        out = store.write_table("outcomes", in_global_order(acc.unionByName(rej), order), batch)
        rows = close_gaps(out).filter(F.col("outcome") == "inserted").crossJoin(F.broadcast(store.max_seq(before=batch)))
        rows = rows.withColumn("ingest_seq", F.col("max_seq") + 1 + F.col("place")).withColumnRenamed("unit", "unit_id")
        store.append_readings(rows, batch)
        return out


def _counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("rows_seen"), F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicates"), F.count_if(F.col("outcome") == "skipped").alias("skipped"))


def per_file_counts(outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Counts for every file of ``lines``, also for one without a data line."""
    return lines.select("file_name").distinct().join(_counts(outcomes, ["file_name"]), "file_name", "left").fillna(0)


# ------------------------------------------------------------------ day files (csv profile)
def import_day_files(store: Store, lines: DataFrame, meters: DataFrame, batch: str) -> DataFrame:
    """Outcome of every data line of every readings day file, in (file_name, line_no) order."""
    typed = normalize_readings(scan_readings_csv(lines).drop("layout"), with_reason=True)
    return import_batch(store, typed, meters, ["file_name", "line_no"], batch)


def csv_day_import(store: Store, lines: DataFrame, meters: DataFrame, batch: str) -> DataFrame:
    with store.batch(batch) as batch:
        out = import_day_files(store, lines, meters, batch)
        return store.write_table("import_ledger", per_file_counts(out, readings_files(lines)), batch)


def reconcile_day(store: Store, lines: DataFrame, meters: DataFrame, batch: str) -> DataFrame:
    """Whole UTC days replayed from the day files; only readings the store lacks are added."""
    with store.batch(batch) as batch:
        out = import_day_files(store, lines, meters, batch).filter(F.col("outcome") != "skipped")
        per_day = out.groupBy(F.col("ts_utc").cast("date").alias("day")).agg(
            F.count("*").alias("rows_seen"), F.count_if(F.col("outcome") == "inserted").alias("inserted"),
            F.count_if(F.col("outcome") == "duplicate").alias("duplicates"))
        return store.write_table("replay_ledger", per_day, batch)


def append_readings(store: Store, lines: DataFrame, meters: DataFrame, batch: str) -> DataFrame:
    out = import_day_files(store, lines, meters, batch)
    gw = F.when(F.col("host").isNotNull(), F.concat_ws(":", "host", F.col("port").cast("string")))
    return out.select("file_name", "line_no", "ts_utc", gw.alias("gateway"), "unit", "outcome")


# ------------------------------------------------------------------ run bodies (run profile)
def import_runs(store: Store, payloads: DataFrame, meters: DataFrame, batch: str, with_days: bool = False) -> tuple[DataFrame, DataFrame]:
    """Run bodies: per-body outcome counts and ledger decisions; quarantine of bad bodies.
    ``with_days`` imports whole-day bodies too, each in its turn among the run bodies.
    Returns (per-body results, new ledger rows)."""
    with store.batch(batch) as batch:
        parsed = parse_bodies(payloads)
        store.write_table("quarantine", quarantine(parsed), batch)
        items = scan_run_payloads(payloads)
        typed = normalize_run_items(items.filter(F.col("endpoint") == RUN)).withColumn("body", F.lit("run"))
        if with_days:
            # Readings of whole-day bodies find their meter by address, as run readings without a serial do.
            days = normalize_bulk_items(items.filter(F.col("endpoint") == BULK)).withColumn("serial", F.lit(None).cast("string"))
            typed = typed.unionByName(days.withColumn("body", F.lit("bulk")))
        out = import_batch(store, typed, meters, ["payload_id", "item_index"], batch, register=True, by_serial=True)
        counts = out.groupBy("payload_id").agg(
            F.count_if(F.col("outcome") == "inserted").alias("inserted"),
            F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
            F.count_if(F.col("outcome") == "skipped").alias("skipped"))
        heads = run_headers(parsed).join(counts, "payload_id", "left").fillna(0, ["inserted", "duplicates", "skipped"])
        known = store.runs(before=batch)
        w = Window.partitionBy("source", "run_start_utc").orderBy("payload_id")
        heads = heads.withColumn("_first_body", F.row_number().over(w) == 1)
        held = known.select(F.col("source").alias("_hs"), F.col("run_start_utc").alias("_hr")).distinct()
        cond = heads["source"].eqNullSafe(held["_hs"]) & heads["run_start_utc"].eqNullSafe(held["_hr"])
        heads = heads.join(held.withColumn("_held", F.lit(True)), cond, "left").drop("_hs", "_hr")
        heads = heads.withColumn("ledger_written", F.col("_first_body") & F.col("_held").isNull()).drop("_first_body", "_held")
        heads = store.write_table("run_results", heads, batch)
        top = known.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
        new = heads.filter(F.col("ledger_written")).crossJoin(F.broadcast(top))
        new = number_in_order(new, F.lit(0), "payload_id", ["payload_id"], F.col("_max") + 1, "id").drop("_max")
        ledger = new.select(
            "id", "run_start_utc", "run_end_utc", "exit_code", "source", "csv_file", "log_file",
            F.col("gateway_failures").alias("gateway_failures_json"), "readings_count",
            F.col("inserted").cast("bigint").alias("inserted_count"), F.col("duplicates").cast("bigint").alias("duplicate_count"),
            "log_text", "payload_id")
        store.append_runs(ledger, batch)
        return heads, store.spark.read.parquet(f"{store.root}/collector_runs/batch={batch}")


def run_payload_ingest(store: Store, payloads: DataFrame, meters: DataFrame, batch: str) -> DataFrame:
    heads, _ = import_runs(store, payloads, meters, batch)
    return heads.select("payload_id", "run_start_utc", "readings_count", F.col("inserted").cast("bigint"),
                        F.col("duplicates").cast("bigint"), F.col("skipped").cast("bigint"), "ledger_written")


def run_ledger(store: Store, payloads: DataFrame, meters: DataFrame, runs: DataFrame, batch: str) -> DataFrame:
    _, ledger = import_runs(store, payloads, meters, batch)
    old = runs.select("source", "run_start_utc", "exit_code", "readings_count", "inserted_count", "duplicate_count",
                      F.lit(False).alias("is_new"))
    new = ledger.select("source", "run_start_utc", "exit_code", "readings_count", "inserted_count", "duplicate_count",
                        F.lit(True).alias("is_new"))
    return old.unionByName(new)


# ------------------------------------------------------------------ whole-day bodies (bulk profile)
def bulk_day_replay(store: Store, payloads: DataFrame, meters: DataFrame, batch: str) -> DataFrame:
    with store.batch(batch) as batch:
        items = scan_run_payloads(payloads).filter(F.col("endpoint") == BULK)
        typed = normalize_bulk_items(items)
        out = import_batch(store, typed, meters, ["payload_id", "item_index"], batch, register=True)
        counts = out.groupBy("payload_id").agg(F.count_if(F.col("outcome") == "inserted").alias("inserted"),
                                               F.count_if(F.col("outcome") == "duplicate").alias("ignored_duplicates"))
        heads = bulk_headers(parse_bodies(payloads)).join(counts, "payload_id", "left")
        res = heads.select("payload_id", "date_local", "rows_seen", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                           F.coalesce("ignored_duplicates", F.lit(0)).cast("bigint").alias("ignored_duplicates"))
        return store.write_table("bulk_results", res, batch)


# ------------------------------------------------------------------ backfill exports
def import_backfill(store: Store, lines: DataFrame, meters: DataFrame, batch: str) -> DataFrame:
    """Outcome of every line of the backfill exports, for gateways that the store knows."""
    typed = normalize_backfill(scan_backfill_csv(lines))
    return import_batch(store, typed, meters, ["file_order", "line_no"], batch, register=False)


def backfill_import(store: Store, lines: DataFrame, meters: DataFrame, batch: str) -> DataFrame:
    with store.batch(batch) as batch:
        out = import_backfill(store, lines, meters, batch)
        return store.write_table("import_ledger", per_file_counts(out, backfill_files(lines)), batch)


# ------------------------------------------------------------------ every source into one store
def sync_store(store: Store, lines: DataFrame, payloads: DataFrame, meters: DataFrame, batch: str) -> DataFrame:
    """Bring the store up to date: backfill exports, then posted bodies, then day files, each
    by its own profile and after everything stored before it.  Returns the readings gained with
    their ``source``; a second run over the same sources gains none."""
    with store.batch(f"{batch}-backfill") as first:
        backfill = import_backfill(store, lines, meters, first)
    with store.batch(f"{batch}-posted") as second:
        import_runs(store, payloads, meters, second, with_days=True)
        bodies = store.written_table("outcomes", second)
    with store.batch(f"{batch}-files") as third:
        files = import_day_files(store, lines, meters, third)
    gained = [backfill.withColumn("source", F.lit("backfill")), bodies.withColumnRenamed("body", "source"), files.withColumn("source", F.lit("csv"))]
    gateway = F.concat_ws(":", "host", F.col("port").cast("string")).alias("gateway")
    kept = [g.filter(F.col("outcome") == "inserted").select("source", "ts_utc", gateway, "unit", "meter_id", "power_kw", "kwh_import", "ok") for g in gained]
    return kept[0].unionByName(kept[1]).unionByName(kept[2])


def import_together(store: Store, lines: DataFrame, payloads: DataFrame, meters: DataFrame, batch: str, attempts: int = 3) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Start the import of day files, of posted runs and of posted whole days at the same time.  One
    that dies is started again, up to ``attempts`` times in all.  Returns the readings gained, as
    stored and with the ``source`` that brought them, and what each import reports."""
    work = {"csv": lambda name: csv_day_import(store, lines, meters, name), "run": lambda name: run_payload_ingest(store, payloads, meters, name),
            "bulk": lambda name: bulk_day_replay(store, payloads, meters, name)}

    def until_done(source: str) -> DataFrame:
        for left in reversed(range(attempts)):
            try:
                return work[source](f"{batch}-{source}")
            except Exception:
                if not left:
                    raise

    with ThreadPoolExecutor(len(work)) as threads:
        reports = dict(zip(work, threads.map(until_done, work)))
    address = F.concat_ws(":", "host", F.col("port").cast("string")).alias("gateway")
    gateways = store.gateways().select(F.col("id").alias("gateway_id"), address)
    gained = reduce(DataFrame.unionByName, (store.gained(store.finished(f"{batch}-{source}")).withColumn("source", F.lit(source)) for source in work))
    gained = gained.join(gateways, "gateway_id", "left").withColumnRenamed("unit_id", "unit")
    return gained.select("ingest_seq", "source", "ts_utc", "gateway", "unit", "meter_id", "power_kw", "kwh_import", "ok"), reports


# ------------------------------------------------------------------ a store set up again
def reseed(store: Store, lines: DataFrame, grid: DataFrame, batch: str) -> DataFrame:
    """Clear the stored readings, make ``grid`` (addresses without ids) the meter register and import
    the day files afresh, all or nothing.  Returns the readings then stored, with the slot of the
    meter at their address."""
    with store.batch(batch) as batch:
        numbered = grid.withColumn("id", F.row_number().over(Window.orderBy("gateway_id", "unit_id")).cast("bigint"))
        meters = store.write_table("meters", numbered, batch)
        store.clear_readings(batch)
        csv_day_import(store, lines, meters, batch)
    address = F.concat_ws(":", "host", F.col("port").cast("string")).alias("gateway")
    rows = store.gained(batch).join(store.gateways().select(F.col("id").alias("gateway_id"), address), "gateway_id", "left")
    rows = rows.join(meters.select(F.col("id").alias("meter_id"), "slot_code"), "meter_id", "left").withColumnRenamed("unit_id", "unit")
    return rows.select("ts_utc", "gateway", "unit", "slot_code", "volt_v", "current_a", "power_kw", "freq_hz", "pf", "kwh_import", "ok", "error")


__all__ = ["first_wins", "import_batch", "csv_day_import", "reconcile_day", "append_readings", "run_payload_ingest",
           "run_ledger", "bulk_day_replay", "backfill_import", "sync_store", "import_together", "reseed"]
