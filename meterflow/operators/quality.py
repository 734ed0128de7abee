"""Data-quality and operations views: consumption checks, gaps, resets, continuity, meter
moves and paging through readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.decimals import KW, KWH, dec, multiplier
from ..functions.timefn import floor_hour, floor_minutes, ts_literal, utc_day
from ..runtime import materialize
from .chains import with_previous
from .consumption import counter_deltas, in_range
from .ordering import number_in_order

SLOT_MINUTES = 15


def consuming_meters(readings: DataFrame, meters: DataFrame, start, end, min_kwh: float = 0.5) -> DataFrame:
    """Meters whose good readings in [start, end) add up to at least ``min_kwh``."""
    r = readings.filter((F.col("ok") == F.lit(True)) & F.col("meter_id").isNotNull() & in_range(F.col("ts_utc"), start, end, False))
    d = counter_deltas(r, meters)
    u = d.groupBy("meter_id").agg(F.sum("energy_kwh").alias("usage_kwh")).filter(F.col("usage_kwh") >= F.lit(min_kwh))
    return u.select("meter_id", F.col("usage_kwh").cast("decimal(24,4)"))


def _slot_meters(meters: DataFrame) -> DataFrame:
    slot = F.trim(F.col("parking_slot"))
    return meters.filter(slot.isNotNull() & (slot != "")).select(
        F.col("id").alias("meter_id"), slot.alias("parking_slot"), multiplier("multiplier").alias("mult"))


def parking_slot_profile(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Hourly kWh per parking slot (billing deltas) and the slot's peak 15-minute summed power
    within the hour."""
    sm = _slot_meters(meters)
    r = readings.filter(F.col("meter_id").isNotNull()).join(sm, "meter_id")
    hours = r.groupBy("parking_slot", floor_hour("ts_utc").alias("hour_start")).agg(F.count("*").alias("_n"))
    e = counter_deltas(readings.filter(F.col("meter_id").isNotNull()), meters).join(sm.select("meter_id", "parking_slot"), "meter_id")
    e = e.groupBy("parking_slot", floor_hour("ts_utc").alias("hour_start")).agg(F.sum("energy_kwh").alias("kwh"))
    p = r.withColumn("kw", dec("power_kw", KW) * F.col("mult")).filter(F.col("kw").isNotNull())
    p = p.groupBy("parking_slot", floor_minutes("ts_utc", 15).alias("b")).agg(F.sum("kw").alias("kw"))
    p = p.groupBy("parking_slot", floor_hour("b").alias("hour_start")).agg(F.max("kw").alias("peak_kw"))
    j = hours.join(e, ["parking_slot", "hour_start"], "left").join(p, ["parking_slot", "hour_start"], "left")
    return j.select("parking_slot", "hour_start", F.coalesce("kwh", F.lit(0)).cast("decimal(24,4)").alias("kwh"),
                    F.col("peak_kw").cast("decimal(20,4)"))


def chart_bar_readings(readings: DataFrame, meters: DataFrame, page_size: int = 1000) -> DataFrame:
    """The readings behind each bar (parking slot and UTC hour) of the hourly profile, numbered
    and paged within the bar, with the energy that each adds to it.  Readings without a counter
    add none and do not interrupt their meter's chain."""
    r = readings.join(_slot_meters(meters), "meter_id").withColumn("kwh", dec("kwh_import", KWH))
    counted = with_previous(r.filter(F.col("kwh").isNotNull()), ["meter_id"], ["ts_utc", "ingest_seq"], ["kwh"])
    step = (F.col("kwh") - F.col("prev_kwh")).cast(KWH)
    energy = F.when(F.col("has_prev") & (step >= 0), step * F.col("mult"))
    rows = counted.withColumn("energy_kwh", energy).unionByName(r.filter(F.col("kwh").isNull()), allowMissingColumns=True)
    rows = rows.withColumn("hour_start", floor_hour("ts_utc"))
    # Numbered within each second, after the readings of the seconds before, so that no task has a whole bar.
    bar, second = ["parking_slot", "hour_start"], (F.minute("ts_utc") * 60 + F.second("ts_utc")).alias("_second")
    sizes = r.groupBy("parking_slot", floor_hour("ts_utc").alias("hour_start"), second).agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(*bar).orderBy("_second").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(*bar, "_second", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    place = F.row_number().over(Window.partitionBy(*bar, "_second").orderBy("ts_utc", "ingest_seq"))
    rows = rows.withColumn("_second", second).repartition(*bar, "_second").withColumn("_place", place).join(sizes, [*bar, "_second"])
    rows = rows.withColumn("position", (F.col("_earlier") + F.col("_place")).cast("bigint"))
    return rows.select(
        "ingest_seq", "parking_slot", "hour_start", (F.floor((F.col("position") - 1) / page_size) + 1).cast("int").alias("page"), "position",
        "ts_utc", "meter_id", "volt_v", "current_a", "power_kw", "kwh_import", F.col("energy_kwh").cast("decimal(24,4)"))


PLACES = ["file", "run", "replay", "store"]


def delivery_audit(places: dict[str, DataFrame]) -> DataFrame:
    """Readings per UTC day and gateway in each of ``PLACES`` (DataFrames of ``ts_utc``, ``host``,
    ``port`` and ``unit``), and how many were never posted or are missing from the store.  A
    reading counts once per place, however often it occurs there."""
    seen = None
    for name in PLACES:
        p = places[name].filter(F.col("ts_utc").isNotNull() & F.col("host").isNotNull() & F.col("port").isNotNull() & (F.col("unit") > 0))
        p = p.select("ts_utc", F.concat_ws(":", "host", F.col("port").cast("string")).alias("gateway"), "unit",
                     *((F.lit(name == other)).alias(other) for other in PLACES))
        seen = p if seen is None else seen.unionByName(p)
    once = seen.groupBy("ts_utc", "gateway", "unit").agg(*(F.max(p).alias(p) for p in PLACES))
    file, run, replay, store = map(F.col, PLACES)
    return once.groupBy(utc_day("ts_utc").alias("day"), "gateway").agg(
        *(F.count_if(F.col(p)).alias(f"in_{p}") for p in PLACES), F.count_if(file & ~run & ~replay).alias("unposted"),
        F.count_if((file | run | replay) & ~store).alias("missing"))


def _slot_count(start: str, end: str) -> int:
    a, b = datetime.fromisoformat(start), datetime.fromisoformat(end)
    return int((b - a).total_seconds() // (SLOT_MINUTES * 60))


def reading_gaps(readings: DataFrame, meters: DataFrame, start: str, end: str) -> DataFrame:
    """Runs of 15-minute slots with no good reading, per registered meter.

    Covered slots reduce to distinct (meter, slot index); two sentinels per meter (-1 and
    the slot count) close the range, and a lag over the covered slots finds the holes.  The
    per-meter window holds at most one row per slot of the range, whatever the data volume."""
    n = _slot_count(start, end)
    s0 = ts_literal(start)
    r = readings.filter((F.col("ok") == F.lit(True)) & F.col("meter_id").isNotNull() & in_range(F.col("ts_utc"), start, end, False))
    idx = F.floor(F.timestamp_diff("SECOND", s0, F.col("ts_utc")) / (SLOT_MINUTES * 60)).cast("bigint")
    cov = r.select("meter_id", idx.alias("slot")).distinct()
    ids = meters.select(F.col("id").alias("meter_id"))
    sent = ids.select("meter_id", F.explode(F.array(F.lit(-1).cast("bigint"), F.lit(n).cast("bigint"))).alias("slot"))
    allc = cov.join(ids, "meter_id", "left_semi").unionByName(sent)
    w = Window.partitionBy("meter_id").orderBy("slot")
    g = allc.withColumn("prev", F.lag("slot").over(w)).filter(F.col("slot") - F.col("prev") > 1)

    def step(k):
        return s0 + F.make_dt_interval(F.lit(0), F.lit(0), (k * SLOT_MINUTES).cast("int"), F.lit(0))

    return g.select("meter_id", step(F.col("prev") + 1).alias("gap_start"), step(F.col("slot")).alias("gap_end"),
                    (F.col("slot") - F.col("prev") - 1).cast("bigint").alias("slots"))


def counter_resets(readings: DataFrame, chunk: str = "day") -> DataFrame:
    """Readings whose counter is below the previous counter of the same stamped meter."""
    r = readings.filter(F.col("meter_id").isNotNull()).withColumn("kwh", dec("kwh_import", KWH)).filter(F.col("kwh").isNotNull())
    r = r.select("ingest_seq", "meter_id", "ts_utc", "kwh")
    ch = with_previous(r, ["meter_id"], ["ts_utc", "ingest_seq"], ["kwh"], chunk=chunk)
    ch = ch.filter(F.col("has_prev") & (F.col("kwh") < F.col("prev_kwh")))
    return ch.select("ingest_seq", "meter_id", "ts_utc", F.col("prev_kwh").cast("decimal(18,2)").alias("previous_kwh"),
                     F.col("kwh").cast("decimal(18,2)").alias("kwh"))


def unmapped_consumers(readings: DataFrame, meters: DataFrame, start, end, min_kwh: float = 0.5) -> DataFrame:
    """Addresses with no meter whose good readings' counters rose by at least ``min_kwh``."""
    addrs = meters.select("gateway_id", "unit_id").filter(F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull())
    r = readings.filter((F.col("ok") == F.lit(True)) & F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull()
                        & in_range(F.col("ts_utc"), start, end, False))
    r = r.withColumn("kwh", dec("kwh_import", KWH)).filter(F.col("kwh").isNotNull()).join(addrs, ["gateway_id", "unit_id"], "left_anti")
    ch = with_previous(r.select("gateway_id", "unit_id", "ts_utc", "ingest_seq", "kwh"), ["gateway_id", "unit_id"],
                       ["ts_utc", "ingest_seq"], ["kwh"])
    step = F.col("kwh") - F.col("prev_kwh")
    v = ch.filter(F.col("has_prev") & (step >= 0)).groupBy("gateway_id", "unit_id").agg(F.sum(step).alias("value"))
    return v.filter(F.col("value") >= F.lit(min_kwh))


def validation_findings(readings: DataFrame, meters: DataFrame, invoices: DataFrame, start, end,
                        tolerance: float = 0.01) -> DataFrame:
    """Month-close findings: consuming unmapped addresses, invoices whose span and period
    energy disagree beyond ``tolerance``, and counter resets."""
    cols = ["kind", "meter_id", "gateway_id", "unit_id", "year", "month", "ingest_seq", "value"]
    types = {"meter_id": "bigint", "gateway_id": "bigint", "unit_id": "int", "year": "int", "month": "int",
             "ingest_seq": "bigint", "value": "decimal(24,6)"}

    def shape(df: DataFrame, kind: str) -> DataFrame:
        sel = [F.lit(kind).alias("kind")]
        for c in cols[1:]:
            sel.append((F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c))
        return df.select(*sel)

    um = shape(unmapped_consumers(readings, meters, start, end), "unmapped_consumer")
    gap = invoices.filter(F.abs("validation_gap_kwh") > F.lit(tolerance)).withColumn("value", F.col("validation_gap_kwh"))
    cr = counter_resets(readings).withColumn("value", F.col("kwh") - F.col("previous_kwh"))
    return um.unionByName(shape(gap, "invoice_gap")).unionByName(shape(cr, "counter_reset"))


def month_continuity(invoices: DataFrame, first: tuple[int, int]) -> DataFrame:
    """Each month's starting counter against the previous month's closing counter."""
    w = Window.partitionBy("meter_id").orderBy("year", "month")
    j = invoices.select("meter_id", "year", "month",
                        F.lag("current_month_end_reading_kwh").over(w).alias("previous_end"),
                        F.col("month_start_baseline_reading_kwh").alias("start"))
    j = j.filter((F.col("year") * 12 + F.col("month")) > F.lit(first[0] * 12 + first[1]))
    cont = F.when(F.col("previous_end").isNotNull() & F.col("start").isNotNull(), F.col("previous_end") == F.col("start"))
    return j.select("meter_id", "year", "month", F.col("previous_end").cast("decimal(18,3)"), F.col("start").cast("decimal(18,3)"),
                    cont.alias("continuous"))


def browse_readings(readings: DataFrame, days: Sequence[str | date], page_size: int = 1000) -> DataFrame:
    """All readings of the chosen UTC days in (ts_utc, ingest_seq) order, numbered and paged.

    The day filters are plain timestamp ranges, so they reach the Parquet scan; numbering
    is blocked by day and second of day."""
    cond = None
    for d in days:
        d0 = date.fromisoformat(str(d))
        c = (F.col("ts_utc") >= ts_literal(d0.isoformat() + " 00:00:00")) & (
            F.col("ts_utc") < ts_literal((d0 + timedelta(days=1)).isoformat() + " 00:00:00"))
        cond = c if cond is None else cond | c
    r = readings.filter(cond)
    sec = F.hour("ts_utc") * 3600 + F.minute("ts_utc") * 60 + F.floor(F.second("ts_utc")).cast("int")
    r = r.withColumn("_sec", sec)
    r = number_in_order(r, utc_day("ts_utc"), "_sec", ["ts_utc", "ingest_seq"], 1, "position", block=900)
    page = (F.floor((F.col("position") - 1) / page_size) + 1).cast("int")
    return r.select("ingest_seq", page.alias("page"), "position", "ts_utc", "gateway_id", "unit_id", "kwh_import", "ok")


def serial_address_history(typed: DataFrame) -> DataFrame:
    """Where each serial answered: per (serial, gateway, unit) the first and last time and
    row count, plus how many addresses the serial has in total."""
    r = typed.filter(F.col("serial").isNotNull() & F.col("ts_utc").isNotNull() & F.col("host").isNotNull()
                     & F.col("port").isNotNull() & F.col("unit").isNotNull())
    r = r.filter(~F.col("file_name").endswith(" 2.csv"))
    g = r.groupBy("serial", F.concat_ws(":", "host", F.col("port").cast("string")).alias("gateway"), F.col("unit")).agg(
        F.min("ts_utc").alias("first_seen"), F.max("ts_utc").alias("last_seen"), F.count("*").alias("rows"))
    n = g.groupBy("serial").agg(F.count("*").alias("addresses"))
    return g.join(n, "serial").select("serial", "gateway", F.col("unit").cast("int"), "first_seen", "last_seen",
                                      F.col("rows").cast("bigint"), F.col("addresses").cast("bigint"))


ADDRESS = ["gateway_id", "unit_id"]


def _stays(readings: DataFrame, silence_hours: int, max_jump_kwh: float) -> DataFrame:
    """Each address's good counter readings, cut where another counter takes over: the stamped
    meter changes, or the counter resumes after a silence at a value that does not follow."""
    r = readings.filter((F.col("ok") == F.lit(True)) & F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull())
    r = r.withColumn("kwh", dec("kwh_import", KWH)).filter(F.col("kwh").isNotNull())
    r = r.select(*ADDRESS, "ts_utc", "ingest_seq", "kwh", "meter_id")
    ch = with_previous(r, ADDRESS, ["ts_utc", "ingest_seq"], ["kwh", "meter_id"])
    silent = F.col("prev_ts_utc") < F.col("ts_utc") - F.expr(f"INTERVAL {silence_hours} HOURS")
    follows = (F.col("kwh") >= F.col("prev_kwh")) & (F.col("kwh") - F.col("prev_kwh") <= F.lit(max_jump_kwh))
    restamped = F.coalesce(F.col("meter_id") != F.col("prev_meter_id"), F.lit(False))

    def reading(prefix):
        return F.struct(*(F.col(f"{prefix}{c}").alias(c) for c in ["ts_utc", "kwh", "meter_id"]))

    starts = ch.filter(~F.col("has_prev") | (silent & ~follows) | restamped).select(
        *ADDRESS, F.col("ingest_seq").alias("stay"), reading("").alias("first"), reading("prev_").alias("before"))
    ends = r.groupBy(*ADDRESS).agg(F.max_by(reading(""), F.struct("ts_utc", "ingest_seq")).alias("end"))
    following = F.lead("before").over(Window.partitionBy(*ADDRESS).orderBy("first.ts_utc", "stay"))
    stays = starts.withColumn("following", following).join(ends, ADDRESS).withColumn("last", F.coalesce("following", "end"))
    return stays.select("stay", *ADDRESS, F.coalesce("last.meter_id", "first.meter_id").alias("meter_id"),
                        F.col("first.ts_utc").alias("started_at"), F.col("last.ts_utc").alias("stopped_at"),
                        F.col("first.kwh").alias("first_kwh"), F.col("last.kwh").alias("last_kwh"))


def _with_serials(stays: DataFrame, history: DataFrame, meters: DataFrame, folder: str) -> DataFrame:
    """Add each stay's ``serial``: the one that answered there at the time, else that of the
    stamped meter in the register, else the one that answered for this meter at another time."""
    h = history.select("serial", "gateway", F.col("unit").alias("unit_id"), "first_seen", "last_seen")
    shared = F.timestamp_diff("SECOND", F.greatest("started_at", "first_seen"), F.least("stopped_at", "last_seen"))
    seen = stays.join(h, ["gateway", "unit_id"]).withColumn("_s", shared).filter(F.col("_s") >= 0)
    seen = materialize(seen.groupBy("stay").agg(F.max_by("serial", F.struct("_s", "serial")).alias("_seen")), f"{folder}/seen")
    register = meters.select(F.col("id").alias("meter_id"), F.coalesce("device_uid", "device_id").alias("_registered"))
    s = stays.join(seen, "stay", "left").join(register, "meter_id", "left")
    learned = s.filter(F.col("meter_id").isNotNull() & F.col("_seen").isNotNull()).groupBy("meter_id").agg(
        F.max_by("_seen", F.struct("started_at", "stay")).alias("_learned"))
    return s.join(learned, "meter_id", "left").withColumn("serial", F.coalesce("_seen", "_registered", "_learned")).drop(
        "_seen", "_registered", "_learned")


def _continuations(stays: DataFrame, counters: DataFrame, max_jump_kwh: float, folder: str) -> DataFrame:
    """Pairs (``counter``, ``earlier``) of which the first goes on where the second stopped, judged by
    the counter value; the next stay at the same address may have any higher value.  The closest pairs come
    first, and each counter has one continuation at most.

    As the smallest jumps come first anyway, pairs are sought within a hundredth of the largest
    jump before all others: what is taken there forms no pairs in the wide search, where many
    counters of like value meet."""
    stops = counters.select(F.col("counter").alias("earlier"), "stopped_at", "last_kwh", F.col("serial").alias("_s"), "left")
    begins = counters.select("counter", "started_at", F.col("first_kwh").alias("kwh"), "serial", "begun_in")
    jump = F.col("kwh") - F.col("last_kwh")
    before = F.lag(F.struct(F.col("counter").alias("earlier"), "stopped_at", "last_kwh", F.col("serial").alias("_s")))
    same = stays.withColumn("_b", before.over(Window.partitionBy(*ADDRESS).orderBy("started_at", "stay")))
    same = same.select("counter", "started_at", F.col("first_kwh").alias("kwh"), "serial", "_b.*").filter(F.col("counter") != F.col("earlier"))
    same = same.join(begins, ["counter", "started_at"], "left_semi").join(stops, ["earlier", "stopped_at"], "left_semi")
    follows = (F.col("started_at") > F.col("stopped_at")) & (jump >= 0) & (F.col("serial").isNull() | F.col("_s").isNull())
    rank = F.struct(jump.alias("jump"), F.timestamp_diff("SECOND", "stopped_at", "started_at").alias("gap"), "counter", "earlier")

    def within(width: float) -> DataFrame:
        band = lambda c: F.floor(F.col(c) / F.lit(width)).cast("bigint")
        near = begins.withColumn("_band", band("kwh")).join(
            stops.withColumn("_band", F.explode(F.array(band("last_kwh"), band("last_kwh") + 1))), "_band")
        return near.filter(follows & (jump <= F.lit(width)) & (F.col("begun_in") != F.col("left"))).drop("_band", "begun_in", "left")

    def free(pairs: DataFrame, taken: DataFrame) -> DataFrame:
        return pairs.join(taken.select("counter"), "counter", "left_anti").join(taken.select("earlier"), "earlier", "left_anti")

    found, n = counters.select("counter", F.col("counter").alias("earlier")).limit(0), 0
    for width, limit in ((max_jump_kwh / 100, jump <= F.lit(max_jump_kwh / 100)), (max_jump_kwh, F.lit(True))):
        pairs = within(width).unionByName(same.filter(follows & limit)).select("counter", "earlier", rank.alias("rank")).distinct()
        pairs = materialize(free(pairs, found), f"{folder}/pairs-{width}-{n}")
        while not pairs.isEmpty():       # the closest pair of all is taken each time, so this ends
            n += 1
            best = pairs.groupBy("counter").agg(F.min("rank").alias("rank")).join(
                pairs.groupBy("earlier").agg(F.min("rank").alias("rank")), "rank").select("counter", "earlier")
            best = materialize(best, f"{folder}/taken-{n}")
            found = found.unionByName(best)
            pairs = materialize(free(pairs, best), f"{folder}/pairs-{width}-{n}")
        begins, stops = begins.join(found, "counter", "left_anti"), stops.join(found, "earlier", "left_anti")
    return found


def counter_moves(readings: DataFrame, history: DataFrame, gateways: DataFrame, meters: DataFrame, folder: str,
                  silence_hours: int = 6, max_jump_kwh: float = 50.0) -> DataFrame:
    """Each physical meter's history across moves: its stays at addresses in order of time.

    Stays with the same serial belong together however long the gap or large the jump between
    them.  Where one side has no known serial, a counter goes on where another stopped if it
    resumes at any later time, at most ``max_jump_kwh`` higher.  ``found_by`` says which of the two
    joined a stay to the one before it; a meter's first stay has none, and a stay that nothing
    joins is a history of its own.  Intermediate tables go to ``folder``."""
    g = gateways.select(F.col("id").alias("gateway_id"), F.concat_ws(":", "host", F.col("port").cast("string")).alias("gateway"))
    stays = materialize(_stays(readings, silence_hours, max_jump_kwh).join(g, "gateway_id", "left"), f"{folder}/stays")
    stays = _with_serials(stays, materialize(history, f"{folder}/history"), meters, folder)
    stays = materialize(stays, f"{folder}/known")
    first = stays.filter("serial is not null").groupBy("serial").agg(F.min("stay").alias("counter"))
    nameless = stays.filter("serial is null").withColumn("counter", F.col("stay"))       # not gathered by the join
    stays = materialize(stays.join(first, "serial").unionByName(nameless), f"{folder}/serials")
    counters = stays.groupBy("counter").agg(
        F.min("started_at").alias("started_at"), F.min_by("first_kwh", F.struct("started_at", "stay")).alias("first_kwh"),
        F.max("stopped_at").alias("stopped_at"), F.max_by("last_kwh", F.struct("stopped_at", "stay")).alias("last_kwh"), F.max("serial").alias("serial"),
        F.min_by(F.struct(*ADDRESS), F.struct("started_at", "stay")).alias("begun_in"), F.max_by(F.struct(*ADDRESS), F.struct("stopped_at", "stay")).alias("left"))
    links = _continuations(stays, counters, max_jump_kwh, folder)
    roots, n = materialize(counters.select("counter").join(links, "counter", "left").select(
        "counter", F.coalesce("earlier", "counter").alias("root")), f"{folder}/roots-0"), 0
    while True:       # each step doubles the distance to the earlier counter
        n += 1
        above = roots.select(F.col("counter").alias("root"), F.col("root").alias("_above"))
        further = materialize(roots.join(above, "root").select("counter", F.col("_above").alias("root"), (F.col("_above") != F.col("root")).alias("moved")),
                              f"{folder}/roots-{n}")
        roots = further.drop("moved")
        if further.filter("moved").isEmpty():
            break
    rows = stays.join(roots, "counter")
    # A counter without a serial may follow one meter and precede another: their serials part them.
    w = Window.partitionBy("root").orderBy("started_at", "stay")
    known = F.last("serial", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_other", F.coalesce(F.col("serial") != known, F.lit(False)).cast("int")).withColumn("_meter", F.sum("_other").over(w))
    w = Window.partitionBy("root", "_meter").orderBy("started_at", "stay")
    rows = rows.withColumn("_before", F.lag(F.struct(*ADDRESS, "counter", "last_kwh")).over(w))
    moved = F.col("_before").isNull() | (F.col("_before.gateway_id") != F.col("gateway_id")) | (F.col("_before.unit_id") != F.col("unit_id"))
    found_by = F.when(F.col("_before.counter") == F.col("counter"), "serial").when(F.col("_before").isNotNull(), "counter")
    rows = rows.withColumns({
        "history": F.first("stay").over(w), "position": F.sum(moved.cast("int")).over(w).cast("int"), "found_by": found_by,
        "jump_kwh": F.col("first_kwh") - F.col("_before.last_kwh")})
    start, end = F.struct("started_at", "stay"), F.struct("stopped_at", "stay")
    out = rows.groupBy("history", "position", *ADDRESS, "gateway").agg(
        F.max("serial").alias("serial"), F.max_by("meter_id", end).alias("meter_id"), F.min("started_at").alias("started_at"),
        F.max("stopped_at").alias("stopped_at"), F.min_by("first_kwh", start).alias("first_kwh"), F.max_by("last_kwh", end).alias("last_kwh"),
        F.min_by("jump_kwh", start).alias("jump_kwh"), F.min_by("found_by", start).alias("found_by"))
    return out.select(
        "history", "position", "serial", "meter_id", *ADDRESS, "gateway", "started_at", "stopped_at",
        *(F.col(c).cast("decimal(18,2)").alias(c) for c in ["first_kwh", "last_kwh", "jump_kwh"]), "found_by")
