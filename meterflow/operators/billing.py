"""Monthly time-of-use billing for every billable meter and month in one plan.

Pipeline: billing cycles (meters x months with local-midnight bounds) -> per-reading energy
steps along each meter's counter chain -> one aggregation to meter x local day x period,
from which every monthly figure is derived -> prices -> flat invoices.

Money and energy are exact decimals: counters are 2-decimal values, prices 6-decimal
values, and every rounding is half up at the point the invoice shows the figure.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.decimals import KW, KWH, PRICE, dec, multiplier, round_to
from ..functions.tariff import PERIODS, same_period_hours, tariff_period
from ..functions.timefn import DEFAULT_TZ, local_month, local_to_utc, to_local, ts_literal
from .chains import with_previous

Month = tuple[int, int]
AMOUNTS = ["p1_price", "p2_price", "p3_price", "p4_price", "p5_price", "p6_price", "capacity_fee", "admin_fee"]
ENERGY = "decimal(38,6)"
CYCLE_KEY = ["meter_id", "year", "month"]


def month_span(first: Month, last: Month) -> list[Month]:
    """Every (year, month) from ``first`` to ``last`` inclusive."""
    out, (y, m) = [], first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def check_months(months: Sequence[Month]) -> list[Month]:
    bad = [ym for ym in months if not (1 <= int(ym[1]) <= 12)]
    if bad:
        raise ValueError(f"invalid billing months: {bad}")
    return [(int(y), int(m)) for y, m in months]


def _months_array(months: Sequence[Month]) -> Column:
    return F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in check_months(months)])


def month_bounds(year: Column, month: Column, tz: str = DEFAULT_TZ) -> tuple[Column, Column]:
    """UTC instants of local midnight on the month's first day and the next month's."""
    start_local = F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    ny = F.when(month == 12, year + 1).otherwise(year)
    nm = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    end_local = F.make_timestamp_ntz(ny, nm, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return local_to_utc(start_local, tz), local_to_utc(end_local, tz)


def months_span_utc(months: Sequence[Month], tz: str = DEFAULT_TZ) -> tuple[Column, Column]:
    """The first month's start and the last one's end as literals, which a scan can be pruned by."""
    ends = [min(months), (max(months)[0] + max(months)[1] // 12, max(months)[1] % 12 + 1)]
    utc = [datetime(y, m, 1, tzinfo=ZoneInfo(tz)).astimezone(timezone.utc).replace(tzinfo=None) for y, m in ends]
    return ts_literal(utc[0]), ts_literal(utc[1])


def billable_meters(meters: DataFrame) -> DataFrame:
    """Meters that are billed: is_active true, whatever the status."""
    return meters.filter(F.col("is_active") == F.lit(True))


def billing_cycles(meters: DataFrame, months: Sequence[Month], tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per billable meter and month with the month's UTC bounds.

    The months are generated per meter row (no join), so the plan is a filter and a generate.
    """
    c = billable_meters(meters).select(F.col("id").alias("meter_id"), F.explode(_months_array(months)).alias("_m"))
    c = c.select("meter_id", F.col("_m.year").alias("year"), F.col("_m.month").alias("month"))
    s, e = month_bounds(F.col("year"), F.col("month"), tz)
    return c.select("meter_id", "year", "month", s.alias("start_utc"), e.alias("end_utc"))


def assign_tariff_period(readings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add local_ts, local_date and period (P1..P6) to every reading."""
    local = to_local(F.col("ts_utc"), tz)
    return (
        readings.withColumn("local_ts", local)
        .withColumn("local_date", F.col("local_ts").cast("date"))
        .withColumn("period", tariff_period(F.col("local_ts")))
    )


def _of_billable_meters(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Readings of billable meters, by the meter id stamped at ingest, with their multiplier."""
    bm = billable_meters(meters).select(F.col("id").alias("meter_id"), multiplier("multiplier").alias("mult"))
    return readings.filter(F.col("meter_id").isNotNull()).join(bm, "meter_id")


def _billed_readings(readings: DataFrame, meters: DataFrame, value: str, tz: str) -> DataFrame:
    """Readings of billable meters (by the meter id stamped at ingest) with a non-NULL
    ``value``, their multiplier and their local billing month."""
    r = _of_billable_meters(readings.filter(F.col(value).isNotNull() & ~F.isnan(value)), meters)
    r = assign_tariff_period(r, tz)
    return r.withColumn("year", F.year("local_ts")).withColumn("month", F.month("local_ts"))


def month_ends(readings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``meter_id, year, month`` and the ``first`` and ``last`` counter in that local month, each with
    its time and ``ingest_seq``.  Ends of separate batches of readings add up: see ``join_ends``."""
    r = readings.filter(F.col("meter_id").isNotNull() & dec("kwh_import", KWH).isNotNull()).select("meter_id", "ts_utc", "ingest_seq", "kwh_import")
    at = F.struct("ts_utc", "ingest_seq", "kwh_import")
    # Spark sorts rows to find the least struct but not the least time, so only rows at these times
    # are left to sort.  There are two times a meter and month.
    times = r.groupBy("meter_id", local_month("ts_utc", tz).alias("m")).agg(F.array_distinct(F.array(F.min("ts_utc"), F.max("ts_utc"))).alias("times"))
    times = times.select("meter_id", F.year("m").alias("year"), F.month("m").alias("month"), F.explode("times").alias("ts_utc"))
    r = r.join(F.broadcast(times), ["meter_id", "ts_utc"])
    return r.groupBy(*CYCLE_KEY).agg(F.min(at).alias("first"), F.max(at).alias("last"))


def join_ends(*parts: DataFrame) -> DataFrame:
    """The month ends of all readings from those of their parts."""
    every = parts[0]
    for p in parts[1:]:
        every = every.unionByName(p)
    return every.groupBy(*CYCLE_KEY).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def counter_steps(readings: DataFrame, meters: DataFrame, tz: str = DEFAULT_TZ, chunk: str = "day", before: DataFrame | None = None) -> DataFrame:
    """Billing energy of each reading: counter minus the previous counter of the same meter,
    times the multiplier, when the step is not negative.  NULL counters are bridged.  A
    meter's very first timestamp only sets the base: readings at it add nothing, and the
    next reading is measured from the first reading's counter while in the same month.

    ``before`` holds each meter's last reading (``meter_id, ts_utc, ingest_seq, kwh_import``)
    before the given ones, which then need not reach back to its first; one for each span of
    whole months, if months in between are left out."""
    columns = ["meter_id", "ts_utc", "ingest_seq", "kwh_import"]
    readings = readings.select(*columns, F.lit(False).alias("_before"))
    if before is not None:
        readings = readings.unionByName(before.select(*columns, F.lit(True).alias("_before")))
    r = _of_billable_meters(readings, meters).select("meter_id", "ts_utc", "ingest_seq", "mult", "_before", dec("kwh_import", KWH).alias("kwh"))
    r = r.filter(F.col("kwh").isNotNull())
    ch = with_previous(r, ["meter_id"], ["ts_utc", "ingest_seq"], ["kwh"], chunk=chunk, with_chain_head=True).filter(~F.col("_before"))
    ch = assign_tariff_period(ch, tz).withColumn("year", F.year("local_date")).withColumn("month", F.month("local_date"))
    first_month = F.trunc(to_local(F.col("head_ts_utc"), tz).cast("date"), "month") == F.trunc("local_date", "month")
    base = F.when((F.col("prev_ts_utc") == F.col("head_ts_utc")) & first_month, F.col("head_kwh")).otherwise(F.col("prev_kwh"))
    step = F.col("kwh") - base
    counts = F.col("has_prev") & (F.col("ts_utc") != F.col("head_ts_utc")) & (step >= 0)
    return ch.select(
        "meter_id", "ts_utc", "ingest_seq", "year", "month", "local_date", F.hour("local_ts").alias("local_hour"), "period", "kwh",
        F.when(counts, (step * F.col("mult")).cast(ENERGY)).alias("energy"),
    )


def daily_period_energy(steps: DataFrame) -> DataFrame:
    """The one aggregation every figure derives from: exact kWh per meter, local day and
    period (wide, p1..p6), with map-side partial sums.

    Readings are summed by groups of hours that share a period, so that the calendar is
    looked up for days and not for each reading."""
    hours = same_period_hours(F.col("local_hour"))
    parts = steps.filter(F.col("energy").isNotNull()).groupBy("meter_id", "local_date", hours.alias("hour")).agg(F.sum("energy").alias("energy"))
    date = F.col("local_date")
    parts = parts.withColumn("period", tariff_period(F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), F.col("hour"), F.lit(0), F.lit(0))))
    aggs = [F.sum(F.when(F.col("period") == p, F.col("energy"))).cast("decimal(38,6)").alias(p.lower()) for p in PERIODS]
    return parts.groupBy("meter_id", F.year(date).alias("year"), F.month(date).alias("month"), "local_date").agg(*aggs)


def monthly_period_energy(daily: DataFrame) -> DataFrame:
    """Exact kWh per meter, month and period (wide) from the daily aggregate."""
    return daily.groupBy(*CYCLE_KEY).agg(*[F.sum(p.lower()).alias(p.lower()) for p in PERIODS])


def counted_energy(readings: DataFrame, ends: DataFrame, tz: str = DEFAULT_TZ, before: DataFrame | None = None) -> DataFrame:
    """What the counters of all meters in ``ends`` counted per month and period (wide), without a
    multiplier, so that it can be saved and billed by any register: see ``multiplied``."""
    every = ends.select(F.col("meter_id").alias("id"), F.lit(True).alias("is_active"), F.lit(None).cast("double").alias("multiplier")).distinct()
    return monthly_period_energy(daily_period_energy(counter_steps(readings, every, tz, before=before)))


def multiplied(counted: DataFrame, meters: DataFrame) -> DataFrame:
    """Monthly energy of billable meters from what their counters counted."""
    own = billable_meters(meters).select(F.col("id").alias("meter_id"), multiplier("multiplier").alias("mult"))
    used = [(F.col(p.lower()).cast("decimal(20,2)") * F.col("mult")).cast(ENERGY).alias(p.lower()) for p in PERIODS]
    return counted.join(own, "meter_id").select(*CYCLE_KEY, *used)


def renew_counted_energy(counted: DataFrame, readings: DataFrame, ends: DataFrame, touched: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Saved ``counted_energy`` after readings arrived in the meters' months ``touched``; ``ends`` are
    those of all readings.  Counted again are these months and the next one with a reading, whose
    first step starts from them; readings of other months are not used."""
    w = Window.partitionBy("meter_id").orderBy("year", "month")
    months = ends.join(touched.select(*CYCLE_KEY, F.lit(True).alias("_new")), CYCLE_KEY, "left").withColumn("_new", F.coalesce("_new", F.lit(False)))
    months = months.withColumn("_again", F.col("_new") | F.lag("_new", 1, False).over(w))
    months = months.withColumn("_base", F.when(~F.lag("_again").over(w), F.lag("last").over(w))).filter("_again")
    start, end = month_bounds(F.col("year"), F.col("month"), tz)
    spans = F.broadcast(months.select(F.col("meter_id").alias("_meter"), start.alias("_start"), end.alias("_end")))
    within = (F.col("meter_id") == F.col("_meter")) & (F.col("ts_utc") >= F.col("_start")) & (F.col("ts_utc") < F.col("_end"))
    before = months.filter("_base is not null").select("meter_id", "_base.*")
    renewed = counted_energy(readings.join(spans, within, "left_semi"), months, tz, before)
    return counted.join(months, CYCLE_KEY, "left_anti").unionByName(renewed)


def month_baselines(ends: DataFrame, cycles: DataFrame) -> DataFrame:
    """As-of counters per billing cycle from the ``month_ends`` of all readings: last reading before
    the month (any age), the baseline (that, else the month's first) and the month's last
    reading.  The unbounded look-back runs over at most one row per month and meter."""
    agg = ends.select(*CYCLE_KEY, dec("first.kwh_import", KWH).alias("first_kwh"), dec("last.kwh_import", KWH).alias("last_kwh"))
    spine = cycles.select(*CYCLE_KEY).withColumn("_cycle", F.lit(True))
    both = spine.join(agg, CYCLE_KEY, "full")
    w = Window.partitionBy("meter_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("previous_end_kwh", F.last("last_kwh", ignorenulls=True).over(w))
    out = both.filter(F.col("_cycle"))
    return out.select(
        *CYCLE_KEY,
        F.col("previous_end_kwh").cast("decimal(18,3)").alias("previous_end_kwh"),
        F.coalesce("previous_end_kwh", "first_kwh").cast("decimal(18,3)").alias("baseline_kwh"),
        F.col("last_kwh").cast("decimal(18,3)").alias("end_kwh"),
    )


def _periods_long(wide: DataFrame, value_cols: dict[str, str], out_name: str) -> DataFrame:
    """Wide p1..p6 -> one row per period."""
    arr = F.array(*[F.struct(F.lit(p).alias("period"), F.col(c).alias("v")) for p, c in value_cols.items()])
    keys = [c for c in wide.columns if c not in value_cols.values()]
    return wide.select(*keys, F.inline(arr)).withColumnRenamed("v", out_name)


def energy_by_period(cycles: DataFrame, monthly: DataFrame) -> DataFrame:
    """kWh per cycle and period, all six listed, rounded half up to 3 decimals."""
    j = cycles.select(*CYCLE_KEY).join(monthly, CYCLE_KEY, "left")
    wide = j.select(*CYCLE_KEY, *[round_to(F.coalesce(p.lower(), F.lit(0)), 3, "decimal(20,3)").alias(p) for p in PERIODS])
    return _periods_long(wide, {p: p for p in PERIODS}, "kwh")


def max_power_by_period(readings: DataFrame, meters: DataFrame, cycles: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Peak power x multiplier per cycle and period, floored at 0, 3 decimals; rows with a
    power value count whether or not they carry a counter."""
    r = _billed_readings(readings, meters, "power_kw", tz)
    v = dec("power_kw", KW) * F.col("mult")
    aggs = [F.max(F.when(F.col("period") == p, v)).alias(p) for p in PERIODS]
    peaks = r.groupBy(*CYCLE_KEY).agg(*aggs)
    j = cycles.select(*CYCLE_KEY).join(peaks, CYCLE_KEY, "left")
    wide = j.select(*CYCLE_KEY, *[round_to(F.greatest(F.coalesce(p, F.lit(0)), F.lit(0)), 3, "decimal(18,3)").alias(p) for p in PERIODS])
    return _periods_long(wide, {p: p for p in PERIODS}, "max_kw")


def daily_breakdown(cycles: DataFrame, daily: DataFrame) -> DataFrame:
    """Every local calendar day of every cycle with its six rounded period cells and a total
    summed from the rounded cells."""
    first = F.make_date("year", "month", F.lit(1))
    days = cycles.select(*CYCLE_KEY, F.explode(F.sequence(first, F.last_day(first))).alias("day"))
    d = daily.withColumnRenamed("local_date", "day")
    j = days.join(d, [*CYCLE_KEY, "day"], "left")
    cells = [round_to(F.coalesce(p.lower(), F.lit(0)), 3, "decimal(20,3)").alias(f"{p.lower()}_kwh") for p in PERIODS]
    out = j.select(*CYCLE_KEY, "day", *cells)
    total = sum((F.col(f"{p.lower()}_kwh") for p in PERIODS[1:]), F.col("p1_kwh"))
    return out.withColumn("total_kwh", total.cast("decimal(20,3)"))


def reconcile_energy(cycles: DataFrame, baselines: DataFrame, monthly: DataFrame, meters: DataFrame) -> DataFrame:
    """Counter span versus the sum of period energies, and the gap between them."""
    mult = meters.select(F.col("id").alias("meter_id"), multiplier("multiplier").alias("mult"))
    j = cycles.select(*CYCLE_KEY).join(baselines, CYCLE_KEY, "left").join(monthly, CYCLE_KEY, "left").join(mult, "meter_id", "left")
    span = F.when(
        F.col("baseline_kwh").isNotNull() & F.col("end_kwh").isNotNull(),
        F.greatest((F.col("end_kwh") - F.col("baseline_kwh")) * F.col("mult"), F.lit(0)),
    ).otherwise(F.lit(0))
    periods = sum((F.coalesce(p.lower(), F.lit(0)) for p in PERIODS[1:]), F.coalesce("p1", F.lit(0)))
    j = j.select(*CYCLE_KEY, span.cast(ENERGY).alias("span"), periods.cast(ENERGY).alias("periods"))
    return j.select(
        *CYCLE_KEY,
        round_to(F.col("span"), 3, "decimal(20,3)").alias("total_energy_kwh"),
        round_to(F.col("periods"), 3, "decimal(20,3)").alias("total_energy_from_periods_kwh"),
        round_to(F.col("span") - F.col("periods"), 6, "decimal(24,6)").alias("validation_gap_kwh"),
    )


def resolve_pricing(pricing: DataFrame, months: Sequence[Month], overrides: dict | None = None) -> DataFrame:
    """Effective amounts per month: override, else the saved price, else 0, field by field.

    ``overrides`` maps an amount name to a value for every month, or ``(year, month)`` to a
    dict of amount overrides for that month.  An override of 0 counts."""
    spark = pricing.sparkSession
    months = check_months(months)
    ms = spark.createDataFrame(months, "year int, month int")
    saved = pricing.select("year", "month", *[dec(a, PRICE).alias(a) for a in AMOUNTS])
    saved = saved.dropDuplicates(["year", "month"])
    j = ms.join(F.broadcast(saved), ["year", "month"], "left")
    overrides = overrides or {}
    cols = []
    for a in AMOUNTS:
        val: Column = F.coalesce(F.col(a), F.lit(0).cast(PRICE))
        if a in overrides:
            val = F.lit(overrides[a]).cast(PRICE)
        for key, per in overrides.items():
            if isinstance(key, tuple) and a in per:
                y, m = key
                val = F.when((F.col("year") == y) & (F.col("month") == m), F.lit(per[a]).cast(PRICE)).otherwise(val)
        cols.append(val.cast(PRICE).alias(a))
    return j.select("year", "month", *cols)


def charge(used: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Money for the kWh ``p1`` to ``p6`` at the prices and fees beside them: each period's unrounded
    kWh times its price, rounded to cents, summed, plus both monthly fees in full."""
    costs = [
        # Narrow factors keep all decimals of their product, so it is rounded once.
        round_to(F.coalesce(F.col(p.lower()), F.lit(0)).cast("decimal(20,6)") * F.coalesce(F.col(f"{p.lower()}_price"), F.lit(0)).cast(PRICE), 2, "decimal(18,2)").alias(f"{p.lower()}_cost")
        for p in PERIODS
    ]
    j = used.select(*keys, *costs, F.coalesce("capacity_fee", F.lit(0)).alias("_cap"), F.coalesce("admin_fee", F.lit(0)).alias("_adm"))
    energy = sum((F.col(f"{p.lower()}_cost") for p in PERIODS[1:]), F.col("p1_cost"))
    j = j.withColumn("energy_cost_total", energy.cast("decimal(18,2)"))
    return j.select(
        *keys, *[f"{p.lower()}_cost" for p in PERIODS], "energy_cost_total",
        round_to(F.col("_cap"), 2, "decimal(18,2)").alias("capacity_fee"),
        round_to(F.col("_adm"), 2, "decimal(18,2)").alias("admin_fee"),
        round_to(F.col("energy_cost_total") + F.col("_cap") + F.col("_adm"), 2, "decimal(18,2)").alias("invoice_total"),
    )


def invoice_charges(cycles: DataFrame, monthly: DataFrame, prices: DataFrame) -> DataFrame:
    """Money per cycle at its month's prices."""
    return charge(cycles.select(*CYCLE_KEY).join(monthly, CYCLE_KEY, "left").join(F.broadcast(prices), ["year", "month"], "left"), CYCLE_KEY)


def rebill_corrections(readings: DataFrame, old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame], months: Sequence[Month],
                       tz: str = DEFAULT_TZ) -> DataFrame:
    """Invoices that differ between two pairs of (meters, prices), with the amount to charge or,
    below 0, to credit.  Meters' counters are reduced to months once, without a multiplier, and
    both billings start from there."""
    counted = counted_energy(readings, old[0].withColumnRenamed("id", "meter_id"), tz)

    def bill(meters: DataFrame, prices: DataFrame, name: str) -> DataFrame:
        monthly = multiplied(counted, meters)
        charged = invoice_charges(billing_cycles(meters, months, tz), monthly, resolve_pricing(prices, months))
        kwh = sum((F.coalesce(p.lower(), F.lit(0)) for p in PERIODS), F.lit(0))
        return charged.join(monthly, CYCLE_KEY, "left").select(
            *CYCLE_KEY, round_to(kwh.cast(ENERGY), 3, "decimal(20,3)").alias(f"{name}_kwh"), F.col("invoice_total").alias(f"{name}_total"))

    both = bill(*old, "old").join(bill(*new, "new"), CYCLE_KEY, "full")
    same = F.col("old_kwh").eqNullSafe(F.col("new_kwh")) & F.col("old_total").eqNullSafe(F.col("new_total"))
    owed = F.coalesce("new_total", F.lit(0)) - F.coalesce("old_total", F.lit(0))
    return both.filter(~same).select(*CYCLE_KEY, "old_kwh", "new_kwh", "old_total", "new_total", owed.cast("decimal(18,2)").alias("difference"))


def shown_serial(device_id: str = "device_id", device_uid: str = "device_uid") -> Column:
    """The serial a meter shows: device_id when set and not empty, else device_uid."""
    return F.when(F.col(device_id).isNotNull() & (F.col(device_id) != ""), F.col(device_id)).otherwise(F.col(device_uid))


class Billing:
    """All monthly billing figures for a set of months, sharing one pass over the readings."""

    def __init__(self, readings: DataFrame, meters: DataFrame, pricing: DataFrame, months: Sequence[Month],
                 tz: str = DEFAULT_TZ, overrides: dict | None = None, chunk: str = "day", work_dir: str | None = None,
                 ends: DataFrame | None = None, counted: DataFrame | None = None):
        """With ``work_dir`` the two reductions of the readings (meter x day x period energy
        and the monthly as-of counters) are written there once and every figure reads them
        back, so the readings are scanned once per reduction however many figures are asked.

        ``ends`` are the saved ``month_ends`` of all readings.  With them only readings of the
        billed months are read; without them also everything before.  With their saved
        ``counted_energy`` too, invoices need no readings."""
        self.months = check_months(months)
        first, end = months_span_utc(self.months, tz)
        history = readings.filter(F.col("ts_utc") < end)
        self.readings, self.meters, self.pricing, self.tz = history.filter(F.col("ts_utc") >= first), meters, pricing, tz
        self.overrides = overrides
        self.work_dir = work_dir
        self.cycles = billing_cycles(meters, self.months, tz)
        if ends is None:
            self.ends = month_ends(history.join(billable_meters(meters).select(F.col("id").alias("meter_id")), "meter_id", "left_semi"), tz)
            self.steps = counter_steps(history, meters, tz, chunk)
        else:
            self.ends = ends
            earlier = F.make_date("year", "month", F.lit(1)) < F.make_date(*map(F.lit, (*min(self.months), 1)))
            before = ends.filter(earlier).groupBy("meter_id").agg(F.max("last").alias("last")).select("meter_id", "last.*")
            self.steps = counter_steps(self.readings, meters, tz, chunk, before)
        self.daily = daily_period_energy(self.steps)
        self._baselines: DataFrame | None = None
        if work_dir:
            from ..runtime import materialize
            self.daily = materialize(self.daily, f"{work_dir}/daily_period_energy")
            self._baselines = materialize(self.baselines(), f"{work_dir}/month_baselines")
        self.monthly = monthly_period_energy(self.daily) if counted is None else multiplied(counted, meters)

    def baselines(self) -> DataFrame:
        if self._baselines is not None:
            return self._baselines
        return month_baselines(self.ends, self.cycles)

    def energy_by_period(self) -> DataFrame:
        return energy_by_period(self.cycles, self.monthly)

    def max_power_by_period(self) -> DataFrame:
        return max_power_by_period(self.readings, self.meters, self.cycles, self.tz)

    def daily_breakdown(self) -> DataFrame:
        return daily_breakdown(self.cycles, self.daily)

    def reconcile(self) -> DataFrame:
        return reconcile_energy(self.cycles, self.baselines(), self.monthly, self.meters)

    def prices(self) -> DataFrame:
        return resolve_pricing(self.pricing, self.months, self.overrides)

    def charges(self) -> DataFrame:
        return invoice_charges(self.cycles, self.monthly, self.prices())

    def invoices(self) -> DataFrame:
        """Flat monthly invoice per cycle, meters without readings included."""
        m = self.meters.select(
            F.col("id").alias("meter_id"), "slot_code", "owner_name", "parking_slot",
            shown_serial().alias("device_shown"),
            F.coalesce(F.col("multiplier"), F.lit(1.0)).cast("double").alias("multiplier"),
        )
        b = self.baselines().select(
            *CYCLE_KEY,
            F.col("previous_end_kwh").alias("previous_month_end_reading_kwh"),
            F.col("baseline_kwh").alias("month_start_baseline_reading_kwh"),
            F.col("end_kwh").alias("current_month_end_reading_kwh"),
        )
        ch = self.charges().select(*CYCLE_KEY, "energy_cost_total", "capacity_fee", "admin_fee", "invoice_total")
        out = (
            self.cycles.select(*CYCLE_KEY)
            .join(m, "meter_id", "left")
            .join(b, CYCLE_KEY, "left")
            .join(self.reconcile(), CYCLE_KEY, "left")
            .join(ch, CYCLE_KEY, "left")
        )
        return out.select(
            *CYCLE_KEY, F.lit(self.tz).alias("timezone"), "slot_code", "owner_name", "parking_slot", "device_shown",
            "multiplier", "previous_month_end_reading_kwh", "month_start_baseline_reading_kwh",
            "current_month_end_reading_kwh", "total_energy_kwh", "total_energy_from_periods_kwh",
            "validation_gap_kwh", "energy_cost_total", "capacity_fee", "admin_fee", "invoice_total",
        )


def invoices_on_request(readings: DataFrame, meters: DataFrame, pricing: DataFrame, requests: Sequence[tuple[int, int, int, dict]],
                        tz: str = DEFAULT_TZ) -> DataFrame:
    """One row for each request ``(meter_id, year, month, own prices)``, numbered from 1: the meter's
    invoice for that month, or the ``error`` that stands in its way.  Own prices and fees, by
    the names in ``AMOUNTS``, replace the saved ones for that request only.

    Only readings of the meters asked for are read, up to the end of the last month asked for."""
    spark = readings.sparkSession
    asked = [(i, m, y, mo, *[None if own.get(a) is None else float(own[a]) for a in AMOUNTS]) for i, (m, y, mo, own) in enumerate(requests, 1)]
    own = [f"own_{a}" for a in AMOUNTS]
    asked = spark.createDataFrame(asked, "request int, meter_id bigint, year int, month int, " + ", ".join(f"{a} double" for a in own))
    ids = sorted({r[0] for r in requests})
    months = sorted({(r[1], r[2]) for r in requests if 1 <= r[2] <= 12}) or [(1970, 1)]
    chosen = meters.filter(F.col("id").isin(ids))
    b = Billing(readings.filter(F.col("meter_id").isin(ids)), chosen, pricing, months, tz)

    wide = lambda long, value, suffix: long.groupBy(*CYCLE_KEY).pivot("period", PERIODS).agg(F.first(value)).select(
        *CYCLE_KEY, *[F.col(p).alias(f"{p.lower()}_{suffix}") for p in PERIODS])
    cells = [*[f"{p.lower()}_kwh" for p in PERIODS], "total_kwh"]
    days = b.daily_breakdown().groupBy(*CYCLE_KEY).agg(F.sort_array(F.collect_list(F.struct("day", *cells))).alias("days"))
    used = asked.join(b.monthly, CYCLE_KEY, "left").join(b.prices(), ["year", "month"], "left")
    used = used.withColumns({a: F.coalesce(dec(f"own_{a}", PRICE), F.col(a)) for a in AMOUNTS})

    known = chosen.select(F.col("id").alias("meter_id"), F.coalesce("is_active", F.lit(False)).alias("_active"))
    error = (F.when(F.col("_active").isNull(), "Meter not found").when(~F.col("_active"), "Meter is inactive")
             .when(~F.col("month").between(1, 12), "month must be between 1 and 12"))
    readings_and_energy = ["previous_month_end_reading_kwh", "month_start_baseline_reading_kwh", "current_month_end_reading_kwh",
                           "total_energy_kwh", "total_energy_from_periods_kwh"]
    money = [*[f"{p.lower()}_cost" for p in PERIODS], "energy_cost_total", "capacity_fee", "admin_fee", "invoice_total"]
    out = asked.drop(*own).join(known, "meter_id", "left").withColumn("error", error)
    for more in (b.invoices().select(*CYCLE_KEY, *readings_and_energy), wide(b.energy_by_period(), "kwh", "kwh"), wide(b.max_power_by_period(), "max_kw", "max_kw"), days):
        out = out.join(more, CYCLE_KEY, "left")
    out = out.join(charge(used, ["request"]), "request", "left")
    shown = [*readings_and_energy, *[f"{p.lower()}_{x}" for x in ("kwh", "max_kw") for p in PERIODS], *money, "days"]
    return out.select("request", "meter_id", "year", "month", "error", *[F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in shown])
