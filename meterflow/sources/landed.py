"""Readers of the landing zone, held as a table of text lines ``(file_name, line_no, line)``,
which ``read_lines`` makes from a folder of files.

Every reader binds a file's fields by that file's own header line, because the collector
writes the header once per day and its layout can change mid-file.  The header table has one
row per file and meets the lines in a join on file_name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import MAPPING_FALSE, MAPPING_TRUE, base_name, blank_to_null, lenient_double, lenient_int
from ..operators.ordering import fill_from_neighbours
from ..runtime import materialize

# The collector's day-file columns, in file order, for its three layouts.
LAYOUT_13 = ["timestamp_utc", "gateway", "unit", "device_uid", "serial", "volt_v", "current_a", "power_kw",
             "freq_hz", "pf", "kwh_import", "ok", "error"]
LAYOUT_12 = [c for c in LAYOUT_13 if c != "serial"]
LAYOUT_11 = [c for c in LAYOUT_12 if c != "device_uid"]
LAYOUTS = {11: LAYOUT_11, 12: LAYOUT_12, 13: LAYOUT_13}
HEADER_ALIASES = {"unit_id": "unit", "pow_kw": "power_kw"}

BACKFILL_COLUMNS = ["ts_utc", "gateway_host", "gateway_port", "unit_id", "volt_v", "current_a", "power_kw", "freq_hz",
                    "pf", "kwh_import"]
MAPPING_7 = ["gateway_host", "gateway_port", "unit_id", "slot_code", "description", "phase", "status"]
MAPPING_12 = MAPPING_7 + ["multiplier", "owner_name", "parking_slot", "is_active", "device_uid"]
MAPPING_KEYED = ["id", "match_key", "slot_code", "description", "status"]

CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'   # commas outside double quotes


def read_lines(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """The lines of all text files below ``folder``: ``file_name`` (its path from there),
    ``line_no`` from 1 and ``line``.

    Large files are read by several tasks.  Their lines are written under ``work_dir`` with their
    place in the part that a task read; counts of the parts before make line numbers of them."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = str(root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()).rstrip("/") + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    text = spark.read.option("recursiveFileLookup", True).text(folder)
    rows = text.select(F.substring_index(path, root, -1).alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
                       F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    rows = materialize(rows, f"{work_dir}/lines")
    parts = rows.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("file_name", "part", "first", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return rows.join(parts, ["file_name", "part"]).select("file_name", number.cast("int").alias("line_no"), "line")


def split_csv(line: Column) -> Column:
    """One CSV line -> its fields (comma separated, double-quote quoting).  Lines without a
    quote take a plain split; only quoted lines pay for the quote-aware pattern."""
    parts = F.split(line, CSV_SPLIT)
    quoted = F.transform(parts, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def field(fields: Column, names: Column, name: str) -> Column:
    """The field bound to column ``name`` by the list of column ``names``."""
    pos = F.array_position(names, F.lit(name))
    return F.when((pos > 0) & (pos <= F.size(fields)), F.element_at(fields, pos.cast("int")))


def _with_headers(lines: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Data lines (line_no > 1, not empty) with their file's header names and split fields."""
    heads = lines.filter(F.col("line_no") == 1).select("file_name", split_csv(F.col("line")).alias("_hdr"))
    heads = heads.dropDuplicates(["file_name"])
    if aliases:
        heads = heads.withColumn("_hdr", F.transform("_hdr", lambda x: _alias(F.trim(x), aliases)))
    else:
        heads = heads.withColumn("_hdr", F.transform("_hdr", lambda x: F.trim(x)))
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return data.join(heads, "file_name", "left").withColumn("_f", split_csv(F.col("line")))


def _alias(x: Column, aliases: dict[str, str]) -> Column:
    out = x
    for a, b in aliases.items():
        out = F.when(x == a, F.lit(b)).otherwise(out)
    return out


def readings_files(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_name").endswith(".csv") & base_name("file_name").startswith("readings_"))


def scan_readings_csv(lines: DataFrame, ragged: str = "repair") -> DataFrame:
    """Raw string fields of every readings day file, one row per data line.

    A line whose field count equals its header's binds by the header's names.  Otherwise,
    with ``ragged="repair"``, it binds by the collector layout with that many fields (NULL
    layout and fields when none fits); ``ragged="header"`` always binds by the header."""
    d = _with_headers(readings_files(lines), HEADER_ALIASES)
    n, hn = F.size("_f"), F.size("_hdr")
    layout_names = F.lit(None).cast("array<string>")
    for k, cols in LAYOUTS.items():
        layout_names = F.when(n == k, F.array(*[F.lit(c) for c in cols])).otherwise(layout_names)
    if ragged == "header":
        names, layout = F.col("_hdr"), hn
    else:
        names = F.when(n == hn, F.col("_hdr")).otherwise(layout_names)
        layout = F.when(n == hn, n).when(n.isin(*LAYOUTS.keys()), n)
    d = d.withColumn("_names", names).withColumn("layout", layout.cast("int"))
    return d.select("file_name", F.col("line_no").cast("int"), "layout",
                    *[field(F.col("_f"), F.col("_names"), c).alias(c) for c in LAYOUT_13])


def backfill_files(lines: DataFrame) -> DataFrame:
    return lines.filter(F.lower("file_name").endswith(".csv") & F.col("file_name").contains("backfill/"))


def scan_backfill_csv(lines: DataFrame) -> DataFrame:
    """Raw string fields of the backfill exports (host, port and unit in separate columns)."""
    files = backfill_files(lines)
    d = _with_headers(files)
    order = files.select("file_name").distinct().select(
        "file_name", F.dense_rank().over(Window.orderBy("file_name")).cast("int").alias("file_order"))
    d = d.join(order, "file_name")
    return d.select("file_name", "file_order", F.col("line_no").cast("int"),
                    *[field(F.col("_f"), F.col("_hdr"), c).alias(c) for c in BACKFILL_COLUMNS])


def _mapping_bool(x: Column) -> Column:
    lx = F.lower(x)
    return F.when(lx.isin(*MAPPING_TRUE), F.lit(True)).when(lx.isin(*MAPPING_FALSE), F.lit(False))


def scan_meter_mapping(lines: DataFrame) -> DataFrame:
    """Typed mapping rows from the three layouts: 7 columns, 12 columns and keyed by
    ``host:port|unit``.  Fields are trimmed; blank means NULL; port defaults to 502 and
    status to Activo.  A row needs an address (host and unit) or a serial."""
    files = lines.filter(F.col("file_name").contains("mapping/") & F.col("file_name").endswith(".csv"))
    d = _with_headers(files)
    names = sorted(set(MAPPING_12 + MAPPING_KEYED))
    for c in names:
        d = d.withColumn(f"_{c}", blank_to_null(F.trim(field(F.col("_f"), F.col("_hdr"), c))))
    key = F.col("_match_key")
    key_addr = F.substring_index(key, "|", 1)
    key_host = blank_to_null(F.trim(F.substring_index(key_addr, ":", 1)))
    key_port = blank_to_null(F.trim(F.when(key_addr.contains(":"), F.substring_index(key_addr, ":", -1))))
    key_unit = blank_to_null(F.trim(F.when(key.contains("|"), F.substring_index(key, "|", -1))))
    keyed = F.array_contains(F.col("_hdr"), "match_key")
    host = F.when(keyed, key_host).otherwise(F.col("_gateway_host"))
    port_t = F.when(keyed, key_port).otherwise(F.col("_gateway_port"))
    unit_t = F.when(keyed, key_unit).otherwise(F.col("_unit_id"))
    port = F.when(port_t.isNull(), F.lit(502)).otherwise(lenient_int(port_t))
    out = d.select(
        "file_name", F.col("line_no").cast("int"), host.alias("gateway_host"), port.cast("int").alias("gateway_port"),
        lenient_int(unit_t).alias("unit_id"), F.col("_slot_code").alias("slot_code"), F.col("_description").alias("description"),
        F.col("_phase").alias("phase"), F.coalesce(F.col("_status"), F.lit("Activo")).alias("status"),
        lenient_double(F.col("_multiplier")).alias("multiplier"), F.col("_owner_name").alias("owner_name"),
        F.col("_parking_slot").alias("parking_slot"), _mapping_bool(F.col("_is_active")).alias("is_active"),
        F.col("_device_uid").alias("device_uid"), F.size("_hdr").alias("_header_columns"), unit_t.alias("_unit_text"),
    )
    keep = (F.col("gateway_host").isNotNull() & F.col("_unit_text").isNotNull()) | F.col("device_uid").isNotNull()
    return out.filter(keep).drop("_unit_text")


MARKER = r"^=== RUN (.*) ===$"
AFTER_KINDS = {"[ingest]": "ingest", "[finalize]": "finalize", "[collector]": "collector"}


def split_probe_logs(lines: DataFrame, block: int = 4096) -> DataFrame:
    """Every non-blank log line tagged with its run: reply lines (``[ingest]``,
    ``[finalize]``, ``[collector]``) belong to the marker before them, probe output to the
    marker after it."""
    logs = lines.filter(F.col("file_name").contains("logs/") & F.col("file_name").endswith(".log"))
    logs = logs.filter(F.trim(F.regexp_replace("line", r"\s", " ")) != "")
    is_marker = F.col("line").rlike(MARKER)
    kind = F.when(is_marker, F.lit("marker"))
    for prefix, k in AFTER_KINDS.items():
        kind = kind.when(F.col("line").startswith(prefix), F.lit(k))
    kind = kind.otherwise(F.lit("probe"))
    logs = logs.withColumn("kind", kind).withColumn("_m", F.when(is_marker, F.regexp_extract("line", MARKER, 1)))
    filled = fill_from_neighbours(logs, ["file_name"], "line_no", "_m", block)
    run = F.when(F.col("kind") == "marker", F.col("_m")).when(F.col("kind") == "probe", F.col("_m_after")).otherwise(F.col("_m_before"))
    return filled.select("file_name", F.col("line_no").cast("int"), run.alias("run_start"), "kind", "line")
