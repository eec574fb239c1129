"""Delivery CSV files: listing, header layouts, strict and tolerant loads.

Files land in a drop folder.  They are read line by line, a large file by many
tasks, and every parse step is a Spark expression:

* a record starts on a line where no quote is open; a quoted line break
  continues the record on the next line.  Quotes are counted per block of
  lines; the few block counts, added up, tell what is open where a block starts;
* fields split on commas outside double quotes, ``""`` inside quotes is one
  quote and enclosing quotes are removed -- one regular expression, JVM-side;
* each file's header binds its columns by name, ignoring case, so files with
  reordered, missing or extra columns load correctly (one parse for all
  layouts; the header map per file is a small broadcast side).

Only facts about files and blocks are gathered; rows stay distributed.
"""

from __future__ import annotations

import os
import re
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..operators.sizing import sized_broadcast
from ..session import shared_root
from ..schemas import DATE_COLUMNS, FEED_COLUMNS, FEED_TYPES, INTEGER_COLUMNS

DEFAULT_PREFIX = "preprocessing/"
CSV_PATH_PATTERN = r".*\.csv"

# One CSV field, at the beginning of the record or after a comma: it ends at the
# next comma outside double quotes, wherever in the field the quotes stand.
_FIELD = r'(?:^|(?<=,))((?:[^",]++|"[^"]*+(?:"|\z))*+)'
#: Lines of a file that one task orders at a time.
BLOCK_LINES = 200_000

_INTEGER = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class StrictLoadError(RuntimeError):
    """A strict load found a row it cannot take; nothing was written."""


# -- reading the drop folder ---------------------------------------------------

def text_lines(files: DataFrame) -> DataFrame:
    """Lines of a text source with the file, its size and the block they were read from."""
    return files.select(F.col("_metadata.file_path").alias("_uri"), F.col("_metadata.file_size").alias("_size"),
                        F.col("_metadata.file_block_start").alias("_block"), "value")


def landed_lines(spark: SparkSession, drop_folder: str) -> DataFrame:
    """Every file under ``drop_folder`` as numbered lines: (file_path, line_no, line).

    ``file_path`` is relative to the drop folder.  Lines end at ``\\n``; a
    trailing line break yields a final empty line.
    """
    root = drop_folder.rstrip("/")
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root)
    return numbered_lines(text_lines(files), root)


def numbered_lines(lines: DataFrame, root: str) -> DataFrame:
    """Number the lines of files under ``root``, given as :func:`text_lines`.

    Several tasks may have read a file.  Each numbered its own lines; adding up
    the counts of the blocks before gives the line numbers in the file.  The
    lines are written to the shared folder first, so that counts and lines come
    from the same reading.
    """
    shared_root(lines.sparkSession)
    # Scan paths are URIs with percent-encoding; a literal '+' must survive decoding.
    decoded = F.url_decode(F.regexp_replace(F.col("_uri"), r"\+", "%2B"))
    root_path = urlparse(root).path if "://" in root or root.startswith("file:") else os.path.abspath(root)
    rel = F.regexp_extract(decoded, "^.*?" + re.escape(root_path.rstrip("/")) + "/(.*)$", 1)
    read = lines.select(rel.alias("file_path"), "_size", "_block", F.monotonically_increasing_id().alias("_place"),
                        F.col("value").alias("line")).checkpoint()
    blocks = (read.groupBy("file_path", "_block")
              .agg(F.count("*").alias("_n"), F.min("_place").alias("_first"), F.max("_size").alias("_size"),
                   F.sum(F.octet_length("line") + 1).alias("_bytes"))
              .checkpoint())  # Every parse step reads these few rows; their plan would be repeated in each.
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = read.join(sized_broadcast(starts), ["file_path", "_block"]).select(
        "file_path", (F.col("_before") + F.col("_place") - F.col("_first") + 1).alias("line_no"), "line")
    # A file whose last line has a line break too ends in an empty line; three bytes may be a byte order mark.
    ended = (blocks.groupBy("file_path").agg(F.sum("_n").alias("_n"), (F.max("_size") - F.sum("_bytes")).alias("_rest"))
             .where(F.col("_rest").isin(0, 3)).select("file_path", (F.col("_n") + 1).alias("line_no"), F.lit("").alias("line")))
    return numbered.unionByName(ended)


def select_files(lines: DataFrame, prefix: str = DEFAULT_PREFIX, pattern: str = CSV_PATH_PATTERN) -> DataFrame:
    """Lines of the files a load under ``prefix`` reads (path matches ``pattern`` as a whole)."""
    return lines.where(F.col("file_path").startswith(prefix) & F.col("file_path").rlike(f"^(?:{pattern})$"))


def base_name(path: Column) -> Column:
    """Text after the last '/', unchanged."""
    return F.substring_index(path, "/", -1)


def delivery_folder(path: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """The folder directly under ``prefix`` that holds the file; empty for a file in none."""
    return F.regexp_extract(F.substring(path, len(prefix) + 1, 1_000_000), "^([^/]*)/", 1)


def delivery_files(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per file a load under ``prefix`` reads: path, base name, header line, line count."""
    files = select_files(lines, prefix)
    return (files.groupBy("file_path")
            .agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
                 F.count(F.lit(1)).cast("bigint").alias("line_count"))
            .select("file_path", base_name(F.col("file_path")).alias("file_name"), "header", "line_count"))


# -- parsing -----------------------------------------------------------------------

def split_fields(record: Column) -> Column:
    """Raw field texts of one record (quotes still on)."""
    return F.regexp_extract_all(record, F.lit(_FIELD), 1)


def header_layout(header: Column) -> Column:
    """Header names, trimmed and lower-cased, in order."""
    return F.transform(split_fields(header), lambda x: F.lower(F.trim(
        F.when(x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
               F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')).otherwise(x))))


def records(lines: DataFrame) -> DataFrame:
    """Data records of each file: (file_path, line_no of the first line, text, multiline).

    Line 1 is the header and is not a record.  A line opens a new record when
    the quotes before it in the file are balanced.  Only lines of records that
    go over several lines are brought together.
    """
    data = lines.where(F.col("line_no") >= 2).select("file_path", "line_no", "line",
                                                     F.floor(F.col("line_no") / BLOCK_LINES).alias("_block"))
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    within = Window.partitionBy("file_path", "_block").orderBy("line_no")
    before = F.coalesce(F.sum("_quotes").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    data = data.withColumn("_quotes", quotes).withColumn("_odd", before)

    # Of each block: whether it leaves a quote open, and its last line that opens a record in either case.
    blocks = data.groupBy("file_path", "_block").agg(
        F.sum("_quotes").alias("_quotes"), *(F.max(F.when(F.col("_odd") == k, F.col("line_no"))).alias(f"_last{k}") for k in (0, 1)))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_open", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2)
    last = F.when(F.col("_open") == 0, F.col("_last0")).otherwise(F.col("_last1"))
    blocks = blocks.select("file_path", "_block", "_open", F.max(last).over(earlier).alias("_earlier"))

    lines = data.join(sized_broadcast(blocks), ["file_path", "_block"]).withColumn("_starts", F.col("_odd") == F.col("_open"))
    alone = F.col("_starts") & (F.col("_quotes") % 2 == 0)
    start = F.max(F.when(F.col("_starts"), F.col("line_no"))).over(within.rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("_start", F.coalesce(start, "_earlier"))
    single = lines.where(alone).select("file_path", "line_no", F.col("line").alias("text"), F.lit(False).alias("multiline"))
    parts = (lines.where(~alone).groupBy("file_path", "_start")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts")))
    return single.unionByName(parts.select(
        "file_path", F.col("_start").alias("line_no"), F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"),
        (F.size("_parts") > 1).alias("multiline")))


def parsed_records(lines: DataFrame) -> DataFrame:
    """Records with their fields: raw (quotes on), value (quotes off) and whether quoted."""
    recs = records(lines)
    raw = split_fields(F.col("text"))
    fields = F.transform(raw, lambda x: F.struct(
        x.alias("raw"),
        (x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)).alias("quoted"),
        F.when(x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
               F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')).otherwise(x).alias("value")))
    return recs.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def header_bindings(lines: DataFrame) -> DataFrame:
    """Per file: its layout and, for each feed column, the 0-based header position (first match)."""
    headers = lines.where(F.col("line_no") == 1).select("file_path", header_layout(F.col("line")).alias("layout"))
    pos = [(F.array_position("layout", F.lit(c)) - 1).alias(f"_pos_{c}") for c in FEED_COLUMNS]
    return headers.select("file_path", "layout", F.size("layout").alias("n_header"), *pos)


def _good(kind: str, v: Column) -> Column:
    if kind == "int":
        return v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()
    return v.rlike(_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()


def _kind(col: str) -> str | None:
    if col in INTEGER_COLUMNS:
        return "int"
    if col in DATE_COLUMNS:
        return "date"
    return None


def bound_rows(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Tolerant parse of the selected files: one row per non-empty record.

    For each feed column ``c``: ``_v_c`` the raw text bound by header name
    (NULL when the header lacks it or the row is short), ``_bad_c`` true when a
    non-empty value does not convert.  Also ``n_fields``, ``n_header``.
    """
    sel = select_files(lines, prefix)
    recs = parsed_records(sel).where(~((F.col("text") == "") & ~F.col("multiline")))
    heads = sized_broadcast(header_bindings(sel))
    j = recs.join(heads, "file_path", "inner")
    cols = []
    for c in FEED_COLUMNS:
        p = F.col(f"_pos_{c}")
        f = F.when((p >= 0) & (p < F.col("n_fields")), F.get(F.col("fields"), p))
        value = f["value"]
        empty = value.isNull() | (value == "")
        kind = _kind(c)
        if kind is None:
            # A quoted empty text field is '', an unquoted empty one NULL.
            text = F.when(empty & ~F.coalesce(f["quoted"], F.lit(False)), F.lit(None)).otherwise(value)
            cols += [text.alias(f"_v_{c}"), F.lit(False).alias(f"_bad_{c}")]
        else:
            cols += [F.when(~empty, value).alias(f"_v_{c}"),
                     (~empty & ~F.coalesce(_good(kind, value), F.lit(False))).alias(f"_bad_{c}")]
    return j.select("file_path", "line_no", "n_fields", "n_header", *cols)


def _typed(c: str) -> Column:
    v = F.col(f"_v_{c}")
    kind = _kind(c)
    if kind == "int":
        return v.try_cast("bigint").alias(c)
    if kind == "date":
        return F.try_to_date(v, "yyyy-MM-dd").alias(c)
    return v.cast(FEED_TYPES[c]).alias(c)


def _any_bad() -> Column:
    bad = F.lit(False)
    for c in FEED_COLUMNS:
        bad = bad | F.col(f"_bad_{c}")
    return bad


def tolerant_rows(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Convertible rows of every selected file, bound by header name, with the file's path."""
    return bound_rows(lines, prefix).where(~_any_bad()).select(*[_typed(c) for c in FEED_COLUMNS], "file_path")


def stage_tolerant(lines: DataFrame, scan_time: datetime, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """As :func:`tolerant_rows`, with file name and scan time."""
    return tolerant_rows(lines, prefix).select(*FEED_COLUMNS, base_name(F.col("file_path")).alias("file_name"),
                                               F.lit(scan_time).cast("timestamp").alias("insertion_datetime"))


def quarantine(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Rows the tolerant load skips: file, first line, first failing column, its raw text, reason."""
    rows = bound_rows(lines, prefix).where(_any_bad())
    first = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for c in reversed(FEED_COLUMNS):
        first = F.when(F.col(f"_bad_{c}"), F.lit(c)).otherwise(first)
        value = F.when(F.col(f"_bad_{c}"), F.col(f"_v_{c}")).otherwise(value)
    reason = F.when(first.isin(*DATE_COLUMNS), F.lit("bad_date")).otherwise(F.lit("bad_integer"))
    return rows.select("file_path", "line_no", first.alias("column"), value.alias("value"), reason.alias("reason"))


def load_report(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per selected file: data rows, kept, skipped, short and long rows."""
    rows = bound_rows(lines, prefix)
    files = select_files(lines, prefix).select("file_path").distinct()
    per = (rows.groupBy("file_path")
           .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(_any_bad(), 1)).alias("skipped"),
                F.count(F.when(F.col("n_fields") < F.col("n_header"), 1)).alias("short"),
                F.count(F.when(F.col("n_fields") > F.col("n_header"), 1)).alias("long")))
    out = files.join(per, "file_path", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("rows", "skipped", "short", "long")}
    return out.select("file_path", z["rows"].alias("rows"), (z["rows"] - z["skipped"]).alias("kept"),
                      z["skipped"].alias("skipped"), z["short"].alias("short"), z["long"].alias("long"))


def bad_value_profile(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per file and typed column: failing values, their share of the file's rows, least bad text."""
    rows = bound_rows(lines, prefix)
    typed = [c for c in FEED_COLUMNS if _kind(c)]
    per_file = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("_rows"))
    stacked = rows.select("file_path", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_v_{c}").alias("value"), F.col(f"_bad_{c}").alias("bad"))
        for c in typed])).alias("_c")).select("file_path", "_c.*").where("bad")
    agg = (stacked.groupBy("file_path", "column")
           .agg(F.count(F.lit(1)).cast("bigint").alias("bad_values"), F.min("value").alias("sample_value")))
    j = agg.join(per_file, "file_path", "inner")
    return j.select("file_path", "column", "bad_values",
                    (F.col("bad_values") / F.col("_rows")).cast("double").alias("bad_rows_share"), "sample_value")


def header_groups(lines: DataFrame, feed_columns: tuple[str, ...] = FEED_COLUMNS) -> DataFrame:
    """Distinct header layouts of the .csv files with file counts, missing and extra feed columns.

    Names are taken as they stand between the commas, trimmed and lower-cased, quotes included.
    """
    csv = lines.where(F.col("file_path").rlike(r"\.csv$") & (F.col("line_no") == 1))
    layouts = csv.select(F.transform(F.split("line", ","), lambda name: F.lower(F.trim(name))).alias("columns"))
    feed = F.array(*[F.lit(c) for c in feed_columns])
    g = layouts.groupBy("columns").agg(F.count(F.lit(1)).cast("bigint").alias("n_files"))
    return g.select("columns", "n_files",
                    F.filter(feed, lambda c: ~F.array_contains(F.col("columns"), c)).alias("missing"),
                    F.filter("columns", lambda c: ~F.array_contains(feed, c)).alias("extra"))


# -- strict load ---------------------------------------------------------------------

def strict_rows(lines: DataFrame, path: str) -> DataFrame:
    """One file read by position against the 11 feed columns, with a per-row problem flag.

    Line 1 is skipped; each further line is a row, except a final empty line.
    Problems: not exactly 11 fields, a value that does not convert, or a
    line break inside quotes.
    """
    f = lines.where(F.col("file_path") == F.lit(path))
    last = f.agg(F.max("line_no")).first()[0]
    recs = parsed_records(f).where(~((F.col("line_no") == F.lit(last)) & (F.col("text") == "") & ~F.col("multiline")))
    cols, bad = [], F.col("multiline") | (F.col("n_fields") != len(FEED_COLUMNS))
    for i, c in enumerate(FEED_COLUMNS):
        v = F.get(F.col("fields"), F.lit(i))["value"]
        v = F.when(v != "", v)
        kind = _kind(c)
        if kind:
            bad = bad | (v.isNotNull() & ~F.coalesce(_good(kind, v), F.lit(False)))
        cols.append(v.alias(f"_v_{c}"))
    return recs.select("line_no", *cols, bad.alias("_problem"))


def stage_strict(lines: DataFrame, path: str) -> DataFrame:
    """Rows of one file by position; raises :class:`StrictLoadError` if any row is bad.

    The parse is materialised once (checkpoint), checked, and the returned
    plan reads the materialised rows, so the file is parsed once.
    """
    shared_root(lines.sparkSession)
    rows = strict_rows(lines, path).checkpoint(eager=True)
    if rows.where("_problem").limit(1).count():
        raise StrictLoadError(f"strict load of {path} found rows it cannot convert")
    return rows.select(*[_typed(c) for c in FEED_COLUMNS])
