"""Access-log files to typed requests.

Lines are read with Spark's text source and parsed with one anchored regular
expression per field, all JVM-side.  Lines that do not have the combined
layout, or carry an impossible date, are not dropped silently: they go to the
rejected table with a reason, and never repeat an earlier record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
)

from crawlwatch.spark import store

# English month abbreviations, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# A double-quoted field in which a backslash escapes the next character.
# Possessive quantifiers keep matching linear on very long request lines.
_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_TIME = r"\[([0-9]{2})/(" + "|".join(MONTHS) + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\]"
# Apache combined format: %h %l %u [%t] "%r" %>s %b "%{Referer}i" "%{User-Agent}i"
COMBINED = (
    r"(?s)^([^ ]++) ([^ ]++) ([^ ]++) "
    + _TIME
    + " "
    + _QUOTED
    + r" ([0-9]{3}) ([0-9]++|-) "
    + _QUOTED
    + " "
    + _QUOTED
    + r"\z"
)
# Group numbers in COMBINED.
_G = dict(ip=1, ident=2, remote_user=3, day=4, mon=5, year=6, hh=7, mi=8, ss=9, offset=10,
          request=11, status=12, bytes=13, referer=14, agent=15)

REQUEST_COLUMNS = [
    "file_name", "line_no", "ip", "ident", "remote_user", "ts", "utc_offset",
    "request", "status", "bytes", "referer", "agent",
]

LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("value", StringType(), True),
    ]
)


def _text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The text scan of every ``*.log`` file under ``path``.

    Spark's readers pass over names that begin with ``_`` or ``.``; such a log
    file would go missing unseen, so it raises instead.
    """
    paths = [path] if isinstance(path, str) else list(path)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for folder in paths if isinstance(path, str) else []:
        hidden = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/[_.]*.log")
        found = hidden.getFileSystem(conf).globStatus(hidden)
        if found:
            raise ValueError(f"log files whose names begin with '_' or '.' can't be read: {found[0].getPath()}")
    return spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.log").text(paths)


def _line() -> Column:
    return F.regexp_replace("value", r"\r\z", "").alias("value")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every ``*.log`` file under ``path`` as (file_name, value) rows.

    Lines end at a line feed only; one trailing carriage return is removed.
    Files named ``*.log.1`` or ``*.txt`` are skipped.
    """
    return _text_lines(spark, path).select(F.col("_metadata.file_name").alias("file_name"), _line())


def read_logs(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every ``*.log`` file under ``path`` (a folder or a list of files) as
    (file_name, line_no, value) rows.

    The text is scanned once and stored under the checkpoint root, each line
    with its file split and a row id that is consecutive within the split.  A
    table with one row per split, counted from the stored lines, turns row ids
    into line numbers.  How Spark cuts the files can change from one scan to
    the next, so both sides must come from the same one.
    """
    lines = store(
        _text_lines(spark, path).select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            _line(),
        ),
        "log-lines",
    )
    splits = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first_id") + 1
    splits = store(splits.select("_path", "_block", first.alias("_offset")), "log-splits")
    return lines.join(splits, ["_path", "_block"]).select(
        "file_name", (F.col("_id") + F.col("_offset")).cast("bigint").alias("line_no"), "value"
    )


def only_log_files(lines: DataFrame) -> DataFrame:
    """Rows of files whose name ends in '.log'."""
    return lines.filter(F.col("file_name").endswith(".log"))


def _trimmed(c: str = "value") -> Column:
    # The line without trailing spaces, tabs and carriage returns.
    return F.rtrim(F.col(c), F.lit(" \t\r"))


def _month_number(mon: Column) -> Column:
    pairs = []
    for i, m in enumerate(MONTHS, start=1):
        pairs += [F.lit(m), F.lit(i)]
    return F.element_at(F.create_map(*pairs), mon)


def _wall_clock(day, mon, year, hh, mi, ss) -> Column:
    """Zone-less timestamp from text parts, null when the date or time is not real."""
    sec = ss.try_cast("int")
    ts = F.try_make_timestamp_ntz(
        year.try_cast("int"), _month_number(mon), day.try_cast("int"),
        hh.try_cast("int"), mi.try_cast("int"), sec,
    )
    # A second of 60 would roll over into the next minute.
    return F.when(sec < 60, ts)


# The host, ident and user tokens and the bracketed time at the start of a line.
_PREFIX_STAMP = (
    r"^[^ ]++ [^ ]++ [^ ]++ \[([0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}\]"
)
# (1-based position, length) of each part of 'dd/Mon/yyyy:HH:mm:ss'.
_STAMP_PARTS = {"day": (1, 2), "mon": (4, 3), "year": (8, 4), "hh": (13, 2), "mi": (16, 2), "ss": (19, 2)}

# Fields of a matched line joined by this control character, then split apart.
_SEP = "\u0001"
_JOINED = _SEP.join(f"${i}" for i in range(1, len(_G) + 1))


def _parsed(lines: DataFrame) -> DataFrame:
    # One regex pass tests the layout; the time comes from a short match at
    # the start of the line, so the filters on layout and date, which Spark
    # pushes below this projection, stay cheap.  After the filter, one more
    # pass rewrites the line into its fields; a line whose own text holds the
    # separator falls back to one extraction per field, so the result stays exact.
    staged = lines.select("*", _trimmed().alias("_v"))
    # 'dd/Mon/yyyy:HH:mm:ss' has a fixed width: one match, then substrings.
    when = F.regexp_extract(F.col("_v"), _PREFIX_STAMP, 1)
    t = {n: F.substring(when, pos, size) for n, (pos, size) in _STAMP_PARTS.items()}
    staged = staged.select(
        "*",
        F.col("_v").rlike(COMBINED).alias("_layout"),
        _wall_clock(t["day"], t["mon"], t["year"], t["hh"], t["mi"], t["ss"]).alias("ts"),
    )
    parts = F.split(F.regexp_replace("_v", COMBINED, _JOINED), _SEP, -1)
    staged = staged.select("*", F.when(F.col("_layout"), parts).alias("_parts"))
    fast = F.size("_parts") == len(_G)

    def g(name: str) -> Column:
        i = _G[name]
        return F.when(
            F.col("_layout"),
            F.when(fast, F.get(F.col("_parts"), i - 1)).otherwise(F.regexp_extract(F.col("_v"), COMBINED, i)),
        )

    return staged.select(
        *lines.columns,
        "_layout",
        "ts",
        g("ip").alias("ip"),
        g("ident").alias("ident"),
        g("remote_user").alias("remote_user"),
        g("offset").alias("utc_offset"),
        g("request").alias("request"),
        g("status").try_cast("int").alias("status"),
        F.when(g("bytes") != "-", g("bytes").try_cast("bigint")).alias("bytes"),
        g("referer").alias("referer"),
        g("agent").alias("agent"),
    )


def _rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, without a Filter node.

    A filter would be pushed below the parsing projection and re-run the
    regular expressions once per reference; exploding a one-element array
    keeps each expression computed once per row.
    """
    cols = df.columns
    return df.select(F.explode(F.when(cond, F.array(F.struct(*cols)))).alias("_r")).select(
        *[F.col("_r")[c].alias(c) for c in cols]
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed requests from (file_name, line_no, value) lines of ``.log`` files.

    One row per line with the combined layout and a real date; ``ts`` is the
    wall-clock time as written and ``utc_offset`` its offset text.
    """
    p = _parsed(only_log_files(lines)).select(*REQUEST_COLUMNS, "_layout")
    return _rows_where(p, F.col("_layout") & F.col("ts").isNotNull()).select(*REQUEST_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``.log`` files that are not requests, with reason 'format' or 'time'."""
    p = _parsed(only_log_files(lines)).select(
        "file_name",
        "line_no",
        "value",
        (F.col("_layout") & F.col("ts").isNotNull()).alias("_ok"),
        F.when(F.col("_layout"), F.lit("time")).otherwise(F.lit("format")).alias("reason"),
    )
    return _rows_where(p, ~F.col("_ok")).select("file_name", "line_no", "value", "reason")


# The bracketed time field at the first '[' of a line.
_FIRST_TIME = r"^[^\[]*+" + _TIME


def log_time(lines: DataFrame) -> DataFrame:
    """Wall-clock time and offset text of the bracketed time field of each line.

    Lines without such a field at their first '[' give no row; ``ts`` is null
    when the date or time is not real.
    """
    v = F.col("value")

    def g(i: int) -> Column:
        return F.regexp_extract(v, _FIRST_TIME, i)

    return (
        only_log_files(lines)
        .filter(v.rlike(_FIRST_TIME))
        .select(
            "file_name",
            "line_no",
            _wall_clock(g(1), g(2), g(3), g(4), g(5), g(6)).alias("ts"),
            g(7).alias("utc_offset"),
        )
    )
