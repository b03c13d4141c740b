"""Lookup tables (owners, blocklist listings, threat reports) and delimited text I/O."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from crawlwatch.sources.records import read_records

# Lines in one file of a written report at most.
FILE_LINES = 500_000

# Declared schemas of the headerless lookup files, by kind.
LOOKUP_SCHEMAS = {
    "owners": StructType(
        [
            StructField("ip", StringType()),
            StructField("asn", LongType()),
            StructField("as_name", StringType()),
            StructField("cc", StringType()),
        ]
    ),
    "listings": StructType([StructField("zone", StringType()), StructField("ip", StringType())]),
    "threats": StructType(
        [
            StructField("ip", StringType()),
            StructField("threat_score", IntegerType()),
            StructField("visitor_type", StringType()),
        ]
    ),
}


def read_lookup(spark: SparkSession, path: str, kind: str, sep: str = ",") -> DataFrame:
    """A headerless delimited lookup file with its declared columns.

    Quoted fields keep commas, doubled quotes, line feeds and blanks; an empty
    unquoted field is null and a quoted empty field is the empty string.  Large
    files are read by many tasks.
    """
    options = {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # An empty unquoted field is null, a quoted empty field is ''.  The
        # null marker must differ from the empty value for the two to differ.
        "nullValue": "\u0000",
        "emptyValue": "",
        "mode": "FAILFAST",
        "multiLine": "true",
    }
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOOKUP_SCHEMAS[kind])
    return read_records(spark, path).select(F.from_csv("record", F.lit(schema), options).alias("row")).select("row.*")


def _field(c: Column, sep: str, quote_all: bool, quote_blanks: bool) -> Column:
    text = c.cast("string")
    needs = (
        text.contains(sep)
        | text.contains('"')
        | text.contains("\r")
        | text.contains("\n")
        | (text == F.lit(""))
    )
    if quote_blanks:
        needs = needs | text.rlike(r"^\s|\s$")
    if quote_all:
        needs = F.lit(True)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def delimited_lines(
    df: DataFrame,
    sep: str = ",",
    quote_all: bool = False,
    quote_blanks: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Each row as one delimited ``line``.

    A field is quoted (inner quotes doubled) when ``quote_all`` is set or it
    contains the separator, a quote, a carriage return or a line feed, or is
    empty; with ``quote_blanks`` also when it starts or ends with white space.
    Null is an empty unquoted field, numbers are plain decimals.
    """
    cols = list(columns or df.columns)
    parts = [_field(F.col(c), sep, quote_all, quote_blanks) for c in cols]
    return df.select(F.concat_ws(sep, *parts).alias("line"))


def write_report(
    df: DataFrame,
    path: str,
    sep: str = ",",
    quote_all: bool = False,
    quote_blanks: bool = False,
) -> None:
    """Write ``df`` as headerless delimited text files under ``path``, which must not exist yet.

    No file has more than ``FILE_LINES`` lines, so that each can be read back whole.
    """
    lines = delimited_lines(df, sep, quote_all, quote_blanks)
    lines.write.option("lineSep", "\n").option("maxRecordsPerFile", FILE_LINES).text(path)


def write_lookup(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a lookup table as headerless CSV that :func:`read_lookup` reads back exactly."""
    write_report(df, path, sep=sep, quote_blanks=True)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written report, as text.  A line feed inside quotes belongs to its line."""
    record = r'((?:[^"\n]++|"[^"]*+")*+)\n'
    files = spark.read.text(path, wholetext=True)
    return files.select(F.explode(F.regexp_extract_all("value", F.lit(record), F.lit(1))).alias("line"))


def first_field(line: str, sep: str) -> Column:
    """The value of a written line's first field."""
    quoted = F.regexp_extract(line, r'^"((?:[^"]++|"")*+)"', 1)
    return F.when(F.col(line).startswith('"'), F.replace(quoted, F.lit('""'), F.lit('"'))).otherwise(F.substring_index(line, sep, 1))
