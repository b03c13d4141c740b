"""Records of quoted text files that may hold line feeds, read by many tasks per file.

A line feed ends a record only where an even number of quotes lies before it
in the file.  Lines are read in any splits that Spark cuts.  Quotes are counted
by split and by blocks of lines, and the counts are summed in the order of the
file; so it is known for every block whether it begins inside quotes.  Only the
few blocks that hold a broken record are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlwatch.spark import store

# Lines that are put in order together, as a power of two.
_BLOCK_BITS = 10


def _before(count: str, order: str, *within: str) -> Column:
    """The sum of ``count`` over all earlier rows."""
    rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(rows), F.lit(0))


def read_records(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """Every record of the text files under ``path``, as one column ``record`` without its line end.

    ``quote`` may stand only around fields and, doubled, inside quoted ones.
    Records end at a line feed, with or without a carriage return; a file's
    last one may lack it.  Blank lines between records are left out.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    odd = F.length(F.regexp_replace("value", f"[^{quote}]", "")) % 2
    lines = store(
        text.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("line"),
            odd.alias("odd"),
            "value",
        ),
        "record-lines",
    ).withColumn("block", F.shiftright("line", _BLOCK_BITS))
    # Only lines with an odd number of quotes open or close a broken record.
    blocks = store(lines.groupBy("file", "split", "block").agg(F.sum("odd").alias("odds")), "record-blocks")
    splits = blocks.groupBy("file", "split").agg(F.sum("odds").alias("odds"))
    splits = splits.select("file", "split", _before("odds", "split", "file").alias("earlier"))
    blocks = blocks.withColumn("inside", _before("odds", "block", "file", "split")).join(splits, ["file", "split"])
    blocks = blocks.select("file", "split", "block", "odds", (F.col("earlier") + F.col("inside")).alias("odds_before"))
    broken = store(blocks.where((F.col("odds") > 0) | (F.col("odds_before") % 2 == 1)), "broken-blocks").drop("odds")

    keys = ["file", "split", "block"]
    whole = lines.join(broken, keys, "left_anti").select(F.col("value").alias("record"))
    parts = lines.join(broken, keys).withColumn("odds_before", F.col("odds_before") + _before("odd", "line", *keys))
    single = (F.col("odds_before") % 2 == 0) & (F.col("odd") == 0)
    number = F.floor(F.col("odds_before") / 2)
    pieces = F.sort_array(F.collect_list(F.struct("split", "line", "value")))
    joined = parts.where(~single).groupBy("file", number.alias("number")).agg(F.array_join(pieces["value"], "\n").alias("record"))
    records = whole.union(parts.where(single).select("value")).union(joined.select("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
