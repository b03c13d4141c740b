"""Checks of the input tables: prefixes, owner conflicts, zone spellings, late lines, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlwatch.functions import ipv4_to_long, normalise_zone
from crawlwatch.functions.text import ntz_micros

_CIDR = r"^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})/([0-9]{1,2})\z"


def prefix_validation(prefixes: DataFrame) -> DataFrame:
    """Status of each distinct prefix text ('valid', 'host_bits', 'invalid', 'ipv6'), rows and owners."""
    raw = F.col("cidr")
    text = F.trim(raw)
    shaped = text.rlike(_CIDR)
    addr = ipv4_to_long(F.when(shaped, F.regexp_extract(text, _CIDR, 1)))
    length = F.when(shaped, F.regexp_extract(text, _CIDR, 2).try_cast("int"))
    well_formed = addr.isNotNull() & F.coalesce(length.between(0, 32), F.lit(False))
    host_mask = F.expr("shiftleft(1L, 32 - least(greatest(_len, 0), 32)) - 1")
    per_text = prefixes.groupBy("cidr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("asn", "as_name", "cc")).alias("owners"),
    )
    checked = per_text.withColumn("_addr", addr).withColumn("_len", length).withColumn("_ok", well_formed)
    status = (
        F.when(F.coalesce(raw.contains(":"), F.lit(False)), F.lit("ipv6"))
        .when(~F.col("_ok"), F.lit("invalid"))
        .when(F.col("_addr").bitwiseAND(host_mask) == 0, F.lit("valid"))
        .otherwise(F.lit("host_bits"))
    )
    return checked.select("cidr", status.alias("status"), "rows", "owners")


def owner_conflicts(owners: DataFrame) -> DataFrame:
    """Addresses with more than one distinct (asn, as_name, cc) record."""
    return (
        owners.groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct("asn", "as_name", "cc")).alias("_tuples"),
            F.array_sort(F.collect_set("as_name")).alias("names"),
        )
        .filter(F.col("_tuples") > 1)
        .select("ip", "records", "names")
    )


def listing_zone_counts(listings: DataFrame) -> DataFrame:
    """Rows, distinct addresses and raw spellings per normalised blocklist zone."""
    return (
        listings.withColumn("_zone", normalise_zone("zone"))
        .groupBy(F.col("_zone").alias("zone_norm"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ip").alias("ips"),
            F.count_distinct("zone").alias("spellings"),
        )
        .withColumnRenamed("zone_norm", "zone")
    )


def late_log_lines(parsed: DataFrame, lines_per_block: int = 1_000_000) -> DataFrame:
    """Lines whose time is earlier than the latest time of the valid lines before them in the file.

    Each file is cut into blocks of line numbers, so that one very large file
    is scanned by several tasks: a running maximum inside each block, and a
    small table of block maxima carries the maximum from block to block.
    """
    t = parsed.select("file_name", "line_no", "ts").withColumn(
        "_block", F.floor((F.col("line_no") - 1) / lines_per_block)
    ).withColumn("_us", ntz_micros("ts"))
    inside = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    t = t.withColumn("_prev_in_block", F.max("_us").over(inside))
    blocks = t.groupBy("file_name", "_block").agg(F.max("_us").alias("_block_max"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev_blocks", F.max("_block_max").over(earlier)).drop("_block_max")
    j = t.join(blocks, ["file_name", "_block"], "inner")
    prev = F.greatest(F.col("_prev_in_block"), F.col("_prev_blocks"))
    return (
        j.withColumn("_prev", prev)
        .filter(F.col("_us") < F.col("_prev"))
        .select(
            "file_name",
            "line_no",
            "ts",
            F.floor((F.col("_prev") - F.col("_us")) / 1_000_000).cast("bigint").alias("lag_s"),
        )
    )


def duplicate_deliveries(requests: DataFrame) -> DataFrame:
    """Records delivered more than once, identical in every column, with the number of copies."""
    cols = requests.columns
    return (
        requests.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
