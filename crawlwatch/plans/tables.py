"""Loading the input tables of a deployment from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlwatch.rules import Rules

# The shop site's blocklist answers are recorded under these zone names; its
# jobs use them in place of the public default zones.
SHOP_RULES = Rules(dnsbl_zones=("cbl.dnsbl.example", "zen.dnsbl.example"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests; the collector's ``received_at`` is not needed for sessions."""
    return table(spark, tables_dir, "requests")
