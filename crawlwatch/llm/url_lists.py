"""Judging captures by the URL lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _parts(url: Column) -> tuple[Column, Column]:
    """The lower-case host of a URL or list entry, and the segments of its path."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    place = F.regexp_extract(rest, r"^[^?#]*+", 0)
    host = F.regexp_replace(F.substring_index(place, "/", 1), r"^.*@|:[0-9]*$|\.+(?=:|$)", "")
    path = F.filter(F.split(F.regexp_replace(place, r"^[^/]*+", ""), "/"), lambda s: s != "")
    return F.lower(host), path


def validity(changes: DataFrame) -> DataFrame:
    """``entry, listed_from, listed_until``: when each entry was in force.

    ``changes`` has the dated rows ``entry, listed, changed_at``.  An entry
    holds from the time it is listed until it is taken off, or for good
    (``listed_until`` null).  Of changes at one time the listing one counts.
    Rows with a null or blank entry or a null time are left out; a null
    ``listed`` counts as taken off.
    """
    host, path = _parts(F.col("entry"))
    entry = F.concat_ws("/", F.regexp_replace(host, r"^\.+", ""), F.array_join(path, "/"))
    named = changes.select(F.regexp_replace(entry, "/$", "").alias("entry"), F.coalesce("listed", F.lit(False)).alias("listed"), "changed_at")
    dated = named.where("entry <> '' AND changed_at IS NOT NULL").groupBy("entry", "changed_at").agg(F.max("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("entry").orderBy("changed_at"))
    return dated.select("entry", "listed", F.col("changed_at").alias("listed_from"), until.alias("listed_until")).where("listed").drop("listed")


def filter_urls(captures: DataFrame, changes: DataFrame, url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked_by``: the entry in force at fetch time that covers the URL, or null.

    An entry names a host, which covers its subdomains, or a host and the
    first segments of a path.  Of several entries the longest is given.
    Captures without a URL or a time are covered by none.  Each distinct URL
    and time is judged once, so a page fetched over and over, or repeated
    rows, add no work to the join.
    """
    periods = validity(changes)
    depth = periods.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    host, path = _parts(F.col("url"))
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(path), F.lit(depth))), lambda n: F.array_join(F.slice(path, 1, n), "/")
    )
    covers = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.when(p == "", h).otherwise(F.concat_ws("/", h, p)))))
    asked = captures.select(F.col(url_column).alias("url"), F.col(time_column).alias("at")).dropna().distinct()
    keys = asked.select("url", "at", F.explode(covers).alias("entry"))
    in_force = (F.col("at") >= F.col("listed_from")) & (F.col("listed_until").isNull() | (F.col("at") < F.col("listed_until")))
    found = keys.join(periods, "entry").where(in_force).groupBy("url", "at").agg(F.max_by("entry", F.struct(F.length("entry"), "entry")).alias("entry"))
    found = found.select(F.struct("url", "at").alias("capture"), F.col("entry").alias("found_entry"))
    kept = [captures[c] for c in captures.columns if c != "blocked_by"]
    same = F.struct(captures[url_column].alias("url"), captures[time_column].alias("at")) == found["capture"]
    return captures.join(found, same, "left").select(*kept, found["found_entry"].alias("blocked_by"))
