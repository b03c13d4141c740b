"""String predicates and normalisations."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_any(c: Column | str, patterns: Iterable[str]) -> Column:
    """True when the value matches any regex anywhere; a null value is False."""
    pats = list(patterns)
    if not pats:
        return F.lit(False)
    joined = "|".join(f"(?:{p})" for p in pats)
    return F.coalesce(_col(c).rlike(joined), F.lit(False))


def contains_any(c: Column | str, needles: Iterable[str]) -> Column:
    """True when the value contains any literal substring; a null value is False."""
    return matches_any(c, [re.escape(n) for n in needles])


def normalise_zone(c: Column | str) -> Column:
    """Blocklist zone as compared: trimmed, lower-cased, one trailing dot dropped."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), r"\.\z", "")


def status_class(c: Column | str) -> Column:
    """'2xx'..'5xx' by the hundreds digit of an HTTP status, else 'other'."""
    s = _col(c)
    hundreds = F.floor(s / 100)
    return (
        F.when(s.isNull(), F.lit("other"))
        .when((s >= 200) & (s < 600), F.concat(hundreds.cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )


# Epoch as a zone-less literal, so that no session time zone is involved.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, as a bigint."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(c))
