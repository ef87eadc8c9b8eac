"""Validation of the raw impression log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import lenient_number


def valid_flag(flag: str | Column = "is_click") -> Column:
    """True when the flag, trimmed of blanks, reads as exactly 0 or 1 (``'1.0'`` and ``' 1'`` do)."""
    value = lenient_number(flag)
    return F.coalesce(value.isin(0.0, 1.0), F.lit(False))


@dataclass
class IngestedImpressions:
    clean: DataFrame
    quarantine: DataFrame


def split_impressions(raw: DataFrame) -> IngestedImpressions:
    """Separate the log into one clean row per ``imp_id`` and one quarantined row per bad ``imp_id``.

    Redelivered impressions are exact copies, so a row's validity is the same for every copy.
    Filtering before de-duplicating therefore loses nothing, and each side shuffles only its own
    rows on ``imp_id``. The clean side casts the flag to ``INT``; the quarantine keeps every
    original column verbatim.
    """
    ok = valid_flag("is_click")
    clean = (
        raw.where(ok)
        .dropDuplicates(["imp_id"])
        .select(
            "imp_id",
            "ua",
            lenient_number("is_click").cast("int").alias("is_click"),
            "shown_at",
            "logged_at",
        )
    )
    quarantine = raw.where(~ok).dropDuplicates(["imp_id"])
    return IngestedImpressions(clean=clean, quarantine=quarantine)
