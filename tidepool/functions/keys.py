"""Small column helpers shared by several jobs: hashing, naming, text cleanup."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-width characters that never count as content: ZWSP, ZWNJ, ZWJ, word joiner, BOM.
ZERO_WIDTH_CLASS = "[\\x{200B}\\x{200C}\\x{200D}\\x{2060}\\x{FEFF}]"


def unit_hash(seed: int | str, *cols: str | Column) -> Column:
    """Reproducible number in [0, 1) from a seed and key columns.

    The first 8 hex digits of md5('<seed>:<k1>-<k2>...') read as an unsigned
    32-bit number, divided by 2**32. It depends only on the key values, never
    on partitioning or row order, so a split is the same on every run.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    text = F.concat(F.lit(f"{seed}:"), F.concat_ws("-", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def snake_case(name: str) -> str:
    """Column name for a message key: 'Vehicle Type' -> vehicle_type, 'UserID' -> user_id."""
    s = re.sub(r"[^0-9A-Za-z]+", "_", name.strip())
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    return re.sub(r"_+", "_", s).strip("_").lower()


def strip_edges(text: Column) -> Column:
    """Remove white space and zero-width characters at both ends."""
    edge = f"(?U)(\\s|{ZERO_WIDTH_CLASS})+"
    return F.regexp_replace(text, f"^{edge}|{edge}$", "")


def nfc(text: Column) -> Column:
    """Unicode NFC form, computed in the JVM by the ICU library that Spark ships for collations.

    The library can't take null, and Spark may evaluate the call before the condition, so it never gets one.
    """
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                               F.coalesce(text, F.lit("")), F.lit(False))
    return F.when(text.isNotNull(), composed)


def normalise_label(text: Column) -> Column:
    """Canonical form of a free-text label so that case and spacing never matter.

    Unicode NFC, zero-width characters removed, trimmed, inner white space
    collapsed to one space, lower-cased.
    """
    t = F.regexp_replace(nfc(text), ZERO_WIDTH_CLASS, "")
    t = F.regexp_replace(F.regexp_replace(t, "(?U)^\\s+|\\s+$", ""), "(?U)\\s+", " ")
    return F.lower(t)
