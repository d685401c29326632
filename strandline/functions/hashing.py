"""Repeatable uniform numbers that do not depend on partitioning.

``u(s)`` is the first 13 hex digits of the MD5 of the UTF-8 text ``s`` read as an
integer and divided by 2^52, so it lies in [0, 1).  The text is
``"<seed>:<purpose>:<key1>:<key2>..."`` with numbers in plain decimal, so the same
row always draws the same number on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def seeded_text(seed: int, purpose: str, *keys: Column) -> Column:
    """The text ``seed:purpose:k1:...`` that :func:`uniform` hashes."""
    parts = [F.lit(f"{int(seed)}:{purpose}")] + [k.cast("string") for k in keys]
    return F.concat_ws(":", *parts)


def uniform_of_text(text: Column) -> Column:
    """u(text) in [0, 1) from the leading 52 bits of MD5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_52)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """u('seed:purpose:keys...') for the given key columns."""
    return uniform_of_text(seeded_text(seed, purpose, *keys))
