"""Identifier and repeatable-randomness expressions.

Randomness is *keyed*: a draw is a pure function of (seed, purpose, key), so it does not
depend on partitioning, task retries or executor loss, and any engine with MD5 can
reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 URL namespace for name-based UUIDs.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"
_TWO_POW_52 = float(2 ** 52)


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text of ``col``."""
    return F.sha2(col.cast("string"), 256)


def uuid5_url(name: Column) -> Column:
    """UUID version 5 in the URL namespace of ``name`` (UTF-8), canonical lower-case form."""
    digest = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    variant = F.lower(F.hex(F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def keyed_uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """Uniform double in (0, 1) from MD5 of 'seed|purpose|key...'; the same inputs give the same value."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys])
    top = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (top + F.lit(0.5)) / F.lit(_TWO_POW_52)


def round_half_even(col: Column, places: int = 0) -> Column:
    """Round to ``places`` decimals, ties to even, on the double value (as NumPy does)."""
    if places == 0:
        return F.rint(col)
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clip(col: Column, lo: float | None, hi: float | None) -> Column:
    """Clip into [lo, hi]; null stays null (``least``/``greatest`` alone would skip nulls)."""
    out = col
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(out)
