"""Fuzzy string scores as column expressions.

score(a, b) = 100 · (1 − edit distance / longer length), raised to at least 90 when one
non-empty string contains the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def similarity(a: Column, b: Column) -> Column:
    """Edit-distance similarity in [0, 100] of two lower-cased strings."""
    longer = F.greatest(F.length(a), F.length(b))
    base = F.when(longer == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - F.levenshtein(a, b) / longer))
    contained = (F.length(a) > 0) & (F.length(b) > 0) & ((F.instr(a, b) > 0) | (F.instr(b, a) > 0))
    return F.when(contained, F.greatest(base, F.lit(90.0))).otherwise(base)
