"""Age bands and date arithmetic for listener and track attributes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Right-closed age bands on 18, 24, 34, 44, 54, 64, 100; the lowest band includes 18.
AGE_BANDS: list[tuple[str, int, int]] = [
    ("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
    ("45-54", 45, 54), ("55-64", 55, 64), ("65-100", 65, 100),
]
AGE_BAND_LABELS: list[str] = [b for b, _, _ in AGE_BANDS]
_EDGES = [18, 24, 34, 44, 54, 64, 100]


def age_band(age: Column, include_lowest: bool = True) -> Column:
    """Band label of an age; ages outside the bands or null give null."""
    lo = (age >= _EDGES[0]) if include_lowest else (age > _EDGES[0])
    expr = F.when(lo & (age <= _EDGES[1]), F.lit(AGE_BAND_LABELS[0]))
    for label, left, right in zip(AGE_BAND_LABELS[1:], _EDGES[1:-1], _EDGES[2:]):
        expr = expr.when((age > left) & (age <= right), F.lit(label))
    return expr


def band_midpoint(band: Column) -> Column:
    """'lo-hi' gives (lo + hi) / 2; anything without two numeric parts gives null."""
    parts = F.split(band, "-")
    lo = F.try_element_at(parts, F.lit(1)).try_cast("double")
    hi = F.try_element_at(parts, F.lit(2)).try_cast("double")
    return F.when(F.size(parts) == 2, (lo + hi) / 2)


def music_age(year: Column, reference_year: int = 2024) -> Column:
    """Years between the release and ``reference_year``."""
    return (F.lit(reference_year) - year).cast("int")


def recency_decay(year: Column, as_of: _dt.date | str = "2024-12-31", half_rate: float = 0.5) -> Column:
    """exp(-rate · days / 365.25), days from 1 January of the release year to ``as_of``."""
    as_of_col = F.lit(str(as_of)).cast("date")
    days = F.datediff(as_of_col, F.make_date(year, F.lit(1), F.lit(1)))
    return F.exp(F.lit(-half_rate) * days / F.lit(365.25))
