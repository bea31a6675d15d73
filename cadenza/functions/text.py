"""Text column expressions: normalisation, artist/title splitting and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not a Unicode letter, decimal digit or underscore.
_NON_WORD = r"[^\p{L}\p{Nd}_]"
ARTIST_TITLE_SEPARATOR = " - "


def normalize_text(col: Column) -> Column:
    """Unicode lower case, non-word characters to spaces, runs of spaces collapsed, trimmed; null gives ''."""
    spaced = F.regexp_replace(F.lower(col), _NON_WORD, " ")
    return F.coalesce(F.trim(F.regexp_replace(spaced, " +", " ")), F.lit(""))


def tokens(normalized: Column) -> Column:
    """Space-separated tokens of normalised text; '' gives an empty array."""
    return F.when(normalized == "", F.array().cast("array<string>")).otherwise(F.split(normalized, " "))


def split_artist_title(text: Column, artist: Column | None = None) -> tuple[Column, Column]:
    """Artist and title from 'Artist - Title' text.

    The artist is ``artist`` when given and not null, else the text before the first
    separator, else ''. The title is everything after the first separator, or the whole
    text when there is none.
    """
    pos = F.instr(text, ARTIST_TITLE_SEPARATOR)
    before = F.when(pos > 0, F.substr(text, F.lit(1), pos - 1))
    after = F.when(pos > 0, F.substr(text, pos + len(ARTIST_TITLE_SEPARATOR))).otherwise(text)
    resolved_artist = F.coalesce(artist, before, F.lit("")) if artist is not None else F.coalesce(before, F.lit(""))
    return resolved_artist, after


def title_case(col: Column) -> Column:
    """Upper-case the first letter after every non-letter and lower-case the rest."""
    marked = F.regexp_replace(col, r"([^\p{L}])", "$1\u0001")
    return F.array_join(F.transform(F.split(marked, "\u0001"), lambda p: F.initcap(p)), "")
