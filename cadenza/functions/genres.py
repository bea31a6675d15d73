"""Genre vocabularies and the column expressions that match free text against them.

The vocabularies are plain data so callers can swap them; matching is done with
built-in ``contains`` expressions, which stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag taxonomy: family -> keywords; the first family with a keyword that is a
# substring of the lower-cased tags wins.
TAG_TAXONOMY: list[tuple[str, list[str]]] = [
    ("rock", ["rock", "metal", "punk", "alternative", "grunge", "hard rock", "classic rock"]),
    ("electronic", ["electronic", "edm", "house", "techno", "dubstep", "trance"]),
    ("hip_hop", ["hip-hop", "rap", "trap", "drill"]),
    ("pop", ["pop", "dance pop", "k-pop", "electropop", "synth pop"]),
    ("classical", ["classical", "baroque", "orchestra", "piano"]),
    ("jazz", ["jazz", "bebop", "fusion", "blues", "funk"]),
    ("folk", ["folk", "acoustic", "singer-songwriter", "bluegrass", "americana"]),
    ("latin", ["latin", "reggae", "salsa", "bachata", "afrobeat"]),
    ("rb_soul", ["r&b", "soul", "motown"]),
    ("country", ["country", "bluegrass", "americana"]),
    ("religious", ["christian", "gospel", "worship", "spiritual"]),
]

# Label taxonomy used to group single genre labels into families.
LABEL_TAXONOMY: list[tuple[str, list[str]]] = [
    ("rock", ["rock", "metal", "punk", "alternative", "grunge", "indie"]),
    ("electronic", ["electronic", "dance", "edm", "house", "techno", "dubstep"]),
    ("hip_hop", ["hip-hop", "rap", "trap", "drill"]),
    ("pop", ["pop", "teen pop", "dance pop", "k-pop"]),
    ("classical", ["classical", "baroque", "orchestra"]),
    ("jazz", ["jazz", "bebop", "fusion"]),
    ("folk", ["folk", "acoustic", "singer-songwriter"]),
    ("rb_soul", ["rnb", "r&b", "soul", "motown"]),
    ("country", ["country", "bluegrass", "americana"]),
    ("world", ["latin", "reggae", "afrobeat", "world"]),
    ("religious", ["christian", "gospel", "spiritual", "worship"]),
]

# Every family a track can get from the tag taxonomy, in report order.
TAG_FAMILIES: list[str] = [f for f, _ in TAG_TAXONOMY] + ["other", "unknown"]

# The twelve genre words of the multi-label flags, in order; the thirteenth flag is "other".
GENRE_WORDS: list[str] = [
    "rock", "pop", "hip hop", "rap", "electronic", "dance",
    "jazz", "classical", "r&b", "country", "indie", "folk",
]

# Keyword flags over normalised tag text.
KEYWORD_FLAGS: list[tuple[str, list[str]]] = [
    ("has_dance_related", ["dance", "edm", "club", "party", "disco"]),
    ("has_acoustic_related", ["acoustic", "folk", "indie", "singer"]),
    ("has_live_related", ["live", "concert", "performance"]),
    ("has_rock_related", ["rock", "metal", "hard", "punk", "alternative"]),
    ("has_rap_related", ["rap", "hip hop", "trap", "urban"]),
]


def flag_name(word: str) -> str:
    """Column name of a genre word's indicator: spaces become '_', '&' becomes 'n'."""
    return "genre_" + word.replace(" ", "_").replace("&", "n")


GENRE_FLAG_COLUMNS: list[str] = [flag_name(w) for w in GENRE_WORDS] + ["genre_other"]


def _any_contains(text: Column, keywords: list[str]) -> Column:
    cond = text.contains(keywords[0])
    for kw in keywords[1:]:
        cond = cond | text.contains(kw)
    return cond


def first_family(text: Column, taxonomy: list[tuple[str, list[str]]],
                 no_match: str = "other", null_label: str | None = None) -> Column:
    """Family of the first taxonomy row with a keyword inside ``lower(text)``."""
    lowered = F.lower(text)
    expr = None
    for family, keywords in taxonomy:
        cond = _any_contains(lowered, keywords)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    expr = expr.otherwise(F.lit(no_match))
    if null_label is not None:
        expr = F.when(text.isNull(), F.lit(null_label)).otherwise(expr)
    return expr


def primary_genre(tags: Column, null_label: str = "unknown") -> Column:
    """One family per tag string by the tag taxonomy; null tags give ``null_label``."""
    return first_family(tags, TAG_TAXONOMY, "other", null_label)


def classify_label(label: Column) -> Column:
    """Family of a single genre label by the label taxonomy; null gives 'other'."""
    return F.coalesce(first_family(label, LABEL_TAXONOMY, "other"), F.lit("other"))


def genre_word_hits(tags: Column) -> list[Column]:
    """One boolean per genre word: the word is a substring of the lower-cased tags."""
    lowered = F.lower(tags)
    return [lowered.contains(w) for w in GENRE_WORDS]


def main_genres(tags: Column) -> Column:
    """Genre words found in the tags, in list order; none gives ['other'], null gives []."""
    hits = genre_word_hits(tags)
    found = F.array_compact(F.array(*[F.when(h, F.lit(w)) for h, w in zip(hits, GENRE_WORDS)]))
    return (F.when(tags.isNull(), F.array().cast("array<string>"))
            .when(F.size(found) == 0, F.array(F.lit("other")))
            .otherwise(found))


def genre_flags(tags: Column) -> list[Column]:
    """The 13 indicator columns that go with :func:`main_genres`, named by :data:`GENRE_FLAG_COLUMNS`."""
    hits = genre_word_hits(tags)
    cols = [F.coalesce(h.cast("int"), F.lit(0)).alias(flag_name(w)) for h, w in zip(hits, GENRE_WORDS)]
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    other = F.when(tags.isNull(), 0).when(any_hit, 0).otherwise(1).alias("genre_other")
    return cols + [other]


def keyword_flags(text: Column) -> list[Column]:
    """Five 0/1 flags, one per keyword group, over already normalised text."""
    return [F.coalesce(_any_contains(text, kws).cast("int"), F.lit(0)).alias(name)
            for name, kws in KEYWORD_FLAGS]
