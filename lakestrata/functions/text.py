"""Text functions: byte decoding, keyword matching and name normalization, all JVM-side."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords of the post feed, as configured for the collector.
FEED_KEYWORDS = ["bigdata", "python", "java", "ai", "database", "nosql", "lula", "bolsonaro", "eleições",
                 "grêmio", "inter"]

# A neighbour of a whole word: absent, or not a letter, digit or underscore. Spelled out rather than
# \b, whose meaning next to accented letters differs between regex engines.
_EDGE_BEFORE = r"(^|[^\p{L}\p{N}_])"
_EDGE_AFTER = r"($|[^\p{L}\p{N}_])"


def utf8_text(col: Column) -> Column:
    """Bytes decoded as UTF-8, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(col.cast("string"))


def is_valid_utf8(col: Column) -> Column:
    return F.is_valid_utf8(col.cast("string"))


def whole_word_pattern(words: list[str]) -> str:
    """A regex matching any of ``words`` as a whole word; the words are matched literally."""
    return _EDGE_BEFORE + "(" + "|".join(re.escape(w) for w in words) + ")" + _EDGE_AFTER


def mentions_any(text: Column, words: list[str] = FEED_KEYWORDS) -> Column:
    """True when lower-cased ``text`` names any word as a whole word; null text never matches."""
    return F.coalesce(F.lower(text).rlike(whole_word_pattern(words)), F.lit(False))


def occurrence_pattern(words: list[str]) -> str:
    """Like :func:`whole_word_pattern`, with zero-width edges, so that neighbouring words can
    share the character between them and every occurrence is found in one scan."""
    return r"(?<![\p{L}\p{N}_])(" + "|".join(re.escape(w) for w in words) + r")(?![\p{L}\p{N}_])"


def mentioned_words(text: Column, words: list[str] = FEED_KEYWORDS) -> Column:
    """The array of ``words`` that lower-cased ``text`` names as whole words, each at most once."""
    found = F.regexp_extract_all(F.lower(text), F.lit(occurrence_pattern(words)), 1)
    return F.array_distinct(F.coalesce(found, F.array().cast("array<string>")))
