"""Caption text functions, all built from Spark SQL string and array expressions.

Character classes follow Unicode: a *word character* is a letter, a number or ``_``, and
*whitespace* covers ASCII control whitespace, the separators ``\\x1c``-``\\x1f``, NEL and
every Unicode space separator (no-break space included).  The patterns are Java regular
expressions evaluated inside the JVM, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode word character: letter, number or underscore.
WORD = r"[\p{L}\p{N}_]"
# Unicode whitespace: \t..\r, the four information separators, NEL and all Z separators.
WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
# A URL as the cleaners see it: http:// or https:// and the longest run of a-z, '!' and '$'..'_'.
URL = r"https?://[!$-_a-z]+"
# What the strict cleaner keeps besides word characters.
STRICT_DROP = r"[^\p{L}\p{N}_ #@]"
# Sentiment-vocabulary separators: whitespace and every ASCII punctuation mark except the apostrophe.
VOCAB_SPLIT = r"[ \t\n!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"
# Theme tokens: runs of two or more word characters.
THEME_TOKEN = r"[\p{L}\p{N}_]{2,}"
# A list literal of quoted strings, single or double quoted.
_CLOSED = r"""\s*(?:,\s*['"]|\]\s*\z)"""
_QUOTED = rf"""(?:'[^']*(?:'(?!{_CLOSED})[^']*)*'|"[^"]*(?:"(?!{_CLOSED})[^"]*)*")"""
TAG_LIST = rf"^\[\s*(?:{_QUOTED}(?:\s*,\s*{_QUOTED})*)?\s*\]\z"


def _text(col: Column | str) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def squeeze_whitespace(col: Column) -> Column:
    """Replace each run of Unicode whitespace with one space."""
    return F.regexp_replace(col, WS + "+", " ")


def remove_urls(col: Column) -> Column:
    return F.regexp_replace(col, URL, "")


def clean_text_strict(col: Column | str) -> Column:
    """Strict caption cleaning: drop URLs, squeeze whitespace, keep word characters,
    spaces, ``#`` and ``@``, trim and lowercase.  NULL becomes ``""``."""
    text = squeeze_whitespace(remove_urls(_text(col)))
    return F.lower(F.trim(F.regexp_replace(text, STRICT_DROP, "")))


def clean_text_light(col: Column | str) -> Column:
    """Light caption cleaning: drop URLs, squeeze whitespace, trim and lowercase;
    punctuation and emoji stay."""
    return F.lower(F.trim(squeeze_whitespace(remove_urls(_text(col)))))


def strip_tags(col: Column | str) -> Column:
    """Caption prose without hashtags and mentions, whitespace squeezed and trimmed."""
    text = F.regexp_replace(_text(col), "#" + WORD + "+", "")
    text = F.regexp_replace(text, "@" + WORD + "+", "")
    return F.trim(squeeze_whitespace(text))


def split_word_count(cleaned: Column) -> Column:
    """Pieces between single spaces, empty pieces included (empty text gives 1)."""
    return F.size(F.split(cleaned, " "))


def token_count(squeezed: Column) -> Column:
    """Non-empty tokens of text whose whitespace is already squeezed and trimmed."""
    return F.when(squeezed == "", F.lit(0)).otherwise(F.size(F.split(squeezed, " ")))


def char_count(col: Column | str, char: str) -> Column:
    """Occurrences of one literal character; NULL text counts 0."""
    text = _text(col)
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _alternation(terms: list[str]) -> str:
    return "|".join(r"\Q" + t + r"\E" for t in terms)


def whole_word_count(col: Column | str, terms: list[str]) -> Column:
    """Occurrences in the lowercased text of any term as a whole word, that is not
    preceded or followed by a word character.  NULL text and an empty list give 0."""
    terms = sorted({t.lower() for t in terms if t})
    if not terms:
        return F.lit(0)
    pattern = rf"(?<!{WORD})(?:{_alternation(terms)})(?!{WORD})"
    return F.regexp_count(F.lower(_text(col)), F.lit(pattern))


def distinct_substring_count(col: Column, terms: list[str]) -> Column:
    """How many distinct terms occur anywhere in the text, inside other words included."""
    terms = sorted({t for t in terms if t})
    if not terms:
        return F.lit(0)
    hits = [F.when(F.instr(col, t) > 0, 1).otherwise(0) for t in terms]
    total = hits[0]
    for hit in hits[1:]:
        total = total + hit
    return total


def caption_tags(col: Column | str) -> Column:
    """Whitespace tokens of the raw caption that start with ``#``, verbatim and in order."""
    tokens = F.split(_text(col), WS + "+")
    return F.filter(tokens, lambda t: t.startswith("#"))


def parse_tag_list(col: Column | str) -> Column:
    """Tags from a list literal stored as text (``['#a', '#b']``); anything that is not
    a complete list of quoted strings gives an empty array.  A quote ends a tag only before a
    comma and the next quote, or before the last bracket; backslashes mean themselves."""
    text = F.col(col) if isinstance(col, str) else col
    empty = F.array().cast("array<string>")
    quoted = F.regexp_extract_all(text, F.lit(_QUOTED), F.lit(0))
    tags = F.transform(quoted, lambda t: F.substring(t, F.lit(2), F.length(t) - 2))
    return F.when(text.rlike(TAG_LIST), tags).otherwise(empty)


def vocabulary_words(cleaned: Column) -> Column:
    """Words for the sentiment vocabulary: lowercase, split at whitespace and ASCII
    punctuation other than the apostrophe, empty pieces dropped."""
    pieces = F.split(F.lower(F.coalesce(cleaned, F.lit(""))), VOCAB_SPLIT)
    return F.filter(pieces, lambda w: w != "")


def theme_tokens(prose: Column, stop_words: list[str]) -> Column:
    """Runs of two or more word characters of the lowercased prose, minus stop words.

    Stop words are rejected by a lookahead inside the extraction pattern, so the filter
    costs no per-token lookup."""
    words = sorted({w for w in stop_words if is_word(w)})
    if words:
        stop = "|".join(r"\Q" + w + r"\E" for w in words)
        pattern = rf"(?<!{WORD})(?!(?:{stop})(?!{WORD})){THEME_TOKEN}"
    else:
        pattern = THEME_TOKEN
    return F.regexp_extract_all(F.lower(prose), F.lit(pattern), 0)


def is_word(word: str) -> bool:
    """True when ``word`` consists of word characters only, so it can equal a token."""
    return bool(word) and all(ch.isalnum() or ch == "_" for ch in word)


def with_bigrams(tokens: Column) -> Column:
    """The tokens followed by every two adjacent tokens joined by one space.

    Tokens hold no spaces, so the pairs are the overlapping matches of ``token token`` in
    the space-joined tokens, found by one zero-width lookahead per token start."""
    pairs = F.regexp_extract_all(F.array_join(tokens, " "), F.lit(r"(?<!\S)(?=(\S+ \S+))"), 1)
    return F.concat(tokens, pairs)
