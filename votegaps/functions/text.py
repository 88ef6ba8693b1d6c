"""Decoding, splitting and normalising log text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    decode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    upper,
    when,
)

# The eight characters in which ISO-8859-15 differs from ISO-8859-1, in byte order.
_LATIN1_ONLY = "¤¦¨´¸¼½¾"
_LATIN9_ONLY = "€ŠšŽžŒœŸ"

# The padding around a field: space, tab, line feed, carriage return, NUL and vertical tab.
_PADDING = " \t\n\r\x00\x0b"

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD_AFTER_TAB = rf'\t((?:"{_INSIDE_QUOTES}"?)?[^\t]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def decode_latin1(content: Column) -> Column:
    """Decode bytes as ISO-8859-1 (byte value = code point). Spark has no ISO-8859-15 decoder."""
    return decode(content, "ISO-8859-1")


def latin1_to_latin9(text: Column) -> Column:
    """Convert ``decode_latin1`` output to ISO-8859-15; most lines skip the slow translation."""
    needs_translation = text.rlike(f"[{_LATIN1_ONLY}]")
    return when(
        needs_translation, translate(text, _LATIN1_ONLY, _LATIN9_ONLY)
    ).otherwise(text)


def split_on_newlines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF. A single-character delimiter avoids regex matching."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a line into tab-separated fields.

    A field that starts with a double quote extends to the closing quote or the end of the line.
    Inside it, tabs are literal and a doubled quote is an escaped quote. Other quotes are literal.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"')
        )
        suffix = regexp_extract(field, _QUOTED_FIELD, 2)
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    # Unquoting the six columns separately would make the generated parsing code too large
    # for the JVM to compile, and more than double its run time.
    raw_fields = regexp_extract_all(concat(lit("\t"), line), lit(_FIELD_AFTER_TAB))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, "\t")
    )


def strip_padding(field: Column) -> Column:
    """Trim padding from both ends, preserving non-breaking spaces."""
    return btrim(field, lit(_PADDING))


def field_pattern(value: str) -> str:
    """Build a regex matching a field that equals ``value`` after unquoting and trimming."""
    padding = "[{}]*+".format(_PADDING.replace("\t", ""))
    return (
        rf'(?:{padding}\Q{value}\E{padding}|"{padding}\Q{value}\E{padding}"{padding})'
    )


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or empty."""
    return text.isNull() | (text == "")


def mask_numbers(text: Column) -> Column:
    """Replace each sequence of ASCII digits with a single ``#``."""
    return regexp_replace(text, "[0-9]+", "#")


def fold_name(name: Column) -> Column:
    """Case-fold a name and strip both precomposed and combining accents.

    The ``UNICODE_CI_AI`` collation is too broad: it also equates variants of spaces and digits.
    """
    unaccented = translate(lower(upper(name)), *_build_accent_table())
    is_ascii = octet_length(name) == length(name)
    return when(is_ascii, lower(name)).otherwise(
        regexp_replace(unaccented, r"\p{Mn}", "")
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the translation table from precomposed lowercase letters to their base letters."""
    bases = {}
    for letter in filter(str.islower, map(chr, range(0x80, 0x2000))):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks:
            bases[letter] = base
    return "".join(bases), "".join(bases.values())
