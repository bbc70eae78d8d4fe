"""Column expressions for strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,63}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire string. An extra trailing newline fails the match."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_decimal_string(text: Column) -> Column:
    """Check for ASCII digits with an optional leading minus sign and an optional fractional part."""
    return is_full_match(text, r"-?[0-9]+(?:\.[0-9]+)?")


def map_lookup(
    text: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up ``text`` in a small, static ``mapping``, falling back to ``default``."""
    (key, value), *remaining_items = mapping.items()
    result = F.when(text == key, value)
    for key, value in remaining_items:
        result = result.when(text == key, value)
    return result.otherwise(default)


def normalize_key(key: Column) -> Column:
    """Lower-case a pass key for use as a join key. Whitespace is not trimmed."""
    return F.lower(key.cast("string"))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``. Returns null on invalid input or overflow."""
    return F.when(is_full_match(text, "-?[0-9]+"), text.try_cast(data_type))


def parse_as(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, or null if it cannot be parsed. Integer types accept values such as ``3.0``."""
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        text = F.regexp_replace(text, r"\.0*\z", "")
    return text.try_cast(data_type)


def blank_if_null(text: Column) -> Column:
    """Replace null with a single space."""
    return F.coalesce(text, F.lit(" "))


def pad_and_concat(*texts: Column) -> Column:
    """Concatenate strings, appending a space to each. Nulls are treated as empty strings and still get a space."""
    return F.concat(
        *(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")) for text in texts)
    )


def tokens(text: Column) -> Column:
    """Split ``text`` on spaces, tabs and line breaks. Returns an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[^ \t\n\r]+"), 0)


def distinct_tokens(text: Column) -> Column:
    """Return the distinct tokens in ``text``."""
    return F.array_distinct(tokens(text))


def distinct_token_pairs(text: Column) -> Column:
    """Return the distinct bigrams in ``text``, each as two adjacent tokens joined by a space."""

    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.array_compact(
            F.zip_with(
                words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
            )
        )

    # Wrap the tokens in a single-element array so that Spark tokenises the text only once.
    return F.array_distinct(F.transform(F.array(tokens(text)), build_bigrams)[0])


def join_sorted(texts: Column) -> Column:
    """Sort an array of strings by code point and join them with commas. Returns null for an empty array."""
    return F.when(F.size(texts) > 0, F.array_join(F.sort_array(texts), ","))


def folder_name(text: Column) -> Column:
    """Return a filesystem-safe name. Plain names are unchanged; others are sanitised and given a hash suffix."""
    sanitised = F.regexp_extract(
        F.regexp_replace(text, "[^A-Za-z0-9_-]+", "-"), _PLAIN_NAME_PATTERN, 0
    )
    hashed_name = F.concat(
        F.when(sanitised != "", sanitised).otherwise("name"), F.lit("."), F.md5(text)
    )
    return F.when(is_full_match(text, _PLAIN_NAME_PATTERN), text).otherwise(hashed_name)
