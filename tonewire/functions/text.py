"""Tokenization and sentence splitting.

A token is a maximal run of Unicode letters and numbers. Everything else, including combining
marks, underscores and emoji, separates tokens. A null text has no tokens.
"""

import re
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
)

from tonewire.functions.arrays import join_range

_TOKEN_CHARS = r"\p{L}\p{N}"
TOKEN_PATTERN = f"[{_TOKEN_CHARS}]+"
SEPARATOR_PATTERN = f"[^{_TOKEN_CHARS}]*+"

# Maximum sequence length of a transformer NER model, in tokens.
MODEL_TOKEN_LIMIT = 512


@cache
def python_token_pattern(spark: SparkSession) -> re.Pattern:
    """Compile a Python regex for tasks that matches exactly what ``TOKEN_PATTERN`` does in the JVM.

    Python and the JVM use different Unicode versions, so the character ranges come from the JVM.
    """
    # There are no letters or numbers beyond the first four Unicode planes.
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    separator_regex = spark._jvm.java.util.regex.Pattern.compile(f"[^{_TOKEN_CHARS}]+")
    runs = separator_regex.matcher(characters).replaceAll(" ").split(" ")
    bmp_ranges, astral_ranges = (
        "".join(
            f"{run[0]}-{run[-1]}"
            for run in runs
            if run and (run[0] > "\uffff") == is_astral
        )
        for is_astral in (False, True)
    )
    # Only the Basic Multilingual Plane uses a lookup table, so try astral ranges only when needed.
    return re.compile(rf"(?:[{bmp_ranges}]++|(?=[^\0-\uffff])[{astral_ranges}])+")


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in order, or an empty array for a null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize a text, preserving case."""
    return extract_matches(text, TOKEN_PATTERN)


def lower_tokens(text: Column | str) -> Column:
    """Return lowercase tokens. Tokenizes first, because lowercasing can add combining marks."""
    return transform(tokens(text), lambda token: lower(token))


def tokens_with_separators(text: Column | str) -> Column:
    """Return tokens with their leading separators, so adjacent ones concatenate to the original."""
    return extract_matches(text, rf"\G{SEPARATOR_PATTERN}{TOKEN_PATTERN}")


def extract_span_text(
    words_col: str, with_separators_col: str, first: Column, last: Column
) -> Column:
    """Rebuild the text from word ``first`` to ``last`` using words with and without separators."""

    def segment_at(i: Column) -> Column:
        return when(i == first, get(words_col, i)).otherwise(
            get(with_separators_col, i)
        )

    return join_range(first, last, segment_at)


def exceeds_token_limit(text: Column | str, limit: int) -> Column:
    """Check whether a text has over ``limit`` tokens. Texts too short for that aren't tokenized."""
    return when(octet_length(text) > 2 * limit, size(tokens(text)) > limit).otherwise(
        False
    )


def split_sentences(text: Column | str) -> Column:
    """Split a text on each '.', '!' or '?' followed by a space or line feed."""
    return split(text, r"[.!?][ \n]")


def text_key(text: Column | str) -> Column:
    """Return a text's SHA-256 digest for use as a shuffle key. Null is treated as empty."""
    return unhex(sha2(coalesce(text, lit("")), 256))
