"""Brute-force reference implementations used to verify the Spark text expressions."""

import unicodedata
from collections.abc import Container
from itertools import groupby


def token_spans(text: str | None) -> list[tuple[int, int]]:
    """Return the (start, stop) offsets of every maximal run of Unicode letters and numbers."""
    spans, start = [], 0
    for is_token, run in groupby(
        text or "", lambda char: unicodedata.category(char)[0] in "LN"
    ):
        stop = start + len(list(run))
        if is_token:
            spans.append((start, stop))
        start = stop
    return spans


def tokens(text: str | None) -> list[str]:
    """Split the text into tokens."""
    return [text[start:stop] for start, stop in token_spans(text)]


def find_phrase_matches(
    text: str | None, phrases: Container[str]
) -> list[tuple[str, int, int]]:
    """Return non-overlapping leftmost-longest matches as (phrase, first token, last token)."""
    spans, matches, first = token_spans(text), [], 0
    while first < len(spans):
        for last in reversed(range(first, len(spans))):
            candidate = text[spans[first][0] : spans[last][1]]
            if candidate in phrases:
                matches.append((candidate, first, last))
                first = last
                break
        first += 1
    return matches


def extract_tag_chunks(tags: list[str | None]) -> list[tuple[int, int, str]]:
    """Decode BIO tags into (first token, last token, entity type) chunks."""
    chunks = []
    for i, tag in enumerate(tags):
        prefix = (tag or "")[:2]
        entity_type = (tag or "")[2:]
        if prefix == "I-" and chunks and chunks[-1][1:] == (i - 1, entity_type):
            chunks[-1] = (chunks[-1][0], i, entity_type)
        elif prefix in ("B-", "I-") and entity_type:
            chunks.append((i, i, entity_type))
    return chunks


def is_one_edit_apart(first: str, second: str) -> bool:
    """Return whether the Levenshtein distance between two strings is exactly 1."""
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
