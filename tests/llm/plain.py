"""Naive pure-Python reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(units: Sequence, width: int) -> list:
    return [units[i : i + width] for i in range(len(units) - width + 1)]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def remove_repeats(rows: list[tuple], tokenize, width: int) -> list[tuple]:
    """Return (doc_id, unit count, removed unit count, removed span count, kept units) per row."""
    seen, results = set(), {}
    distinct_docs = dict.fromkeys((doc_id, text or "") for doc_id, text, *_ in rows)
    for doc_id, text in sorted(
        distinct_docs, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        units = tokenize(text)
        removed_mask = [False] * len(units)
        for i, window in enumerate(windows(units, width)):
            if window in seen:
                removed_mask[i : i + width] = [True] * width
            seen.add(window)
        kept_units = [
            unit for unit, is_removed in zip(units, removed_mask) if not is_removed
        ]
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask))
        results[doc_id, text] = (
            doc_id,
            len(units),
            sum(removed_mask),
            n_spans,
            kept_units,
        )
    return [results[doc_id, text or ""] for doc_id, text, *_ in rows]


def compute_contamination(
    text: str | None, items: list[tuple], width: int = 13
) -> tuple:
    """Return (n_words, n_hit, item_ids, contaminated) for one text."""

    def tokenize(raw_text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))
        )

    doc_words = tokenize(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        length = min(len(tokenize(item_text)), width)
        item_ngrams = set(windows(tokenize(item_text), length)) if length else set()
        for i, ngram in enumerate(windows(doc_words, length)):
            if ngram in item_ngrams:
                hits.update(range(i, i + length))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(doc_words),
        len(hits),
        sorted(item_ids),
        bool(hits) and 20 * len(hits) >= len(doc_words),
    )


def quality_counts(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for one text."""
    doc_words = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(doc_words, 5))
    starts = [
        i for i, ngram in enumerate(windows(doc_words, 5)) if ngram_counts[ngram] > 1
    ]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    repeated_positions = {start + offset for start in starts for offset in range(5)}
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def weighted_jaccard(left: dict, right: dict) -> float:
    intersection = sum(min(weight, right.get(key, 0)) for key, weight in left.items())
    return intersection / (sum(left.values()) + sum(right.values()) - intersection or 1)


def near_duplicate_clusters(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    """Return (doc_id, cluster id) for each row by comparing all pairs of texts."""
    shingle_counts = {}
    for _, text, *_ in rows:
        doc_words = tuple(words(ascii_lower(text)))
        shingle_counts[text or ""] = Counter(
            windows(doc_words, min(len(doc_words), 5)) if doc_words else []
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 - math.log(n, max(len(shingle_counts), 2)) / 2
        for shingle, n in doc_freq.items()
    }
    weights = {
        text: {
            shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()
        }
        for text, counts in shingle_counts.items()
    }

    clusters = {text: {text} for text in weights}
    for a, b in combinations(weights, 2):
        if (
            b not in clusters[a]
            and weighted_jaccard(weights[a], weights[b]) >= threshold
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))

    def get_cluster_id(text):
        ids = (row[0] for row in rows if (row[1] or "") in clusters[text or ""])
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [(doc_id, get_cluster_id(text)) for doc_id, text, *_ in rows]
