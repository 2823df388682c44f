"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Winnowing keeps the minimum of every ``w`` consecutive word ``k``-gram hashes as a fingerprint. A
span of ``k + w - 1`` words contains exactly ``w`` such hashes, so it yields the same fingerprint
at any position. Joining documents to the benchmark on fingerprints therefore finds every shared
span while checking only a fifth of the positions. Each candidate is then extended to the full
benchmark window and verified word by word, so hash collisions cannot cause false positives.
"""

import string
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    decode,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tonewire.llm.documents import (
    document_key,
    join_results,
    expand_to_input_rows,
    text_or_empty,
)
from tonewire.operators.joins import join_broadcast_if_small
from tonewire.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# A selection packs a 1-based position into a hash's low bits, so ties resolve to the leftmost.
_POSITION_BITS = 30
_WHOLE_ROW = 0

# Spans winnowed per row. Each row hashes its words once, in straight-line generated code.
_SPANS_PER_ROW = 8

# ASCII letters, digits and non-ASCII bytes. Listing them individually enables a table lookup.
_WORD = (
    f"[{string.digits}{string.ascii_lowercase}{''.join(map(chr, range(0x80, 0x100)))}]+"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, spans, item_ids, contaminated) for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores ASCII case. Each item is
    split into sliding windows of ``window`` words; a shorter item forms a single window. A word
    is a hit if it falls inside a matched window. ``spans`` lists the runs of hit words as
    ``start`` (0-based) and ``end`` (exclusive), and ``item_ids`` are sorted as strings. A document
    is contaminated if it has a hit and at least ``min_hit_percent`` of its words are hits.

    Null and empty texts in either table have no words and match nothing. Item ids are deduplicated,
    and a null item id becomes the empty string. Duplicate rows and null ids in ``docs`` are
    preserved, other columns are ignored, and either table may be empty.
    """
    results = expand_to_input_rows(
        _compute_contamination(docs, benchmark, window, min_hit_percent)
    )
    return results.select(
        "doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all columns unchanged."""
    results = _compute_contamination(docs, benchmark, window, min_hit_percent)
    contaminated = materialize(
        results.filter("contaminated").select("document"), "contaminated"
    )
    return join_results(docs, contaminated, "left_anti")


def winnow(df: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    """Winnow the ``words`` column into one row per selected ``fingerprint`` and ``position``.

    For each guarantee threshold, every span of that many words selects a fingerprint. Each input
    row also yields one sentinel row in which both columns are null.
    """
    word_count = size("words")
    chunk_start = col("first")
    # Whole-stage code generation references the words array instead of copying it into each row.
    chunk_starts = sequence(
        lit(0), greatest(word_count - 1, lit(0)), lit(_SPANS_PER_ROW)
    )
    # Index 0 is the span just before this chunk, included to avoid emitting its selection twice.
    span_indices = range(_SPANS_PER_ROW + 1)
    word_indices = range(_SPANS_PER_ROW + max(guarantees, default=0))
    word_hashes = {
        f"word_{i}": xxhash64(get("words", chunk_start + (i - 1))) for i in word_indices
    }

    grams = {}
    minima = {}
    selections = [when(chunk_start == 0, _WHOLE_ROW)]
    for length in guarantees:
        k = max(length // 2, min(length, 3))
        w = length - k + 1
        for i in range(_SPANS_PER_ROW + w):
            gram_hash = xxhash64(*(f"word_{word}" for word in range(i, i + k)))
            grams[f"gram_{length}_{i}"] = (
                shiftleft(gram_hash, _POSITION_BITS) + chunk_start + i
            )
        names = [f"least_{length}_{i}" for i in span_indices]
        for i, name in enumerate(names):
            span_grams = [col(f"gram_{length}_{gram}") for gram in range(i, i + w)]
            in_bounds = (chunk_start + i).between(1, word_count - length + 1)
            minima[name] = when(
                in_bounds, least(*span_grams) if w > 1 else span_grams[0]
            )
        selections += [nullif(name, previous) for previous, name in pairwise(names)]

    selection = nullif("selection", lit(_WHOLE_ROW))
    return (
        df.withColumn("first", explode(chunk_starts))
        .withColumns(word_hashes)
        .withColumns(grams)
        .withColumns(minima)
        .withColumn("selection", explode(array(*selections)))
        .filter(col("selection").isNotNull())
        .select(
            *df.columns,
            shiftright(selection, _POSITION_BITS).alias("fingerprint"),
            (selection.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int") - 1).alias(
                "position"
            ),
        )
    )


def _normalized_words() -> Column:
    """Tokenize ``text`` into ASCII-lowercased words, with one character per UTF-8 byte.

    This is many times faster than ``translate``. Lowercasing also changes the leading byte of
    two-byte characters, but never makes different words collide.
    """
    latin1_text = decode(text_or_empty().cast("binary"), "ISO-8859-1")
    return regexp_extract_all(lower(latin1_text), lit(_WORD), 0).alias("words")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return (phrase, length, item_ids, guarantee) for each distinct benchmark window.

    An item shorter than ``window`` needs denser fingerprints, so its guarantee threshold is its
    length rounded down to a power of two.
    """
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, _normalized_words()).filter(size("words") > 0)
    length = least(size("words"), lit(window))
    starts = items.withColumn(
        "start", explode(sequence(lit(0), size("words") - length))
    )
    phrase = F.slice("words", col("start") + 1, length)
    windows = starts.select("item_id", phrase.alias("phrase"), length.alias("length"))
    distinct = windows.groupBy("phrase", "length").agg(
        collect_set("item_id").alias("item_ids")
    )
    power_of_two = expr("shiftleft(1, length(bin(length)) - 1)")
    guarantee = when(col("length") < window, power_of_two).otherwise(window)
    return distinct.withColumn("guarantee", guarantee)


def _benchmark_fingerprints(windows: DataFrame, guarantees: list[int]) -> DataFrame:
    """Return each window with the fingerprint of its prefix and that fingerprint's ``offset``."""

    def fingerprint_windows(guarantee: int) -> DataFrame:
        subset = windows.filter(col("guarantee") == guarantee)
        return winnow(
            subset.withColumn("words", F.slice("phrase", 1, guarantee)), [guarantee]
        )

    fingerprints = reduce(
        lambda acc, df: acc.union(df), map(fingerprint_windows, guarantees)
    ).dropna()
    offset = col("position").alias("offset")
    return fingerprints.select("fingerprint", offset, "phrase", "length", "item_ids")


def _document_fingerprints(
    docs: DataFrame, guarantees: list[int], window: int
) -> DataFrame:
    """Return one row per fingerprint with its context words, plus a sentinel row per input row."""
    fingerprints = winnow(
        docs.select(document_key().alias("document"), _normalized_words()), guarantees
    )
    context_start = greatest(col("position") - window, lit(0))
    return fingerprints.select(
        "document",
        size("words").cast("bigint").alias("n_words"),
        "fingerprint",
        "position",
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window).alias("context"),
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, min_hit_percent: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    windows = materialize(_benchmark_windows(benchmark, window), "windows")
    guarantees = sorted(windows.agg(collect_set("guarantee")).first()[0]) or [window]
    benchmark_fingerprints = materialize(
        _benchmark_fingerprints(windows, guarantees), "fingerprints"
    )
    doc_fingerprints = _document_fingerprints(docs, guarantees, window)

    start = col("position") - col("offset")
    candidate_phrase = F.slice(
        "context", start - col("context_start") + 1, col("length")
    )
    is_match = when(start >= 0, candidate_phrase == col("phrase"))
    is_sentinel = col("position").isNull()
    hits = join_broadcast_if_small(
        doc_fingerprints, benchmark_fingerprints, "fingerprint", "left"
    ).filter(is_sentinel | is_match)
    hits_by_doc = hits.groupBy("document", "n_words").agg(
        count_if(is_sentinel).alias("rows"),
        _sorted_union(sequence(start, start + col("length") - 1)).alias("hit"),
        _sorted_union(col("item_ids")).alias("item_ids"),
    )
    n_hit = size("hit").cast("bigint")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return hits_by_doc.withColumns(
        {
            "n_hit": n_hit,
            "spans": _consecutive_spans(col("hit")),
            "contaminated": contaminated,
        }
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _consecutive_spans(positions: Column) -> Column:
    """Return the half-open (start, end) of each run of consecutive integers in a sorted array."""

    def find_boundaries(direction: int) -> Column:
        return F.filter(
            positions,
            lambda pos, i: ~get(positions, i + direction).eqNullSafe(pos + direction),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
