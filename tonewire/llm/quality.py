"""Document quality filters with thresholds fitted per language and source.

Signal distributions vary by group: forums use more symbols than newspapers, and German words are
longer than English ones. Each signal is therefore summarised in a quantile sketch per language and
source, and a document is rejected if it is an outlier within its own group. Unlike a fixed
percentile cutoff, this drops nothing from a group that has no outliers.

The sketch counts values in logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches merge
by summing counts, so thresholds do not depend on how the corpus is partitioned or batched.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from tonewire.llm.buffers import (
    Spans,
    Texts,
    to_struct_array,
    is_utf8_continuation,
    map_in_slices,
    is_space,
    ngram_hashes,
    offsets_to_row_indices,
    sum_by_row,
    window_starts,
)
from tonewire.llm.documents import temp_column_name, with_struct_fields
from tonewire.operators.joins import join_broadcast_if_small
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.sources.scratch import materialize

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Quantiles have at most 1% relative error. Lower values, such as zero, clamp to SMALLEST_VALUE.
BUCKET_RATIO = 1.02
SMALLEST_VALUE = 1e-6


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``resolution`` is the minimum width of its quantile range."""

    count: str
    per: str
    resolution: float
    can_be_too_low: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(self.count, self.per)


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.25, can_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.02),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.06),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.04),
}


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns. All counts are zero for a null or empty text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Lines with
    no words are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts the words covered by a 5-gram that occurs more than once in the text.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return map_in_slices(_compute_quality_counts, texts)

    return with_struct_fields(docs, compute_counts("text"))


def sketch_signals(counts_df: DataFrame) -> DataFrame:
    """Aggregate document counts into sketches, as (lang, source, signal, bucket, count) rows.

    Union two results to get the sketches of the combined corpus.
    """
    buckets = [
        struct(lit(name).alias("signal"), _log_bucket(signal.value()).alias("bucket"))
        for name, signal in SIGNALS.items()
    ]
    bucketed = counts_df.filter("n_words > 0").select(
        "lang", "source", inline(array(*buckets))
    )
    return bucketed.groupBy("lang", "source", "signal", "bucket").count()


def fit_thresholds(
    sketches: DataFrame, tail: float = 0.2, reach: float = 4.0, min_documents: int = 200
) -> DataFrame:
    """Return (lang, source, limits) rows; ``limits`` maps each signal to ``low`` and ``high``.

    The limits extend the range between quantiles ``tail`` and ``1 - tail`` by ``reach`` times its
    width. A source with fewer than ``min_documents`` in a language falls back to that language's
    merged sketches, and then to the corpus-wide sketches if the language is also too small. A null
    language or source is treated as a regular group.

    If a signal is zero in most documents of a source, that range says little about the nonzero
    values, so its width is measured up to quantile ``1 - tail / 2``. This does not apply to merged
    sketches, whose tail may come entirely from another source. The width is always at least the
    signal's ``resolution``.
    """
    group_ranges = sketches.select("lang", "source", "signal").distinct()
    levels = {"of_source": ["lang", "source"], "of_language": ["lang"], "of_corpus": []}
    for level, keys in levels.items():
        group_key = struct(*keys, "signal")
        ranges = _quantile_ranges(sketches.withColumn("group", group_key), tail)
        eligible = ranges.filter(col("total") >= (min_documents if keys else 0))
        lookup = eligible.select(
            "group", struct("low", "high", "sparse_width").alias(level)
        )
        group_ranges = (
            group_ranges.withColumn("group", group_key)
            .join(lookup, "group", "left")
            .drop("group")
        )

    low, high = (coalesce(*levels)[bound] for bound in ("low", "high"))
    limits = lit(None)
    for name, signal in SIGNALS.items():
        margin = reach * greatest(
            high - low, "of_source.sparse_width", lit(signal.resolution)
        )
        lower_limit = low - margin if signal.can_be_too_low else lit(0.0)
        signal_limits = struct(lower_limit.alias("low"), (high + margin).alias("high"))
        limits = when(col("signal") == name, signal_limits).otherwise(limits)
    entries = collect_list(struct("signal", limits))
    return group_ranges.groupBy("lang", "source").agg(
        map_from_entries(entries).alias("limits")
    )


def apply_thresholds(counts_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (the signals outside their limits) and ``kept``.

    The base rules apply to every group: at least ten words, with at most 20% of them repeated.
    Groups without thresholds are checked against the base rules only. Limits are inclusive.
    """
    group_col = temp_column_name("group")
    limits_col = temp_column_name("limits")
    join_key = struct("lang", "source").alias(group_col)
    lookup = materialize(
        thresholds.select(join_key, col("limits").alias(limits_col)), "thresholds"
    )
    joined = join_broadcast_if_small(
        counts_df.select("*", join_key), lookup, group_col, "left"
    )

    def flag_outlier(name: str) -> Column:
        limits = col(limits_col)[name]
        return when(~SIGNALS[name].value().between(limits["low"], limits["high"]), name)

    outliers = array_compact(array(*map(flag_outlier, SIGNALS)))
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    passed = ~base_failed & (size(outliers) == 0)
    result_cols = {"base_failed": base_failed, "outliers": outliers, "kept": passed}
    return joined.withColumns(result_cols).drop(group_col, limits_col)


def evaluate_quality(docs: DataFrame, **fit_options: float) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the counts and the filter results for each row.

    Each text is read once. Thresholds are fitted on ``docs``, with ``fit_options`` forwarded to
    :func:`fit_thresholds`. Null and empty texts fail the base rules. Duplicate rows are counted and
    returned separately, null ids are preserved, other columns are ignored, and empty input returns
    no rows.
    """
    counts_df = _materialize_counts(docs)
    return apply_thresholds(
        counts_df, _fit_thresholds_from_counts(counts_df, fit_options)
    )


def drop_low_quality(docs: DataFrame, **fit_options: float) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    thresholds = _fit_thresholds_from_counts(_materialize_counts(docs), fit_options)
    rows = docs.select("text", "lang", "source", struct("*").alias("row"))
    return (
        apply_thresholds(measure_documents(rows), thresholds)
        .filter("kept")
        .select("row.*")
    )


def _materialize_counts(docs: DataFrame) -> DataFrame:
    counts_df = measure_documents(docs).select("doc_id", "lang", "source", *COUNTS)
    return materialize(counts_df, "counts")


def _fit_thresholds_from_counts(
    counts_df: DataFrame, fit_options: dict[str, float]
) -> DataFrame:
    return fit_thresholds(
        materialize(sketch_signals(counts_df), "sketches"), **fit_options
    )


def _log_bucket(value: Column) -> Column:
    return ceil(log(BUCKET_RATIO, greatest(value, lit(SMALLEST_VALUE))))


def _quantile_ranges(sketches: DataFrame, tail: float) -> DataFrame:
    """Return (group, total, low, high, sparse_width) per group. Each has under 2,000 buckets."""
    merged = sketches.groupBy("group", "bucket").agg(F.sum("count").alias("count"))
    window = Window.partitionBy("group")
    ranked = merged.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("bucket")),
            "total": F.sum("count").over(window),
        }
    )

    def quantile(fraction: float) -> Column:
        bucket = F.min(when(col("rank") >= fraction * col("total"), col("bucket")))
        return 2 * F.pow(BUCKET_RATIO, bucket) / (BUCKET_RATIO + 1)

    bounds = [quantile(tail).alias("low"), quantile(1 - tail).alias("high")]
    is_sparse = quantile(0.5) < SMALLEST_VALUE * BUCKET_RATIO
    sparse_width = when(is_sparse, quantile(1 - tail / 2)).alias("sparse_width")
    return ranked.groupBy("group").agg(
        F.max("total").alias("total"), *bounds, sparse_width
    )


def _compute_quality_counts(texts: Texts) -> pa.StructArray:
    in_word = ~is_space(texts.data)
    words = texts.runs(in_word)
    n_lines, n_dup_lines = _count_lines(texts, words)
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=sum_by_row(
            in_word & ~is_utf8_continuation(texts.data), texts.bounds
        ),
        n_symbols=sum_by_row(is_symbol, texts.bounds),
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(texts, words),
        n_lines=n_lines,
    )


def _count_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.runs(texts.data != ord("\n"))
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    # Add the row index to the hash so identical lines in different texts get different keys.
    keys = texts.hashes(lines.starts, lines.ends) + offsets_to_row_indices(
        lines.bounds
    ).astype(np.uint64)
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return sum_by_row(has_word, lines.bounds), sum_by_row(is_duplicate, lines.bounds)


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    keys = texts.hashes(words.starts, words.ends) + offsets_to_row_indices(
        words.bounds
    ).astype(np.uint64)
    starts = window_starts(words.bounds, REPEAT_WINDOW)
    window_hashes = ngram_hashes(keys, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return sum_by_row(is_repeated, words.bounds)


register_pickle_by_value(__name__)
