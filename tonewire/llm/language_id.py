"""Word-level language identification that detects code-switched text.

Training labels are per document, so the model learns language switches from synthetic chains that
concatenate fragments of differently labelled documents; see :mod:`tonewire.llm.crf`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from tonewire.llm.buffers import (
    Texts,
    to_list_array,
    to_struct_array,
    changes,
    map_in_slices,
    offsets_to_row_indices,
    run_offsets,
    sum_by_row,
)
from tonewire.llm.crf import LanguageCrf, Words
from tonewire.llm.documents import with_struct_fields
from tonewire.llm.resources import broadcast_model, read_arrays, write_arrays
from tonewire.operators.shipping import register_pickle_by_value

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.65

# Matches up to eight words of bounded length.
_FRAGMENT_PATTERN = r"\S{1,32}(?:\s{1,4}\S{1,32}){0,7}"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, segments array<struct<lang string, n_words int>>"
)
_SLICE_BYTES_TIMES_LANGUAGES = 16 << 20


def train_language_id(
    labelled_docs: DataFrame,
    documents_per_language: int = 500,
    max_fragments: int = 64_000,
) -> LanguageCrf:
    """Train a model on a bounded sample of the rows with non-null ``text`` and ``lang``.

    About ``documents_per_language`` rows per language are sampled by hash, and their full texts are
    split into eight-word fragments. Training uses at most ``max_fragments`` distinct fragments,
    with an equal quota per language. Languages whose sample contains no letters are skipped.
    """
    docs = labelled_docs.filter(col("lang").isNotNull())
    counts = docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    if not counts:
        return LanguageCrf([])

    lang_doc_count = create_map(*(lit(value) for row in counts for value in row))[
        col("lang")
    ]
    sampled_docs = docs.filter(
        pmod(xxhash64("doc_id", "text"), lang_doc_count) < documents_per_language
    )
    fragment_array = regexp_extract_all(
        make_valid_utf8("text"), lit(_FRAGMENT_PATTERN), 0
    )
    fragments = sampled_docs.select(
        "lang", explode(fragment_array).alias("fragment")
    ).distinct()
    sample_window = Window.partitionBy("lang").orderBy(xxhash64("fragment"), "fragment")
    sample_rank = row_number().over(sample_window)
    sample = fragments.withColumn("lot", sample_rank).filter(
        col("lot") <= max_fragments // len(counts)
    )
    sample_table = sample.toArrow().sort_by(
        [("lang", "ascending"), ("lot", "ascending")]
    )
    return LanguageCrf.fit(sample_table["fragment"], sample_table["lang"])


def save_language_id(spark: SparkSession, model: LanguageCrf, path: str) -> None:
    """Save a model to a new path so that it can be reused to score later batches."""
    write_arrays(spark, path, model.arrays())


def load_language_id(spark: SparkSession, path: str) -> LanguageCrf:
    """Load a model saved by :func:`save_language_id`."""
    return LanguageCrf.from_arrays(read_arrays(spark, path))


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments``, based only on each row's full ``text``.

    ``score`` is the expected fraction of words in the predicted language; ties are broken
    alphabetically. ``segments`` lists (lang, n_words) for each run of words with the same most
    likely language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Rows are scored independently, so duplicate rows, null ids and empty tables need
    no special handling. Other columns pass through unless an output column has the same name.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, model))


def drop_unidentified(
    docs: DataFrame, model: LanguageCrf, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score`` for a known language, unchanged.

    If the model has no languages it cannot score texts, so every text with a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    score = _prediction_column(docs.sparkSession, model)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _prediction_column(spark: SparkSession, model: LanguageCrf) -> Column:
    get_model = broadcast_model(spark, model)
    slice_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)

    @arrow_udf(_PREDICTION_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        return map_in_slices(
            lambda batch: _predict_batch(get_model(), batch), texts, slice_bytes
        )

    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )
    return identify(make_valid_utf8("text"))


def _predict_batch(model: LanguageCrf, texts: Texts) -> pa.StructArray:
    words = Words.of(texts)
    lang_names = pa.array([*model.languages, UNDETERMINED], pa.string())
    posteriors = model.posteriors(words)
    word_counts = np.diff(words.bounds)
    lang_scores = (
        sum_by_row(posteriors, words.bounds, np.float64)
        / np.maximum(word_counts, 1)[:, None]
    )

    labels = posteriors.argmax(axis=1)
    segment_offsets = run_offsets(changes(labels, offsets_to_row_indices(words.bounds)))
    segments = to_struct_array(
        lang=lang_names.take(labels[segment_offsets[:-1]]),
        n_words=np.diff(segment_offsets).astype(np.int32),
    )
    return to_struct_array(
        lang_pred=lang_names.take(
            np.where(word_counts > 0, lang_scores.argmax(axis=1), len(lang_names) - 1)
        ),
        score=lang_scores.max(axis=1).clip(0, 1),
        segments=to_list_array(
            segments, np.searchsorted(segment_offsets, words.bounds)
        ),
    )


register_pickle_by_value(__name__)
