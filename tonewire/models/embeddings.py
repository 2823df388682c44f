"""Train token embeddings from co-occurrence counts.

The vectors are a low-rank factorisation of the token-context pointwise mutual information (PMI)
matrix, which Levy and Goldberg (2014) showed skip-gram training approximates. Context words are
hashed into a fixed number of buckets, so the corpus is read once, each token's row size is
bounded regardless of its frequency, and only one small square matrix is collected to the driver.
Spark ML's Word2Vec would instead keep the entire, growing vocabulary on every node.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode_outer,
    struct,
    when,
)

from tonewire.functions.text import tokens
from tonewire.models.context_projection import (
    moment_rows,
    compute_pca_projection,
    project,
)
from tonewire.sources.scratch import materialize

CONTEXT_BUCKETS = 512
NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)

# Sentinel bucket for counting a token's own occurrences in the same aggregation as its contexts.
_SELF_BUCKET = -1


def learn_embeddings(texts_df: DataFrame, dimensions: int, min_count: int) -> DataFrame:
    """Return (token, n_occurrences, vector) for ``text`` tokens seen at least ``min_count`` times."""
    profiles_df = materialize(_count_contexts(texts_df, min_count), "context_profiles")
    bucket_frequencies = _compute_bucket_frequencies(profiles_df)
    projection = compute_pca_projection(
        _compute_second_moments(profiles_df, bucket_frequencies), dimensions
    )

    @arrow_udf("array<float>")
    def embed(contexts):
        return project(contexts, bucket_frequencies, projection)

    return profiles_df.select(
        "token", "n_occurrences", embed("contexts").alias("vector")
    )


def _context_bucket(word: Column) -> Column:
    return when(word.isNotNull(), pmod(F.hash(word), lit(CONTEXT_BUCKETS)))


def _count_contexts(texts_df: DataFrame, min_count: int) -> DataFrame:
    """Return each token's exact count and its co-occurrence counts per context bucket."""
    tokenized_df = texts_df.select(tokens("text").alias("tokens"))
    occurrences_df = tokenized_df.select(
        "tokens", posexplode_outer("tokens").alias("at", "token")
    )
    buckets = (
        _context_bucket(get("tokens", col("at") + offset))
        for offset in NEIGHBOUR_OFFSETS
    )
    counts_df = (
        occurrences_df.select(
            "token", explode(array(lit(_SELF_BUCKET), *buckets)).alias("bucket")
        )
        .dropna()
        .groupBy("token", "bucket")
        .count()
    )
    is_self_bucket = col("bucket") == _SELF_BUCKET
    profiles_df = counts_df.groupBy("token").agg(
        F.sum(when(is_self_bucket, col("count"))).alias("n_occurrences"),
        collect_list(when(~is_self_bucket, struct("bucket", "count"))).alias(
            "contexts"
        ),
    )
    return profiles_df.filter(col("n_occurrences") >= min_count)


def _compute_bucket_frequencies(profiles_df: DataFrame) -> np.ndarray:
    bucket_totals_df = (
        profiles_df.select(inline("contexts")).groupBy("bucket").sum("count")
    )
    totals = np.zeros(CONTEXT_BUCKETS)
    for bucket, total in bucket_totals_df.collect():
        totals[bucket] = total
    return totals / max(totals.sum(), 1.0)


def _compute_second_moments(
    profiles_df: DataFrame, bucket_frequencies: np.ndarray
) -> np.ndarray:
    partial_moments_df = profiles_df.drop("token").mapInArrow(
        lambda batches: moment_rows(batches, bucket_frequencies),
        "row bigint, moments array<double>",
    )
    moments_sum = vector_to_array(Summarizer.sum(array_to_vector("moments")))
    moments = np.zeros((CONTEXT_BUCKETS + 1,) * 2)
    for row_index, values in (
        partial_moments_df.groupBy("row").agg(moments_sum).collect()
    ):
        moments[row_index] = values
    return moments
