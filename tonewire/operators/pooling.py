"""Mean pooling of token embeddings into one vector per text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode_outer, size, when

from tonewire.functions.text import tokens
from tonewire.operators.joins import join_broadcast_if_small


def vector_size(token_vectors: DataFrame) -> int:
    """Return the dimension shared by every ``vector`` in the table, or 0 if the table is empty."""
    first_row = token_vectors.select(size("vector")).first()
    return first_row[0] if first_row else 0


def mean_token_vectors(
    df: DataFrame, key: str, text_col: str, token_vectors: DataFrame
) -> DataFrame:
    """Return (key, n_tokens, n_known, embedding) for each row. ``key`` must be unique.

    ``embedding`` is the mean over the tokens found in the (token, vector) table, or null if none
    match. Components are summed as separate columns to keep the aggregation in whole-stage codegen.
    """
    tokens_df = df.select(key, explode_outer(tokens(text_col)).alias("token"))
    component_sums = [
        F.sum(col("vector")[i]) for i in range(vector_size(token_vectors))
    ]
    n_known = count("vector")
    mean = array(*(total / n_known for total in component_sums)).cast("array<double>")
    return (
        join_broadcast_if_small(tokens_df, token_vectors, "token", "left")
        .groupBy(key)
        .agg(
            count("token").cast("int").alias("n_tokens"),
            n_known.cast("int").alias("n_known"),
            when(n_known > 0, mean).alias("embedding"),
        )
    )
