"""Decomposition of scores into the additive effects of two crossed factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tonewire.operators.joins import join_broadcast_if_small
from tonewire.operators.sizing import measure_size
from tonewire.sources.scratch import IterationCheckpoint, materialize

ITERATIONS_PER_CHECKPOINT = 3


def fit_crossed_effects(
    observations: DataFrame, subject: str, rater: str, iterations: int, shrinkage: float
) -> DataFrame:
    """Fit ``score = mean + subject effect + rater effect`` by alternating ridge updates.

    Rater effects start at 0. Each iteration sets every subject's effect, then every rater's, to
    the sum of its residuals divided by (its observation count + ``shrinkage``). Observations are
    pre-aggregated by subject and rater, so the iterations never scan the raw rows.

    Returns:
        One row per subject, with its observation count ``n``, its mean ``raw_score``, and
        ``adjusted_score``: the global mean plus the subject's effect.
    """
    cell_aggs = [count("*").alias("n"), F.sum("score").alias("total")]
    cells = materialize(observations.groupBy(subject, rater).agg(*cell_aggs), "cells")
    global_mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    residual = col("total") - col("n") * (col("effect") + global_mean)
    effect = (F.sum(residual) / (F.sum("n") + shrinkage)).alias("effect")

    with_effects = cells.withColumn("effect", lit(0.0))
    sizes = {
        key: measure_size(with_effects.groupBy(key).agg(effect))
        for key in (subject, rater)
    }
    checkpoint = IterationCheckpoint("rater_effects")
    for iteration in range(1, iterations):
        subject_effects = with_effects.groupBy(subject).agg(effect)
        with_effects = join_broadcast_if_small(
            cells, subject_effects, subject, size=sizes[subject]
        )
        rater_effects = with_effects.groupBy(rater).agg(effect)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            rater_effects = checkpoint.advance(rater_effects)
        with_effects = join_broadcast_if_small(
            cells, rater_effects, rater, size=sizes[rater]
        )

    subject_aggs = [F.sum("n").alias("count"), F.sum("total").alias("sum")]
    fitted = with_effects.groupBy(subject).agg(*subject_aggs, effect)
    return fitted.select(
        subject,
        col("count").alias("n"),
        (col("sum") / col("count")).alias("raw_score"),
        (col("effect") + global_mean).alias("adjusted_score"),
    )
