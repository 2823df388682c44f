"""Cross-validate the smoothing parameter of a multinomial naive Bayes sentiment model.

No model is fitted per fold or smoothing value. A fold's training counts are the global counts
minus its own, so one term count aggregation and one join score all models at once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    greatest,
    inline,
    lit,
    ln,
    struct,
    when,
    zeroifnull,
)

from tonewire.functions.text import lower_tokens
from tonewire.functions.tone import CLASSES
from tonewire.operators.joins import join_broadcast_if_small, join_skewed
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.scratch import materialize
from tonewire.sources.tables import read_table

# Classes within this tolerance of the best score are tied. Ties are broken alphabetically.
TIE_TOLERANCE = 1e-9


def _class_counts(prefix: str) -> list[Column]:
    return [
        count_if(col("label") == label).alias(f"{prefix}_{label}") for label in CLASSES
    ]


def _term_counts(token_rows: DataFrame) -> DataFrame:
    """Count each term by fold and class, both in-fold (``own_*``) and out-of-fold (``train_*``)."""
    fold_counts = (
        token_rows.filter(col("term").isNotNull())
        .groupBy("term", "fold")
        .agg(*_class_counts("own"))
    )
    term_window = Window.partitionBy("term")
    train_counts = {
        f"train_{label}": F.sum(f"own_{label}").over(term_window) - col(f"own_{label}")
        for label in CLASSES
    }
    flags = {
        "is_seen": count("*").over(term_window) > 1,
        "is_first": col("fold") == F.min("fold").over(term_window),
    }
    return fold_counts.withColumns(train_counts | flags)


def _training_totals(headlines: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return per-class row and token counts and the vocabulary size of each fold's training set."""
    token_counts = term_counts.groupBy("fold").agg(
        *(F.sum(f"own_{label}").alias(f"tokens_{label}") for label in CLASSES),
        count_if(~col("is_seen")).alias("only_here"),
        count_if("is_first").alias("first_here"),
    )
    row_counts = headlines.groupBy("fold").agg(*_class_counts("rows"))
    fold_totals = materialize(
        row_counts.join(token_counts, "fold", "left").fillna(0), "fold_totals"
    )

    count_columns = [
        f"{unit}_{label}" for unit in ("rows", "tokens") for label in CLASSES
    ]
    global_totals = fold_totals.agg(
        *(F.sum(column).alias(column) for column in (*count_columns, "first_here"))
    ).first()
    return fold_totals.select(
        "fold",
        *(
            (lit(global_totals[column]) - col(column)).alias(column)
            for column in count_columns
        ),
        (lit(global_totals["first_here"]) - col("only_here")).alias("vocabulary"),
    )


def _predict_class(trial: int, smoothing: float) -> Column:
    """Return the top-scoring class. Classes with no training rows score null and are excluded."""

    def score_class(label: str) -> Column:
        normaliser = ln(col(f"tokens_{label}") + smoothing * col("vocabulary"))
        log_likelihood = col(f"evidence_{trial}_{label}") - col("n_seen") * normaliser
        return ln(f"rows_{label}") + zeroifnull(log_likelihood)

    scores = {label: score_class(label) for label in sorted(CLASSES)}
    best_score = greatest(*scores.values())
    return coalesce(
        *(
            when(score >= best_score - TIE_TOLERANCE, label)
            for label, score in scores.items()
        )
    )


def tune_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothings: tuple[float, ...] = (0.1, 1.0, 10.0),
) -> DataFrame:
    """Evaluate each smoothing value on each fold and flag the most accurate overall as ``chosen``."""
    labelled = read_table(spark, data_dir, "labeled_headlines")
    headlines = labelled.filter(col("label").isin(*CLASSES))
    token_rows = repartition_small_scan(headlines).select(
        "article_id", "fold", "label", explode_outer(lower_tokens("text")).alias("term")
    )
    term_counts = materialize(_term_counts(token_rows), "term_counts")

    log_count_sums = (
        F.sum(ln(col(f"train_{label}") + smoothing)).alias(f"evidence_{trial}_{label}")
        for trial, smoothing in enumerate(smoothings)
        for label in CLASSES
    )
    headline_stats = (
        join_skewed(token_rows, term_counts.filter("is_seen"), ["term", "fold"], "left")
        .groupBy("article_id", "fold", "label")
        .agg(count("is_seen").alias("n_seen"), *log_count_sums)
    )
    scoring_input = join_broadcast_if_small(
        headline_stats, _training_totals(headlines, term_counts), "fold"
    )

    trials = (
        struct(
            lit(float(smoothing)).alias("smoothing"),
            count_if(_predict_class(trial, smoothing) == col("label")).alias(
                "n_correct"
            ),
        )
        for trial, smoothing in enumerate(smoothings)
    )
    fold_metrics = scoring_input.groupBy("fold").agg(
        count("*").alias("n_tested"), array(*trials).alias("trials")
    )
    results = materialize(
        fold_metrics.select("fold", "n_tested", inline("trials")), "trials"
    )

    correct_totals = results.groupBy("smoothing").agg(F.sum("n_correct").alias("total"))
    best_smoothing = (
        correct_totals.orderBy(desc("total"), "smoothing")
        .limit(1)
        .select("smoothing")
        .scalar()
    )
    return results.select(
        "smoothing",
        "fold",
        "n_tested",
        "n_correct",
        (col("n_correct") / col("n_tested")).alias("accuracy"),
        (col("smoothing") == best_smoothing).alias("chosen"),
    )
