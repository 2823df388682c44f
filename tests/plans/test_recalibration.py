"""Tests for recalibrating the external model's class probabilities."""

import pytest
from pyspark.sql.functions import avg, col

from tests.support.inspection import collect_records, tuples
from tests.support.tables import annotation, sentiment_annotation_row
from tonewire.functions.tone import CLASSES
from tonewire.models.calibration import Calibration
from tonewire.models.fitting import held_out_rows
from tonewire.operators.model_output import headline_sentiment
from tonewire.plans.training.recalibration import recalibrate_sentiment_scores
from tonewire.sources.tables import read_table

CONFIDENT_ANNOTATION = annotation("positive", positive="1", neutral="0", negative="0")
ANNOTATIONS = [
    sentiment_annotation_row(key, CONFIDENT_ANNOTATION) for key in (1, 1, 2, 3)
] + [
    sentiment_annotation_row(
        4, annotation("positive", positive="1", neutral="NaN", negative="0")
    )
]


def test_saved_calibration_reduces_held_out_brier_score(
    spark, large_sample_data, output
):
    calibrated_df = recalibrate_sentiment_scores(
        spark, large_sample_data, output=output
    )
    held_out_df = held_out_rows(
        read_table(spark, large_sample_data, "labeled_headlines")
    )
    eval_df = calibrated_df.dropna().join(held_out_df, "article_id", "left_semi")
    raw_df = headline_sentiment(
        read_table(spark, large_sample_data, "sentiment_annotations")
    )
    raw_df = raw_df.join(eval_df.select("article_id", "label"), "article_id")

    brier_score = avg(
        sum((col(name) - (col("label") == name).cast("int")) ** 2 for name in CLASSES)
    )
    assert (
        eval_df.agg(brier_score).first()[0] <= 0.99 * raw_df.agg(brier_score).first()[0]
    )
    reproduced_df = Calibration.load(spark, output).correct(raw_df)
    assert tuples(reproduced_df, "article_id", *CLASSES) == tuples(
        eval_df, "article_id", *CLASSES
    )


def test_calibration_ignores_held_out_labels_and_drops_invalid_rows(spark, make_data):
    labels = [(1, "", "negative", 0), (2, "", "mixed", 1)]
    data_dir = make_data(sentiment_annotations=ANNOTATIONS, labeled_headlines=labels)
    rows = collect_records(recalibrate_sentiment_scores(spark, data_dir), "article_id")
    assert [tuple(row.values())[:3] for row in rows] == [
        (1, "negative", 1),
        (2, None, 1),
        (3, None, 1),
    ]
    for row in rows:
        assert [row[name] for name in CLASSES] == pytest.approx([1 / 3] * 3)
        assert row["score"] == row["positive"] - row["negative"]


def test_empty_model_output_returns_no_rows(spark, empty_data):
    assert recalibrate_sentiment_scores(spark, empty_data).isEmpty()
