"""End-to-end tests for the daily job, covering single-day runs and backfills."""

import datetime as dt
import logging
from dataclasses import replace

import pytest

from tests.support.inspection import get_parquet_mtimes, collect_records, tuples
from tests.support.tables import (
    DAY,
    GAZETTEER,
    LEXICON,
    MIDNIGHT,
    annotation,
    article,
    days,
    create_df,
    model_output,
    parse_tagged_tokens,
)
from tonewire.config import JobConfig
from tonewire.models.plugin import PluginEntityModel
from tonewire.models.registry import ENTITY_MODELS
from tonewire.plans.daily import backfill as backfill_module
from tonewire.plans.daily.backfill import backfill, finished_days
from tonewire.plans.daily.job import run_daily_job
from tonewire.plans.daily.outside_models import (
    daily_results_from_model_chunks,
    results_from_model_tags,
)
from tonewire.plans.daily.rerun import rerun_day_replace
from tonewire.plans.daily.retag import entity_list_table, retag_after_gazetteer_update
from tonewire.plans.daily.steps import identify_entities
from tonewire.sources.crawl import PARTITION_COLUMNS
from tonewire.sources.sinks import read_dated_results
from tonewire.sources.tables import SchemaError, get_table_path

CRAWL = [
    article(1, "Acme Corp wins in New Vask", date_publish=None),
    article(1, "Acme Corp wins in New Vask", date_publish=None),
    article(2, "Nothing happened"),
    article(3, None),
    article(4, "Acme gewinnt", language="de"),
    article(5, "Borl loses", date_crawled=days(-1)),
    article(6, "A quiet day", date_crawled=days(-2)),
    article(7, "Borl wins", date_crawled=days(-3)),
]
EXPECTED_RESULT = {
    "text": "Acme Corp wins in New Vask",
    "source_domain": "news.example",
    "date_publish": MIDNIGHT,
    "language": "en",
    "positive": 0.5,
    "neutral": 0.25,
    "negative": 0.25,
    "score": 0.25,
    "Predicted_Entity_and_Sentiment": [
        ["Acme Corp", "ORG", "positive"],
        ["New Vask", "LOC", "positive"],
    ],
}
EXTERNAL_MODEL_JOBS = [daily_results_from_model_chunks, results_from_model_tags]


@pytest.fixture
def config(spark, make_data, tmp_path, output) -> JobConfig:
    source = str(tmp_path / "crawl")
    create_df(spark, CRAWL, "articles").write.partitionBy(*PARTITION_COLUMNS).parquet(
        source
    )
    model_store = make_data(gazetteer=GAZETTEER, lexicon=LEXICON)
    return JobConfig(source, output, DAY, model_store=model_store)


def read_stored_ids(spark, config: JobConfig) -> list[int]:
    return [
        article_id
        for (article_id,) in tuples(
            read_dated_results(spark, config.sink), "article_id"
        )
    ]


def test_each_run_appends_with_expected_schema_and_returns_only_new_rows(spark, config):
    run_daily_job(spark, replace(config, date=days(-1)))
    assert collect_records(run_daily_job(spark, replace(config, partitions=3))) == [
        EXPECTED_RESULT,
        EXPECTED_RESULT,
    ]

    sink = spark.read.parquet(config.sink)
    assert sink.columns == list(EXPECTED_RESULT)
    assert tuples(sink, "text") == [
        (EXPECTED_RESULT["text"],),
        (EXPECTED_RESULT["text"],),
        ("Borl loses",),
    ]


def test_replace_day_mode_is_idempotent(spark, config):
    for day in (DAY, days(-1), DAY):
        result = run_daily_job(
            spark, replace(config, date=day, write_mode="replace_day")
        )

    assert (
        collect_records(result)
        == [EXPECTED_RESULT | {"article_id": 1, "date_crawled": DAY}] * 2
    )
    assert read_stored_ids(spark, config) == [1, 1, 5]


@pytest.mark.parametrize("write_mode", ["append", "replace_day"])
def test_day_without_entities_returns_no_rows(spark, config, write_mode):
    assert run_daily_job(
        spark, replace(config, date=days(-2), write_mode=write_mode)
    ).isEmpty()


@pytest.mark.parametrize("write_mode", ["append", "replace_day"])
@pytest.mark.parametrize(("day", "n_rows"), [(DAY, 4), (days(-2), 1)])
def test_logs_loaded_row_count(spark, config, caplog, write_mode, day, n_rows):
    with caplog.at_level(logging.INFO, "tonewire"):
        run_daily_job(spark, replace(config, date=day, write_mode=write_mode))
    assert f"Loaded {n_rows} articles of {day} in language 'en'" in caplog.text


def test_article_id_column_is_optional(spark, config, tmp_path):
    source = str(tmp_path / "anonymous")
    create_df(spark, CRAWL, "articles").drop("article_id").write.parquet(source)
    assert collect_records(run_daily_job(spark, replace(config, source=source))) == [
        EXPECTED_RESULT,
        EXPECTED_RESULT,
    ]


def test_limit_is_applied_before_inference(spark, config):
    inference_count = spark.sparkContext.accumulator(0)

    def predict_entities(texts):
        inference_count.add(len(texts))
        return [[("Acme", "ORG")]] * len(texts)

    ENTITY_MODELS.register(
        "counting", lambda spark, store: PluginEntityModel(lambda: predict_entities)
    )
    assert (
        run_daily_job(spark, replace(config, entity_model="counting", limit=3)).count()
        == 3
    )
    assert inference_count.value == 3


@pytest.mark.parametrize("setting", ["entity_model", "sentiment_model"])
def test_unknown_model_fails_before_writing(spark, config, setting):
    with pytest.raises(ValueError, match="Unknown"):
        run_daily_job(spark, replace(config, **{setting: "guess"}))
    assert not get_parquet_mtimes(config.sink)


def test_backfill_respects_date_range_and_records_empty_days(spark, config):
    assert backfill(spark, config, days(-2), "2022-04-25") == {days(-2): 0, days(-1): 1}
    assert tuples(finished_days(spark, config.sink)) == [
        (days(-2), "en", 0),
        (days(-1), "en", 1),
    ]
    assert read_stored_ids(spark, config) == [5]


def test_interrupted_backfill_resumes_without_gaps_or_duplicates(
    spark, config, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("stopped")

    backfill(spark, config, last_day=days(-2))
    initial_mtimes = get_parquet_mtimes(config.sink)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(backfill_module, "_record_finished", simulate_failure)
        backfill(spark, config, days_per_step=1)
    assert read_stored_ids(spark, config) == [5, 7]

    assert backfill(spark, config) == {days(-1): 1, DAY: 2}
    assert backfill(spark, config) == {}
    assert read_stored_ids(spark, config) == [1, 1, 5, 7]
    assert initial_mtimes.items() <= get_parquet_mtimes(config.sink).items()


@pytest.mark.parametrize(
    ("first", "last", "message"),
    [
        ("April", None, "ISO format"),
        (None, dt.date.max, "in the future"),
        (DAY, days(-1), "after the last day"),
    ],
)
def test_backfill_rejects_invalid_date_ranges(spark, first, last, message):
    with pytest.raises(ValueError, match=message):
        backfill(spark, JobConfig("in", "out"), first, last)


def test_rerun_without_labels_clears_only_target_day(spark, make_data):
    sink = rerun_day_replace(spark, make_data(articles=CRAWL, lexicon=LEXICON))
    assert tuples(sink, "article_id", "model") == [
        (5, "lexicon"),
        (6, "lexicon"),
        (7, "lexicon"),
    ]


def test_retagging_matches_full_recompute_and_is_idempotent(spark, odd_data, output):
    assert not retag_after_gazetteer_update(spark, odd_data, output=output).isEmpty()
    assert retag_after_gazetteer_update(spark, odd_data, output=output).isEmpty()

    recomputed = (
        identify_entities(spark, odd_data, drop_empty=True)
        .filter("language = 'en'")
        .distinct()
    )
    stored = entity_list_table(spark, output).read()
    assert tuples(stored) == tuples(recomputed, "article_id", "entities")


@pytest.mark.parametrize("job", EXTERNAL_MODEL_JOBS)
def test_external_model_results_are_appended(spark, make_data, output, job):
    chunks = [
        annotation("Acme Corp", entity="ORG"),
        annotation("New Vask", entity="LOC"),
    ]
    tokens = parse_tagged_tokens("Acme/B-ORG Corp/I-ORG wins in New/I-LOC Vask/I-LOC")
    sentiment = annotation("positive", positive="0.5", neutral="2.5E-1", negative=".25")
    data_dir = make_data(
        articles=CRAWL,
        entity_annotations=[model_output(1, ner_chunk=chunks)] * 3,
        token_annotations=[model_output(1, tokens=tokens)] * 3,
        sentiment_annotations=[model_output(1) | {"class": [sentiment]}] * 3,
    )
    for _ in range(2):
        assert (
            collect_records(job(spark, data_dir, output=output))
            == [EXPECTED_RESULT | {"article_id": 1}] * 2
        )
    assert spark.read.parquet(output).count() == 4


@pytest.mark.parametrize("job", EXTERNAL_MODEL_JOBS)
def test_model_output_with_wrong_schema_is_rejected(spark, make_data, job):
    data_dir = make_data(articles=CRAWL)
    invalid_df = create_df(
        spark, [(1, ["positive"])], "article_id bigint, class array<string>"
    )
    invalid_df.write.parquet(
        get_table_path(data_dir, "sentiment_annotations"), "overwrite"
    )
    with pytest.raises(SchemaError, match="sentiment_annotations: class should be"):
        job(spark, data_dir)
