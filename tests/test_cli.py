"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.support.inspection import tuples
from tests.support.tables import (
    GAZETTEER,
    LEXICON,
    article,
    days,
    create_df,
    stored_result,
)
from tonewire.cli import main
from tonewire.plans.catalog import discover_jobs
from tonewire.plans.crawl.pages import page_table
from tonewire.sources.tables import get_table_path

CRAWL = [article(1, "Acme wins"), article(2, "Borl loses", date_crawled=days(-1))]

CUSTOM_MODELS_SOURCE = """
from tonewire.models.plugin import PluginSentimentModel
from tonewire.models.registry import SENTIMENT_MODELS

gloomy = PluginSentimentModel(lambda: lambda texts: [(0, 0, 1)] * len(texts))
SENTIMENT_MODELS.register("house", lambda spark, store: gloomy)
"""


@pytest.fixture
def data_dir(make_data) -> str:
    archive = [stored_result("One", "Acme"), stored_result("Two", "Acme", "Borl")]
    return make_data(
        articles=CRAWL, gazetteer=GAZETTEER, lexicon=LEXICON, result_archive=archive
    )


@pytest.fixture
def environment(monkeypatch, data_dir, output) -> None:
    monkeypatch.setenv("EXTRACTION_BUCKET_NAME", get_table_path(data_dir, "articles"))
    monkeypatch.setenv("SENTIMENT_BUCKET_NAME", output)
    monkeypatch.setenv("EXTRACTION_DATE", "2022-04-26")
    monkeypatch.setenv("MODEL_STORE", data_dir)
    monkeypatch.setenv("DATAFRAME_PARTITIONS", "2")


@pytest.mark.parametrize(
    ("arguments", "text"),
    [
        (["daily"], "Acme wins"),
        (["backfill", "--last-day", "2022-04-25"], "Borl loses"),
    ],
)
def test_scheduled_jobs_read_config_from_env_vars(
    spark, environment, output, arguments, text
):
    main(arguments)
    assert tuples(spark.read.parquet(output), "text") == [(text,)]


def test_runs_report_by_name_with_options(spark, data_dir, output):
    path_args = ["--data", data_dir, "--result", output]
    main(["run", "top_entities_per_day", *path_args, "--option", "top=1"])
    assert tuples(spark.read.parquet(output), "entity", "n_articles") == [("Acme", 2)]


def test_unknown_option_error_lists_valid_options(data_dir):
    with pytest.raises(SystemExit, match="options of top_entities_per_day are: top"):
        main(
            ["run", "top_entities_per_day", "--data", data_dir, "--option", "bottom=1"]
        )


def test_job_that_writes_files_requires_output_option(data_dir):
    with pytest.raises(SystemExit, match="--option output=FOLDER"):
        main(["run", "compact_result_archive", "--data", data_dir])


def test_reads_and_compacts_upsert_table(spark, data_dir, output, capsys):
    path_args = ["--pages", output, "--quarantine", f"{output}-quarantine"]
    for _ in range(2):
        main(
            [
                "merge-pages",
                "--delivery",
                get_table_path(data_dir, "articles"),
                *path_args,
            ]
        )
    main(["table", "read", "pages", "--path", output, "--result", f"{output}-rows"])
    main(["table", "compact", "pages", "--path", output])
    for path in (f"{output}-rows", capsys.readouterr().out.strip()):
        assert tuples(spark.read.parquet(path), "article_id") == [(1,), (2,)]

    main(["table", "superseded", "pages", "--path", output])
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_lists_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["identify_entities"].startswith("List the named entities")


def test_merge_pages_upserts_into_page_table(spark, data_dir, output):
    path_args = ["--pages", output, "--quarantine", f"{output}-quarantine"]
    main(
        ["merge-pages", "--delivery", get_table_path(data_dir, "articles"), *path_args]
    )
    assert tuples(page_table(spark, output).read(), "article_id") == [(1,), (2,)]


def test_stream_stops_after_processing_available_data(
    spark, data_dir, tmp_path, output
):
    input_dir = str(tmp_path / "inbox")
    create_df(spark, CRAWL, "articles").write.parquet(input_dir)
    path_args = [
        "--inbox",
        input_dir,
        "--output",
        output,
        "--progress",
        f"{output}-progress",
    ]
    main(["stream", "entity-sentiment", *path_args, "--model-store", data_dir])
    assert tuples(spark.read.parquet(output), "article_id") == [(1,), (2,)]


def test_user_module_registers_custom_model(
    spark, environment, output, tmp_path, monkeypatch
):
    (tmp_path / "house_models.py").write_text(CUSTOM_MODELS_SOURCE)
    monkeypatch.syspath_prepend(tmp_path)
    monkeypatch.setenv("SENTIMENT_MODEL", "house")

    main(["--models", "house_models", "daily"])
    assert tuples(spark.read.parquet(output), "text", "score") == [("Acme wins", -1.0)]


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in job_docs] == []
