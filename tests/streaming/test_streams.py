"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import datetime as dt
import json
import shutil
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.support.inspection import get_parquet_mtimes, tuples
from tests.support.tables import (
    DAY,
    GAZETTEER,
    LEXICON,
    annotation,
    article,
    to_arrow_table,
    days,
    create_df,
    hours,
    model_output,
    stored_result,
)
from tonewire.models.gazetteer import Gazetteer
from tonewire.models.lexicon import Lexicon
from tonewire.sources.sinks import read_dated_results
from tonewire.streaming import coverage, crawl, model_outputs
from tonewire.streaming.runtime import (
    STATE_STORE_DEFAULTS,
    CheckpointMismatchError,
    StreamTarget,
    read_parquet_stream,
)


class StreamHarness:
    """Run a streaming query on input files added between runs, one file per micro-batch."""

    def __init__(self, spark: SparkSession, root: Path, start: Callable, *tables: str):
        self.spark = spark
        self.root = root
        self.start = start
        self.tables = tables
        self.output = str(root / "output")
        self.progress = root / "progress"
        self.numbers = count()
        for table in tables:
            (root / table).mkdir()

    def deliver(self, table: str, *rows: dict) -> None:
        path = self.root / table / f"{next(self.numbers)}.parquet"
        pq.write_table(to_arrow_table(list(rows), table), path)

    def run(self) -> StreamingQuery:
        inputs = [
            read_parquet_stream(self.spark, str(self.root / name), name, 1)
            for name in self.tables
        ]
        target = StreamTarget(self.output, str(self.progress), partitions=3)
        query = self.start(*inputs, target)
        query.awaitTermination()
        return query

    def lose_last_commit(self) -> None:
        """Simulate a crash between writing the last batch and committing it to the checkpoint."""
        last_batch_id = max(
            int(path.name) for path in (self.progress / "commits").glob("[0-9]*")
        )

        def ignore_last_commit(directory: str, _: list[str]) -> list[str]:
            return (
                [f"{last_batch_id}", f".{last_batch_id}.crc"]
                if Path(directory).name == "commits"
                else []
            )

        checkpoint_copy = self.root / f"progress-{next(self.numbers)}"
        self.progress = shutil.copytree(
            self.progress, checkpoint_copy, ignore=ignore_last_commit
        )


@pytest.fixture
def dictionaries(spark) -> tuple[Gazetteer, Lexicon]:
    gazetteer_df = create_df(spark, GAZETTEER, "gazetteer")
    lexicon_df = create_df(spark, LEXICON, "lexicon")
    return Gazetteer(gazetteer_df), Lexicon(lexicon_df)


def test_each_result_is_written_exactly_once(spark, tmp_path, dictionaries):
    def start_query(articles_df, target):
        return crawl.start_entity_sentiment(articles_df, *dictionaries, target)

    stream = StreamHarness(spark, tmp_path, start_query, "articles")
    stream.deliver(
        "articles", article(1, "Acme wins"), article(2, "Acme", language="de")
    )
    stream.run()
    stream.lose_last_commit()
    stream.deliver("articles", article(1, "Acme wins"), article(3, None))
    stream.deliver("articles", article(4, "Borl loses", date_crawled=days(-20)))
    stream.run()

    stored_rows = tuples(
        read_dated_results(spark, stream.output), "article_id", "date_crawled", "score"
    )
    assert stored_rows == [(1, DAY, 0.25), (1, DAY, 0.25), (4, days(-20), -0.25)]
    assert Path(stream.output, "date_crawled=2022-04-06", "language=en").is_dir()


@pytest.mark.parametrize("merging", [False, True], ids=["batch_folders", "merge_table"])
def test_rejects_mismatched_output_and_checkpoint(
    spark, tmp_path, dictionaries, merging
):
    def start_query(articles_df, target):
        if merging:
            return crawl.start_crawl_counts(articles_df, target)
        return crawl.start_entity_sentiment(articles_df, *dictionaries, target)

    stream = StreamHarness(spark, tmp_path, start_query, "articles")
    stream.deliver("articles", article(1, "Acme wins"))
    stream.run()
    stream.deliver("articles", article(2, "Borl loses"))
    output = stream.output
    checkpoint = stream.progress
    mtimes_before = get_parquet_mtimes(tmp_path)

    for paths in ((output, f"{checkpoint}-new"), (f"{output}-new", checkpoint)):
        stream.output, stream.progress = paths
        with pytest.raises(
            CheckpointMismatchError, match="was not written by the stream"
        ):
            stream.run()
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_crawl_counts_deduplicate_across_restarts(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, crawl.start_crawl_counts, "articles")
    counts = crawl.crawl_count_table(spark, stream.output)
    article_with_nulls = article(1, None, source_domain=None, date_publish=None)

    stream.deliver("articles", article_with_nulls, article_with_nulls)
    stream.run()
    assert tuples(counts.read()) == [(DAY, "en", None, 1, 1, 1)]

    stream.lose_last_commit()
    stream.deliver("articles", article_with_nulls, article(2, "", source_domain=None))
    stream.run()
    assert tuples(counts.read()) == [(DAY, "en", None, 2, 1, 1)]
    assert len(list(stream.progress.glob("state/0/[0-9]*"))) == 3
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS)


def test_late_article_updates_counts_without_replacing_latest_article(
    spark, tmp_path, dictionaries
):
    def start_query(articles_df, target):
        return crawl.start_brand_scoreboard(articles_df, *dictionaries, target)

    stream = StreamHarness(spark, tmp_path, start_query, "articles")
    latest_article = article(5, "Acme Corp wins as Acme")
    stream.deliver("articles", latest_article)
    stream.run()
    stream.lose_last_commit()
    stream.deliver(
        "articles", latest_article, article(9, "Acme loses Borl", date_crawled=days(-9))
    )
    stream.run()

    assert tuples(crawl.read_brand_scoreboard(spark, stream.output)) == [
        (1, 2, 1, 1, 5, "Acme Corp wins as Acme"),
        (2, 1, 0, 1, 9, "Acme loses Borl"),
    ]


def test_model_outputs_join_once_in_either_arrival_order_within_one_day(
    spark, tmp_path
):
    def make_entity_row(key: int) -> dict:
        return model_output(key, ner_chunk=[annotation("Acme", entity="ORG")])

    def make_sentiment_row(key: int, annotated_at: dt.datetime) -> dict:
        return model_output(key, annotated_at=annotated_at) | {
            "class": [annotation("neutral")]
        }

    tables = ("entity_annotations", "sentiment_annotations")
    stream = StreamHarness(spark, tmp_path, model_outputs.start_pairing, *tables)
    after_cutoff = hours(50) + dt.timedelta(microseconds=1)
    stream.deliver(
        "entity_annotations",
        make_entity_row(1),
        make_entity_row(3),
        model_output(4, ner_chunk=[]),
    )
    stream.deliver(
        "sentiment_annotations",
        make_sentiment_row(2, hours(2)),
        make_sentiment_row(4, hours(26)),
    )
    stream.run()
    stream.deliver(
        "entity_annotations", make_entity_row(1), make_entity_row(2), make_entity_row(2)
    )
    stream.deliver(
        "sentiment_annotations",
        make_sentiment_row(1, hours(50)),
        make_sentiment_row(3, after_cutoff),
    )
    stream.run()
    stream.lose_last_commit()
    stream.deliver("sentiment_annotations", make_sentiment_row(2, hours(2)))
    stream.run()

    entries = [["Acme", "ORG", "neutral"]]
    assert tuples(model_outputs.read_pairs(spark, stream.output)) == [
        (1, hours(50), "neutral", entries),
        (2, hours(26), "neutral", entries),
    ]
    [(state_json,)] = tuples(
        spark.read.format("statestore").load(str(stream.progress)),
        "value.groupState.waiting",
    )
    assert list(json.loads(state_json)) == ["4"]


def test_edge_case_model_output_is_joined_unchanged_and_parsed_once(
    spark, tmp_path, capsys
):
    # Synthetic entity name containing JSON delimiters, quotes and escape characters.
    name = ' A "B" \\ }],\n\0 é😀 '
    keys = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1]
    labels = [name, "", None, "null", "neutral"]
    chunks = [annotation(name, entity="ORG"), annotation(None), None]
    entity_rows = [model_output(key, ner_chunk=chunks) for key in keys]
    sentiment_rows = [
        model_output(key) | {"class": [annotation(label)]}
        for key, label in zip(keys, labels)
    ]

    tables = ("entity_annotations", "sentiment_annotations")
    stream = StreamHarness(spark, tmp_path, model_outputs.start_pairing, *tables)
    stream.deliver(
        "entity_annotations",
        *entity_rows,
        *entity_rows,
        model_output(7, ner_chunk=None),
    )
    stream.deliver(
        "sentiment_annotations", *sentiment_rows, model_output(7) | {"class": None}
    )
    stream.run().explain()

    pairs_df = model_outputs.read_pairs(spark, stream.output).drop("ready_at")
    assert sorted(tuples(pairs_df)) == [
        (key, label, [[name, "ORG", label], [None, None, label], [None, None, label]])
        for key, label in zip(keys, labels)
    ]
    assert capsys.readouterr().out.count("from_json(") == 1


def test_late_result_updates_windows_and_merges_adjacent_bursts(spark, tmp_path):
    def make_result(hour: int, score: float | None) -> dict:
        return stored_result(
            "Acme", "Acme", "Acme", date_publish=hours(hour), score=score
        )

    stream = StreamHarness(
        spark, tmp_path, coverage.start_brand_panes, "result_archive"
    )
    panes = coverage.pane_table(spark, stream.output)
    stream.deliver("result_archive", make_result(0, 0.5), make_result(12, None))
    stream.run()
    assert coverage.detect_coverage_bursts(panes.read()).count() == 2

    stream.lose_last_commit()
    stream.deliver("result_archive", make_result(6, -1.0))
    stream.run()
    assert tuples(coverage.detect_coverage_bursts(panes.read())) == [
        ("Acme", hours(0), hours(12), 3, -1)
    ]

    combined_stats = (2, 1, -0.25)
    windows = {
        -18: (1, 0, 0.5),
        -12: combined_stats,
        -6: combined_stats,
        0: combined_stats,
        6: (1, 1, -1.0),
    }
    assert sorted(tuples(coverage.aggregate_brand_windows(panes.read()))) == [
        ("Acme", hours(start), hours(start + 24), *stats)
        for start, stats in windows.items()
    ]
