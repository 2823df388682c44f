"""Tests that a writer cannot hide or corrupt sink data written with a different layout."""

import shutil
from itertools import count

import pytest

from tests.support.inspection import get_parquet_mtimes
from tests.support.tables import DAY, GAZETTEER, LEXICON, article, create_df
from tonewire.models.gazetteer import Gazetteer
from tonewire.models.lexicon import Lexicon
from tonewire.sources.layouts import LAYOUT_FILE, LayoutError
from tonewire.sources.merge_table import MergeTable, latest_version_by
from tonewire.sources.sinks import append_to_sink, overwrite_day_partitions
from tonewire.streaming.crawl import start_entity_sentiment
from tonewire.streaming.runtime import (
    StreamTarget,
    read_parquet_stream,
    start_append_stream,
)

LAYOUTS = ["append", "day_folders", "stream_batches", "stream_log", "merge"]


@pytest.fixture(scope="module")
def writers(spark, tmp_path_factory) -> dict:
    base_dir = tmp_path_factory.mktemp("writers")
    checkpoint_ids = count()
    df = create_df(spark, [article(1, "Acme wins")], "articles")
    input_dir = str(base_dir / "inbox")
    df.write.parquet(input_dir)
    stream_df = read_parquet_stream(spark, input_dir, "articles")
    models = Gazetteer(create_df(spark, GAZETTEER, "gazetteer")), Lexicon(
        create_df(spark, LEXICON, "lexicon")
    )

    def make_target(sink: str) -> StreamTarget:
        return StreamTarget(sink, str(base_dir / f"progress-{next(checkpoint_ids)}"))

    writer_fns = [
        lambda sink: append_to_sink(df, sink),
        lambda sink: overwrite_day_partitions(df, sink, [DAY], "en"),
        lambda sink: start_entity_sentiment(
            stream_df, *models, make_target(sink)
        ).awaitTermination(),
        lambda sink: start_append_stream(
            stream_df, make_target(sink)
        ).awaitTermination(),
        lambda sink: MergeTable(spark, sink, latest_version_by(["article_id"])).merge(
            df
        ),
    ]
    return dict(zip(LAYOUTS, writer_fns, strict=True))


@pytest.mark.parametrize("first", LAYOUTS)
def test_layout_mismatch_raises_before_writing(writers, output, first):
    writers[first](output)
    legacy_sink = f"{output}-from-an-older-version"
    shutil.copytree(
        output, legacy_sink, ignore=shutil.ignore_patterns(f"*{LAYOUT_FILE}*")
    )

    for sink in (output, legacy_sink):
        mtimes_before = get_parquet_mtimes(sink)
        for other_layout in writers.keys() - {first}:
            with pytest.raises(LayoutError, match="cannot take"):
                writers[other_layout](sink)
        assert get_parquet_mtimes(sink) == mtimes_before != {}
