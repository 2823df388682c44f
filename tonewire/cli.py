"""Command-line interface for running scheduled jobs, streams, and any job or report by name."""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonewire.config import (
    DEFAULT_ENTITY_MODEL,
    DEFAULT_SENTIMENT_MODEL,
    ENV_VARS,
    JobConfig,
)
from tonewire.models.gazetteer import Gazetteer
from tonewire.models.lexicon import Lexicon
from tonewire.models.registry import ENTITY_MODELS, SENTIMENT_MODELS
from tonewire.plans.catalog import discover_jobs
from tonewire.plans.crawl.pages import upsert_pages, page_table
from tonewire.plans.daily.backfill import backfill
from tonewire.plans.daily.job import run_daily_job
from tonewire.plans.daily.retag import entity_list_table
from tonewire.session import build_session
from tonewire.sources.tables import validate_schema, read_with_inferred_schema
from tonewire.streaming import coverage, crawl, model_outputs
from tonewire.streaming.runtime import StreamTarget, read_parquet_stream

log = logging.getLogger(__name__)

# Source tables for each stream, one per --inbox directory.
STREAM_INPUTS = {
    "entity-sentiment": ["articles"],
    "crawl-counts": ["articles"],
    "brand-scoreboard": ["articles"],
    "brand-panes": ["result_archive"],
    "model-outputs": ["entity_annotations", "sentiment_annotations"],
}

# Upsert table factories, keyed by the command or stream that maintains each table.
MERGE_TABLES = {
    "pages": page_table,
    "entity-lists": entity_list_table,
    "crawl-counts": crawl.crawl_count_table,
    "brand-scoreboard": crawl.scoreboard_table,
    "brand-panes": coverage.pane_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tonewire").setLevel(arguments.log_level)
    for module in arguments.models:
        importlib.import_module(module)
    arguments.command(arguments)


def _get_spark_session() -> SparkSession:
    spark = SparkSession.getActiveSession() or build_session()
    log.info("Running on Apache Spark %s.", spark.version)
    return spark


def _load_job_config() -> JobConfig:
    config = JobConfig.from_environment()
    ENTITY_MODELS.check(config.entity_model)
    SENTIMENT_MODELS.check(config.sentiment_model)
    return config


def _run_daily(_: argparse.Namespace) -> None:
    config = _load_job_config()
    run_daily_job(_get_spark_session(), config)


def _backfill(arguments: argparse.Namespace) -> None:
    config = _load_job_config()
    backfill(_get_spark_session(), config, arguments.first_day, arguments.last_day)


def _merge_pages(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    batch_df = validate_schema(
        read_with_inferred_schema(spark, arguments.delivery), "articles"
    )
    upsert_pages(batch_df, page_table(spark, arguments.pages), arguments.quarantine)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = dict(arguments.option)
    job_params = list(inspect.signature(job).parameters)[2:]
    if not options.keys() <= set(job_params):
        raise SystemExit(
            f"The options of {arguments.job} are: {', '.join(job_params) or 'none'}."
        )
    if "output" in job_params and not options.get("output"):
        raise SystemExit(
            f"{arguments.job} stores files; say where with --option output=FOLDER."
        )
    _write_or_show(
        job(_get_spark_session(), arguments.data, **options), arguments.result
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)


def _run_table_action(arguments: argparse.Namespace) -> None:
    table = MERGE_TABLES[arguments.kind](_get_spark_session(), arguments.path)
    match arguments.action:
        case "read":
            _write_or_show(table.read(), arguments.result)
        case "compact":
            print(table.compact())
        case _:
            for path in table.superseded_folders():
                print(path)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_stream(arguments: argparse.Namespace) -> None:
    tables = STREAM_INPUTS[arguments.stream]
    if len(arguments.inbox) != len(tables):
        raise SystemExit(
            f"{arguments.stream} needs one --inbox for each of: {', '.join(tables)}."
        )
    _start_stream(_get_spark_session(), arguments).awaitTermination()


def _start_stream(spark: SparkSession, arguments: argparse.Namespace) -> StreamingQuery:
    target = StreamTarget(
        arguments.output, arguments.progress, arguments.interval, arguments.partitions
    )
    model_store = arguments.model_store
    inputs = [
        read_parquet_stream(spark, input_dir, table, arguments.files_per_batch)
        for input_dir, table in zip(arguments.inbox, STREAM_INPUTS[arguments.stream])
    ]
    match arguments.stream:
        case "entity-sentiment":
            entity_model = ENTITY_MODELS.load(
                spark, arguments.entity_model, model_store
            )
            sentiment_model = SENTIMENT_MODELS.load(
                spark, arguments.sentiment_model, model_store
            )
            return crawl.start_entity_sentiment(
                *inputs, entity_model, sentiment_model, target
            )
        case "brand-scoreboard":
            models = Gazetteer.load(spark, model_store, "brand_id"), Lexicon.load(
                spark, model_store
            )
            return crawl.start_brand_scoreboard(*inputs, *models, target)
        case "crawl-counts":
            return crawl.start_crawl_counts(*inputs, target)
        case "brand-panes":
            return coverage.start_brand_panes(*inputs, target)
        case _:
            return model_outputs.start_pairing(*inputs, target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonewire", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING"]
    )
    parser.add_argument(
        "--models",
        action="append",
        default=[],
        metavar="MODULE",
        help="a module that registers further models when it is imported",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        summary: str,
        **kwargs: str,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(command=handler)
        return subparser

    env_help = f"Set by the environment variables {', '.join(ENV_VARS.values())}."
    add_command(
        "daily",
        _run_daily,
        "Analyse one crawl day and append the results.",
        epilog=env_help,
    )

    backfill_cmd = add_command(
        "backfill", _backfill, "Analyse all unfinished crawl days.", epilog=env_help
    )
    backfill_cmd.add_argument("--first-day", metavar="YYYY-MM-DD")
    backfill_cmd.add_argument("--last-day", metavar="YYYY-MM-DD")

    merge_cmd = add_command(
        "merge-pages", _merge_pages, "Merge a crawl delivery into the page table."
    )
    merge_cmd.add_argument(
        "--delivery", required=True, help="the crawled rows to merge"
    )
    merge_cmd.add_argument(
        "--pages", required=True, help="the folder of the page table"
    )
    merge_cmd.add_argument(
        "--quarantine", required=True, help="the folder for rows without url"
    )

    table_cmd = add_command(
        "table",
        _run_table_action,
        "Read or compact an upsert table, or list its stale folders.",
    )
    table_cmd.add_argument("action", choices=["read", "compact", "superseded"])
    table_cmd.add_argument("kind", choices=list(MERGE_TABLES))
    table_cmd.add_argument("--path", required=True, help="the folder of the table")
    table_cmd.add_argument(
        "--result", help="a new folder for what is read; by default it is shown"
    )

    add_command("list", _list_jobs, "List the jobs and reports that 'run' knows.")

    run_cmd = add_command("run", _run, "Run a job or report on a data folder.")
    run_cmd.add_argument("job", choices=list(discover_jobs()), metavar="JOB")
    run_cmd.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    run_cmd.add_argument(
        "--result", help="a new folder for the result; by default it is shown"
    )
    run_cmd.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    stream_cmd = add_command("stream", _run_stream, "Process files as they arrive.")
    stream_cmd.add_argument("stream", choices=list(STREAM_INPUTS))
    stream_cmd.add_argument(
        "--inbox", required=True, action="append", help="where files arrive"
    )
    stream_cmd.add_argument("--output", required=True, help="the folder of the results")
    stream_cmd.add_argument(
        "--progress", required=True, help="the folder of offsets and state"
    )
    stream_cmd.add_argument(
        "--interval", help="such as '1 minute'; by default, stop when caught up"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    stream_cmd.add_argument(
        "--partitions", type=int, help="of the state; fixed at the first start"
    )
    stream_cmd.add_argument(
        "--model-store", help="the folder of dictionaries and saved models"
    )
    stream_cmd.add_argument("--entity-model", default=DEFAULT_ENTITY_MODEL)
    stream_cmd.add_argument("--sentiment-model", default=DEFAULT_SENTIMENT_MODEL)
    return parser
