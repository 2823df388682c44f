"""Job configuration, validated before any Spark work starts."""

import datetime as dt
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass

DateLike = str | dt.date | dt.datetime

DEFAULT_LANGUAGE = "en"
DEFAULT_ENTITY_MODEL = "gazetteer"
DEFAULT_SENTIMENT_MODEL = "lexicon"

WRITE_MODES = ("append", "replace_day")

# Maps each JobConfig field to the environment variable that sets it in the deployed job.
ENV_VARS = {
    "source": "EXTRACTION_BUCKET_NAME",
    "sink": "SENTIMENT_BUCKET_NAME",
    "date": "EXTRACTION_DATE",
    "language": "EXTRACTION_LANGUAGE",
    "entity_model": "NER_MODEL",
    "sentiment_model": "SENTIMENT_MODEL",
    "model_store": "MODEL_STORE",
    "partitions": "DATAFRAME_PARTITIONS",
    "limit": "DATAFRAME_LIMIT",
    "write_mode": "WRITE_MODE",
}

_ISO_DATE = re.compile(r"\d{4}-\d{2}-\d{2}([T ].+)?")


def validate_string(value: object, setting_name: str) -> str:
    """Validate that ``value`` is a string and return it."""
    if not isinstance(value, str):
        raise TypeError(f"{setting_name} is not a string.")
    return value


def validate_location(value: object) -> str:
    """Validate that a bucket name or path is a non-empty string and return it."""
    if not validate_string(value, "Bucket name"):
        raise ValueError("Bucket name is empty.")
    return value


def validate_count(value: object, setting_name: str, minimum: int = 1) -> int | None:
    """Validate that ``value`` is None or an integer of at least ``minimum`` and return it."""
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"{setting_name} is not an integer.")
    if value < minimum:
        raise ValueError(f"{setting_name} is not greater than {minimum - 1}.")
    return value


def resolve_crawl_date(value: DateLike | None = None) -> dt.date:
    """Convert a date, datetime or ISO string to a crawl date, defaulting to yesterday (UTC)."""
    today = dt.datetime.now(dt.UTC).date()
    if value is None:
        return today - dt.timedelta(days=1)
    crawl_date = _parse_iso(value) if isinstance(value, str) else value
    if isinstance(crawl_date, dt.datetime):
        if crawl_date.tzinfo:
            raise ValueError("Extraction date has a time zone.")
        crawl_date = crawl_date.date()
    if not isinstance(crawl_date, dt.date):
        raise TypeError("Extraction date is not a string or datetime.")
    if crawl_date > today:
        raise ValueError("Extraction date is in the future.")
    return crawl_date


def _parse_iso(text: str) -> dt.datetime:
    format_error = ValueError("Extraction date isn't ISO format.")
    if not _ISO_DATE.fullmatch(text):
        raise format_error
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError as exc:
        raise format_error from exc


def resolve_bucket_url(location: str) -> str:
    """Convert a bare bucket name to an S3A URL. URIs and absolute paths are returned unchanged."""
    is_absolute = re.match(r"/|[a-zA-Z][\w+.-]*:/", validate_location(location))
    return location if is_absolute else f"s3a://{location}/"


@dataclass(frozen=True)
class JobConfig:
    """Input, model and output settings for the daily job.

    Attributes:
        source: crawl data location, either partitioned as ``date_crawled=.../language=...``
            or unpartitioned.
        sink: output directory for results.
        date: crawl date to process; defaults to yesterday.
        language: language code of the crawl.
        entity_model, sentiment_model: names registered in :mod:`tonewire.models.registry`.
        model_store: directory from which the models load their dictionaries or weights.
        partitions: number of partitions for model inference; chosen by Spark if unset.
        limit: maximum number of articles to load, for trial runs.
        write_mode: ``append`` writes to an unpartitioned sink, so reruns create duplicate rows.
            ``replace_day`` partitions by date and language and overwrites this run's partition.
    """

    source: str
    sink: str
    date: DateLike | None = None
    language: str = DEFAULT_LANGUAGE
    entity_model: str = DEFAULT_ENTITY_MODEL
    sentiment_model: str = DEFAULT_SENTIMENT_MODEL
    model_store: str | None = None
    partitions: int | None = None
    limit: int | None = None
    write_mode: str = "append"

    def __post_init__(self) -> None:
        validate_location(self.source)
        validate_location(self.sink)
        if self.model_store is not None:
            validate_location(self.model_store)
        validate_string(self.language, "Language")
        validate_string(self.entity_model, "Model name")
        validate_string(self.sentiment_model, "Model name")
        validate_count(self.partitions, "Partitions")
        validate_count(self.limit, "Limit", minimum=0)
        if self.write_mode not in WRITE_MODES:
            raise ValueError(f"Write mode is not one of {', '.join(WRITE_MODES)}.")
        if self.write_mode == "replace_day" and self.limit is not None:
            raise ValueError("A trial run with a limit may not replace a whole day.")
        object.__setattr__(self, "date", resolve_crawl_date(self.date))

    @classmethod
    def from_environment(cls, environ: Mapping[str, str] = os.environ) -> "JobConfig":
        """Load settings from the variables in :data:`ENV_VARS`; only source and sink are required."""
        settings = {
            field: environ[name]
            for field, name in ENV_VARS.items()
            if environ.get(name)
        }
        for field in ("source", "sink"):
            if field not in settings:
                raise ValueError(f"{ENV_VARS[field]} is not set.")
        for field in settings.keys() & {"source", "sink", "model_store"}:
            settings[field] = resolve_bucket_url(settings[field])
        for field in settings.keys() & {"partitions", "limit"}:
            try:
                settings[field] = int(settings[field])
            except ValueError as exc:
                raise ValueError(f"{ENV_VARS[field]} is not an integer.") from exc
        return cls(**settings)
