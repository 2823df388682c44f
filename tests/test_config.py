"""Tests for validating job configuration and loading it from environment variables."""

import datetime as dt

import pytest

from tonewire.config import JobConfig, resolve_bucket_url, resolve_crawl_date

TODAY = dt.datetime.now(dt.UTC).date()
# These bucket names are placeholders.
LOCATIONS = {
    "EXTRACTION_BUCKET_NAME": "crawl",
    "SENTIMENT_BUCKET_NAME": "results/daily",
}


@pytest.mark.parametrize(
    "value",
    [
        "2022-04-26",
        "2022-04-26T23:59:59",
        dt.date(2022, 4, 26),
        dt.datetime(2022, 4, 26, 12),
    ],
)
def test_crawl_date_accepts_date_datetime_or_iso_string(value):
    assert resolve_crawl_date(value) == dt.date(2022, 4, 26)


def test_crawl_date_defaults_to_yesterday():
    assert JobConfig("in", "out").date == dt.datetime.now(dt.UTC).date() - dt.timedelta(
        days=1
    )


@pytest.mark.parametrize(
    ("settings", "error", "message"),
    [
        ({"source": 7}, TypeError, "Bucket name is not a string."),
        ({"sink": ["out"]}, TypeError, "Bucket name is not a string."),
        ({"sink": ""}, ValueError, "Bucket name is empty."),
        (
            {"date": "2022-04-26T23:30:00-05:00"},
            ValueError,
            "Extraction date has a time zone.",
        ),
        ({"date": 20220426}, TypeError, "Extraction date is not a string or datetime."),
        ({"date": "2022-13-01"}, ValueError, "Extraction date isn't ISO format."),
        ({"date": "20220426"}, ValueError, "Extraction date isn't ISO format."),
        (
            {"date": TODAY + dt.timedelta(days=2)},
            ValueError,
            "Extraction date is in the future.",
        ),
        ({"language": None}, TypeError, "Language is not a string."),
        ({"entity_model": 1}, TypeError, "Model name is not a string."),
        ({"sentiment_model": 1}, TypeError, "Model name is not a string."),
        ({"partitions": "8"}, TypeError, "Partitions is not an integer."),
        ({"partitions": True}, TypeError, "Partitions is not an integer."),
        ({"partitions": 0}, ValueError, "Partitions is not greater than 0."),
        ({"limit": -1}, ValueError, "Limit is not greater than -1."),
        (
            {"write_mode": "merge"},
            ValueError,
            "Write mode is not one of append, replace_day.",
        ),
        (
            {"write_mode": "replace_day", "limit": 5},
            ValueError,
            "A trial run with a limit may not replace a whole day.",
        ),
    ],
)
def test_rejects_invalid_settings(settings, error, message):
    with pytest.raises(error) as exc_info:
        JobConfig(**{"source": "in", "sink": "out"} | settings)
    assert str(exc_info.value) == message


@pytest.mark.parametrize(
    "address", ["/data/crawl", "hdfs://cluster/crawl", "file:/data/crawl"]
)
def test_resolve_bucket_url_preserves_uris_and_absolute_paths(address):
    assert resolve_bucket_url(address) == address


def test_loads_settings_from_env_vars():
    environment = LOCATIONS | {
        "EXTRACTION_DATE": "2022-04-26",
        "EXTRACTION_LANGUAGE": "de",
        "NER_MODEL": "trained_tagger",
        "SENTIMENT_MODEL": "trained_sentiment",
        "MODEL_STORE": "/models",
        "DATAFRAME_PARTITIONS": "12",
        "DATAFRAME_LIMIT": "50",
    }
    assert JobConfig.from_environment(environment) == JobConfig(
        source="s3a://crawl/",
        sink="s3a://results/daily/",
        date=dt.date(2022, 4, 26),
        language="de",
        entity_model="trained_tagger",
        sentiment_model="trained_sentiment",
        model_store="/models",
        partitions=12,
        limit=50,
    )


@pytest.mark.parametrize(
    ("environment", "message"),
    [
        ({}, "EXTRACTION_BUCKET_NAME is not set"),
        (LOCATIONS | {"SENTIMENT_BUCKET_NAME": ""}, "SENTIMENT_BUCKET_NAME is not set"),
        (
            LOCATIONS | {"DATAFRAME_PARTITIONS": "many"},
            "DATAFRAME_PARTITIONS is not an integer",
        ),
    ],
)
def test_error_identifies_missing_or_invalid_env_var(environment, message):
    with pytest.raises(ValueError, match=message):
        JobConfig.from_environment(environment)
