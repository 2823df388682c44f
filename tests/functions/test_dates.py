"""Tests for UTC date functions."""

import datetime as dt

from tests.support.inspection import collect_column_by_id
from tests.support.tables import create_df
from tonewire.functions.dates import utc_date, utc_midnight, utc_month, week_start
from tonewire.session import configured

INSTANTS = [
    dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, dt.UTC),
    dt.datetime(1970, 1, 1, tzinfo=dt.UTC),
    dt.datetime(2022, 2, 28, 23, 59, 59, 999_999, dt.UTC),
    dt.datetime(2022, 3, 13, 10, 30, tzinfo=dt.UTC),
    dt.datetime(2022, 5, 1, tzinfo=dt.UTC),
]


def test_date_functions_ignore_session_time_zone(spark):
    dates = [instant.date() for instant in INSTANTS]
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        df = create_df(spark, list(enumerate(INSTANTS)), "id int, at timestamp")
        date_col = utc_date("at")

        assert collect_column_by_id(df, date_col) == dates
        assert collect_column_by_id(df, utc_month("at")) == [
            date.replace(day=1) for date in dates
        ]
        assert collect_column_by_id(df, week_start(date_col)) == [
            date - dt.timedelta(date.weekday()) for date in dates
        ]
        assert collect_column_by_id(df, utc_midnight(date_col)) == [
            dt.datetime.combine(date, dt.time(), dt.UTC) for date in dates
        ]
