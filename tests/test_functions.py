from datetime import date

import pytest

from doiweave.functions import dates, paths, text
from doiweave.functions.json_values import as_array
from tests.support.data import day, rows


def test_date_truncation_uses_utc(spark):
    end_of_january_df = spark.createDataFrame([(day(27.99999),)], "at TIMESTAMP")
    periods_df = end_of_january_df.select(
        dates.utc_day("at"), dates.utc_week("at"), dates.utc_month("at")
    )
    assert tuple(periods_df.first()) == (
        date(2021, 1, 31),
        date(2021, 1, 25),
        date(2021, 1, 1),
    )
