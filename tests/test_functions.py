import random
import sys
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from jobloom.functions import dates, numbers, text
from jobloom.functions.fields import typed_field
from jobloom.sources.tables import create_local_df
from tests.support import records, settings


def evaluate(spark, function, inputs, data_type="string"):
    df = create_local_df(spark, [[value] for value in inputs], f"value {data_type}")
    return [
        row["result"]
        for row in records(df.select(function(col("value")).alias("result")))
    ]


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_tidy_strips_and_nulls_placeholders(spark):
    inputs = [
        "\tx \N{IDEOGRAPHIC SPACE}",
        "a  b",
        "nan",
        " None\n",
        "\N{NO-BREAK SPACE}",
        "none",
        None,
    ]
    assert evaluate(spark, text.tidy, inputs) == [
        "x",
        "a  b",
        None,
        None,
        None,
        "none",
        None,
    ]


@pytest.mark.parametrize("icu", ["true", "false"])
def test_title_case_matches_python(spark, icu):
    rng = random.Random(1)
    inputs = [
        "".join(rng.choices("abzéßǆﬁσя数😀 .-'2+", k=rng.randrange(8)))
        for _ in range(500)
    ]
    with settings(spark, {"spark.sql.icu.caseMappings.enabled": icu}):
        assert evaluate(spark, text.title_case, inputs) == [
            value.title() for value in inputs
        ]


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounding_matches_numpy_on_ties(spark, places):
    inputs = np.arange(-2000, 2001) / 200
    results = evaluate(
        spark,
        lambda number: numbers.round_half_even(number, places),
        inputs.tolist(),
        "double",
    )
    assert results == np.round(inputs, places).tolist()
    assert "-0.0" not in map(str, results)


@pytest.mark.parametrize(
    "kind, cases",
    [
        ("string", {" a ": " a ", "N/A": None, " NA": " NA", "": None, "none": "none"}),
        (
            "double",
            {
                " 1.5e3": 1500.0,
                "-.5": -0.5,
                "45d": None,
                "1e999": None,
                "inf": None,
                "1,000": None,
            },
        ),
        (
            "int",
            {
                "3.0": 3,
                "1e3": 1000,
                "3.5": None,
                "3+": None,
                "2147483648": None,
                "-2147483648": -(2**31),
            },
        ),
        ("boolean", {" TRUE": True, "False": False, "1": None, "yes": None}),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-2-1": None,
                "2025-02-01T00": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
                "2025-03-09 02:30:00": None,
                "2025-01-01T10:00:60": None,
            },
        ),
    ],
)
def test_typed_field(spark, kind, cases):
    assert evaluate(spark, lambda field: typed_field(field, kind), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "hour, expected", [(12, [True, True, False]), (0, [True, False, False])]
)
def test_is_older_than_accounts_for_time_of_day(spark, hour, expected):
    days = [date(2024, 9, 22), date(2024, 9, 23), date(2024, 9, 24)]
    as_of = datetime(2025, 3, 22, hour)
    assert (
        evaluate(spark, lambda day: dates.is_older_than(day, as_of, 180), days, "date")
        == expected
    )
