"""Fuzz the parsers with randomly corrupted lines and compare with a pure-Python reference."""

import math
import random
import re
from datetime import date
from linkcast.operators.saved_lines import (
    has_valid_date_and_value,
    parse_forecast_lines,
    parse_history_lines,
)

DATE = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})", re.ASCII)
NUMBER = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def generate_corrupted_lines(*templates, count=6000):
    rng = random.Random(11)
    for line_no in range(count):
        characters = list(rng.choice(templates))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(characters) + 1)
            inserted = rng.choices('0139,,//. +-eEdT"\t\n\r٣é', k=rng.randrange(3))
            characters[pos : pos + rng.randrange(3)] = inserted
        yield "f", line_no, "".join(characters)


def parse_number(text):
    return (
        float(text) if NUMBER.fullmatch(text) and math.isfinite(float(text)) else None
    )


def parse_date(match):
    try:
        return match and date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def test_saved_line_parsers_match_python_reference(spark):
    lines = list(generate_corrupted_lines("12/31/2023, -2.5e1", "41.5,2/2/2018"))
    expected = set()
    for _, line_no, line in lines:
        if len(fields := line.split(",")) == 2:
            for model, (day, value) in (("LSTM", fields), ("ARIMA", fields[::-1])):
                expected.add(
                    (
                        line_no,
                        model,
                        parse_date(DATE.fullmatch(day)),
                        parse_number(value),
                    )
                )
    expected = {row for row in expected if None not in row}

    lines_df = spark.createDataFrame(lines, "folder string, line_no long, line string")
    forecasts_df = (
        parse_forecast_lines(lines_df).filter(has_valid_date_and_value()).drop("folder")
    )
    histories_df = (
        parse_history_lines(lines_df).filter(has_valid_date_and_value()).drop("folder")
    )
    assert set(forecasts_df.collect()) == expected
    assert set(histories_df.collect()) == {
        (n, *rest) for n, m, *rest in expected if m == "LSTM"
    }
