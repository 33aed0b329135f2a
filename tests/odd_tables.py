"""Small input tables covering edge cases. All names, readings and corrupt lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from itertools import product

START = datetime(2024, 1, 20)
CORE = ("HCORE", "ct-core", "MAC 1")
HEADER = "unit,hub,device,domain,time,cap,load,aux"

EDGE_CASE_NAMES = [
    "MAC 1",
    "mac 1",
    "MAC 1 ",
    " MAC 1",
    "MAC 2/0/1",
    "MAC 2%2F0%2F1",
    "007",
    "",
    "..",
    "_actual",
    'say "hi" \\ #1',
    "a+b=c*{d}[e]:f",
    "Süd",
    "Süd",
    "北区" * 60,
]

BAD_NUMBERS = [
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "12 dB",
    "1d",
    "0x10",
    "-",
    ".",
    "\t5",
    "５",
]
GOOD_NUMBERS = [" 7.5 ", "+3", "-2.5", "1.5E+1", "25e-1", ".5", "6."]
BAD_DATES = [
    "2024-02-01",
    "2/30/2024",
    "13/1/2024",
    "0/1/2024",
    "1/1/24",
    " 1/1/2024",
    "1/1/0000",
]


def edge_case_tables():
    rng = random.Random(7)
    readings = _readings(rng)
    upstream = [(*row[:6], row[6] and row[6] / 8, *row[7:]) for row in readings[::3]]
    return {
        "downstream_readings": readings,
        "upstream_readings": upstream,
        "export_lines": _export_lines(readings),
        "forecast_requests": _requests(),
        **_saved_files(rng),
    }


def _daily_traffic(rng):
    """Return a mapping from each link to its capacity and its traffic by day offset."""
    profiles = {
        "constant": (100.0, [0.1] * 30),
        "saturated": (80.3, [80.3] * 12),
        "zero": (0.0, [0.0] * 10),
        "negative": (50.0, [-1.0 - day % 4 for day in range(15)]),
        "no capacity": (math.nan, [rng.uniform(1, 9) for _ in range(25)]),
        "growing": (160.0, [50 + 2 * day + rng.gauss(0, 1) for day in range(54)]),
        "spiky": (90.0, [40 + rng.random() + 900 * (day == 17) for day in range(45)]),
        "overloaded": (10.0, [5.0, 11, 12, 12, 10, 11, 9, 13, 13]),
        **{
            f"{n} days": (20.0, [rng.uniform(5, 25) for _ in range(n)])
            for n in range(1, 10)
        },
        **{
            name: (30.0, [rng.uniform(9, 33) for _ in range(10)])
            for name in EDGE_CASE_NAMES
        },
    }
    links = {
        (f"00{index % 3}", "ct-1", name): (capacity, dict(enumerate(values)))
        for index, (name, (capacity, values)) in enumerate(profiles.items())
    }
    sparse_days = [*range(-60, -40), *range(-10, 30, 2), 53]
    links["H/1", "ct-2", "gaps"] = (
        70.0,
        {day: rng.uniform(40, 75) for day in sparse_days},
    )
    links["H", "1/ct-2", "gaps"] = (None, {11: 1.0, 12: 5.0})
    return links


def _readings(rng):
    rows = []

    def add_reading(link, ts, capacity, traffic, cbu="B1", delay=timedelta(minutes=5)):
        rows.append((cbu, *link, ts, capacity, traffic, 1.5, (ts or START) + delay))

    for link, (capacity, traffic_by_day) in _daily_traffic(rng).items():
        cbu = None if link[2] == "zero" else "B1"
        for day, traffic in traffic_by_day.items():
            for slot in range(1 + day % 3):
                add_reading(
                    link,
                    START + timedelta(day, hours=8 * slot),
                    capacity,
                    float(traffic),
                    cbu,
                )

    for step in range(420):
        ts = START + timedelta(hours=3 * step + 2, minutes=30)
        capacity = (500.0, 800.0, 0.0, math.inf, 600.0)[step // 84]
        traffic = 480 + 60 * math.sin(step * math.pi / 4) + rng.gauss(0, 20)
        add_reading(CORE, ts, capacity, traffic, cbu=("B2", "B10", None)[step % 3])
        if step % 25 == 0:
            rows.append(rows[-1])
            add_reading(CORE, ts, None, traffic)
            add_reading(CORE, ts, capacity, traffic + 400)
            add_reading(CORE, ts, capacity, traffic - 300, delay=timedelta(days=20))
            add_reading(CORE, ts, 9999.0, math.nan, delay=timedelta(days=25))

    for traffic in (None, math.nan, math.inf, -math.inf):
        add_reading(("001", "ct-1", "unusable"), START, 10.0, traffic)
        add_reading(CORE, START + timedelta(70), 9999.0, traffic)
    add_reading(CORE, None, 9999.0, 5.0)
    for link in (
        (None, "ct-1", "MAC 1"),
        ("001", None, "MAC 1"),
        ("001", "ct-1", None),
    ):
        add_reading(link, START + timedelta(80), 10.0, 50.0)
    rng.shuffle(rows)
    return rows


def _export_lines(readings):
    def format_csv_line(index, row):
        cbu, phub, cmts, macdomain, ts, capacity, traffic, aux, _ = row
        unpadded_ts = ts and f"{ts.month}/{ts.day}/{ts:%Y %H:%M}"
        formatted_ts = unpadded_ts if index % 2 else ts and f"{ts:%m/%d/%Y %H:%M}"
        fields = (cbu, phub, cmts, macdomain, formatted_ts, capacity, traffic, aux)
        return ",".join("" if field is None else str(field) for field in fields)

    link = "B1,002,ct-9,text"
    edge_case_lines = [
        *("", ",,,,,,,", ",,,,,,,,,x", HEADER, link),
        *(
            f"{link},2/1/2024,9,5{suffix}"
            for suffix in ("", ",", ",,,", ",,x", ",1,extra,,", ',"1,5"')
        ),
        *(f"{link},2/2/2024T10,9,{number},1" for number in BAD_NUMBERS + GOOD_NUMBERS),
        *(f"{link},2/3/2024,{number},1,1" for number in BAD_NUMBERS),
        *(f"{link},2/4/2024,9,1,{number}" for number in BAD_NUMBERS),
        *(f"{link},{date} 10:00,9,1,1" for date in BAD_DATES),
    ]
    lines = [format_csv_line(index, row) for index, row in enumerate(readings)]
    files = {
        "Z/first.csv": [HEADER, *lines[0::3], *edge_case_lines],
        "a/second.csv": [HEADER, *lines[1::3], *lines[:20]],
        "a/third week.csv": [
            "another,header,with,eight,fields,all,of,them",
            *lines[2::3],
        ],
        "b/only header.csv": [HEADER],
    }
    return _number_lines(files)


def _saved_files(rng):
    def make_history(
        count, value_fn=lambda day: 50 + 20 * math.sin(day / 5) + rng.gauss(0, 3)
    ):
        days = (START + timedelta(day - count + 3) for day in range(count))
        return [f"{day:%m/%d/%Y},{value_fn(index)}" for index, day in enumerate(days)]

    def make_forecast(values, date_first):
        days = (START + timedelta(step) for step in range(len(values)))
        pairs = zip(
            (f"{d.month}/{d.day}/{d.year}" for d in days), map(str, values), strict=True
        )
        return [",".join(pair if date_first else pair[::-1]) for pair in pairs]

    malformed_lines = [
        "",
        ",",
        "1/2/2024",
        "1/2/2024,",
        "1/2/2024,5,",
        "1/2/2024 1,5",
        "5,5",
    ]
    malformed_lines += [f"{date},5" for date in BAD_DATES] + [
        f"1/2/2024,{text}" for text in BAD_NUMBERS
    ]
    shuffled_lines = (
        make_history(200)
        + make_history(30)
        + malformed_lines
        + [f"1/3/2024,{text}" for text in GOOD_NUMBERS]
    )
    rng.shuffle(shuffled_lines)
    core_key = "B2/HCORE/ct-core/MAC 1"
    other_unit_key = "B10/HCORE/ct-core/MAC 1"
    histories = {
        core_key: shuffled_lines,
        other_unit_key: malformed_lines,
        "B1/000/ct-1/MAC 2/0/1": make_history(124),
        "B1/000/ct-1/constant": make_history(20, lambda day: 7.9),
        "B1/000/ct-1/negative": make_history(40, lambda day: 3.5 - day % 9),
        "no slashes": make_history(15),
        **{
            f"B1/short/ct-1/{count}": make_history(count)
            for count in (1, 4, 5, 8, 9, 11, 12)
        },
    }
    forecasts = {
        core_key: make_forecast([400, 700, 650], False)
        + malformed_lines
        + make_forecast([900], True),
        other_unit_key: make_forecast([100] * 40, True),
        "B1/000/ct-1/constant": make_forecast([1, 200], False),
        "B1/001/ct-1/saturated": make_forecast([80.3] * 3, False),
        "B1/000/ct-1/negative": make_forecast([1, 2], True),
        "B1/000/ct-1/MAC 2/0/1": make_forecast([1, 2], True),
        "B1/junk/only": malformed_lines,
    }
    capacities = {
        core_key: " 6.5e2 ",
        other_unit_key: "100",
        "B1/000/ct-1/constant": "100.0",
        "B1/001/ct-1/saturated": "80.3",
        "B1/000/ct-1/negative": "NaN",
        "B1/short/ct-1/4": "0",
        "B1/short/ct-1/12": "0",
        "B1/threshold/only/": "5",
    }
    return {
        "saved_histories": _number_lines(histories),
        "issued_forecasts": _number_lines(forecasts),
        "saved_capacities": list(capacities.items()),
    }


def _requests():
    links = [CORE, ("000", "ct-1", "negative"), ("000", "ct-1", "2 days")]
    links += [("000", "ct-1", "constant"), ("000", "ct-1", "MAC 2/0/1")]
    settings = product(
        ["7"], ["average", "peak", "raw"], ["ARIMA", "LSTM"], ["True", "False"]
    )
    rows = [("B1", *link, *setting) for link, setting in product(links, list(settings))]
    horizons = ["1", "020", "0", "-5", "2.5", " 20", "+3", "", "2147483648", "５", None]
    rows += [
        ("B9", *CORE, h, "Peak", m, "False")
        for h in horizons
        for m in ("ARIMA", "LSTM")
    ]
    valid_row = ("B1", *CORE, "5", "peak", "ARIMA", "False")
    rows += [
        (*valid_row[:index], None, *valid_row[index + 1 :])
        for index in range(len(valid_row))
    ]
    rows += [
        valid_row,
        valid_row,
        (*valid_row[:6], "arima", "False"),
        (*valid_row[:7], "true"),
    ]
    rows += [("B1", "HCORE", "ct-core", "mac 1", *valid_row[4:])]
    return [(request_id, *row) for request_id, row in enumerate(rows, -3)]


def _number_lines(files):
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
