"""Small input tables covering edge cases. All data is synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import (
    make_bar,
    make_econ_document,
    make_observation,
    make_price_document,
    weekdays,
)

# The last two sort differently by code point than by UTF-16 code unit.
SYMBOLS = [
    "MKT_ALL",
    "AAA",
    "aaa",
    "AAA ",
    "B.B",
    "^C+",
    "",
    "FLAT",
    "THIN",
    "Ａ",
    "\U0001f4c8",
]
SERIES_INTERVAL_DAYS = {
    "SPREAD_D": 1,
    "JOBLESS_M": 30,
    "PRICES_M": 30,
    "OUTPUT_Q": 91,
    "W": 7,
    "w ": 30,
    "STEADY": 30,
    "É": 365,
}
LOAD_TIMESTAMPS = ["2026-04-30 23:59:59.999999", "2026-05-01 00:00", "2026-06-30 18:20"]
TOP_PRICE = "99999999.9999"
TOP_VALUE = "99999999999999.9999"
MALFORMED_BODIES = [
    "",
    "<html>",
    "[]",
    "null",
    '{"a": 1} x',
    "{'a': 1}",
    '{"observations": [',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tracked_entities = [
        (symbol, "stocks", f"label {symbol}") for symbol in SYMBOLS[:2] + SYMBOLS[4:]
    ]
    tracked_entities += [
        (series, "econ", "title") for series in ("SPREAD_D", "W", "AAA", "SILENT")
    ]
    return {
        "stock_prices": _shuffle_with_duplicates(rng, _generate_prices(rng)),
        "econ_indicators": _shuffle_with_duplicates(rng, _generate_indicators(rng)),
        "raw_objects": _generate_raw_objects(rng),
        "feed_responses": _shuffle_with_duplicates(rng, _generate_responses(rng)),
        "company_lists": _shuffle_with_duplicates(rng, _generate_company_lists(rng)),
        "company_csv": list(enumerate(SEED_LINES)),
        "tracked_entities": tracked_entities,
    }


SEED_LINES = [
    "symbol,company_name,sector,industry,market_cap_tier",
    "AAA,Name,Tech,Chips,Small",
    "AAA,Name,Tech,Chips,Small",
    'B.B,"Name, ""The"" Ltd\\",Tech,,""',
    "FLAT,One,Tech,Chips,Small",
    "FLAT,Other,Tech,Chips,Small",
    ",Nameless,Tech,Chips,Small",
    " NEW ,Näme,Tech ,Chips,Mid",
    'OPEN,"Quote,Tech,Chips,Small',
    'TAIL,"Name" Ltd,Tech,Chips,Small',
    "FEW,Fields,Only",
    "MANY,a,b,c,d,e",
    ",,,,",
    "",
]


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _inject_null(rng, row, excluded_index):
    null_index = rng.choice([i for i in range(len(row)) if i != excluded_index])
    return (*row[:null_index], None, *row[null_index + 1 :])


def _generate_prices(rng):
    days = weekdays("2025-02-24", 345)
    market_returns = [rng.gauss(0, 0.02) for _ in days]
    rows = []
    for symbol_index, symbol in enumerate(SYMBOLS):
        close = 20.0 + symbol_index
        for day, market_return in zip(days, market_returns):
            open_price = close
            if symbol != "FLAT":
                close = round(
                    close * (1 + market_return + rng.gauss(0, 0.004 * symbol_index)), 2
                )
            if rng.random() < (0.9 if symbol == "THIN" else 0.03) or day == date(
                2025, 12, 25
            ):
                continue
            bar_fields = {
                "open": open_price,
                "high": max(open_price, close),
                "low": min(open_price, close),
            }
            bar_fields |= {"volume": rng.randrange(10**10), "extract_date": day}
            rows.append(make_bar(symbol, day, close, f"{day} 18:20", **bar_fields))
            while rng.random() < 0.15:
                revised_close = (
                    close if symbol == "FLAT" else close * rng.choice([1, 1, 1, 1.01])
                )
                revision = make_bar(
                    symbol,
                    day,
                    revised_close,
                    rng.choice(LOAD_TIMESTAMPS),
                    **bar_fields,
                )
                rows.append(
                    _inject_null(rng, revision, 7) if rng.random() < 0.3 else revision
                )
    return rows + [
        make_bar("B.B", "2025-06-01", 900),
        make_bar("LATE", "2025-03-03", 5, LOAD_TIMESTAMPS[2]),
        make_bar("EDGE", "1969-12-31", TOP_PRICE, open="0.0003", volume=2**62),
        make_bar("EDGE", "2019-12-31", "0.0001", open=TOP_PRICE, volume=2**62),
        make_bar("EDGE", "2020-01-02", f"-{TOP_PRICE}", open=TOP_PRICE, volume=2**62),
        make_bar("EDGE", "2024-02-29", 129, open=128, high=1, low=200, volume=-5),
        make_bar("EDGE", "2026-03-01", 127, LOAD_TIMESTAMPS[2], open=0),
        make_bar(None, "2026-04-30", 3, LOAD_TIMESTAMPS[2]),
        make_bar(None, None, None),
    ]


def _generate_indicators(rng):
    rows = []
    for series, interval_days in SERIES_INTERVAL_DAYS.items():
        level = 100.0 if series in ("PRICES_M", "OUTPUT_Q") else 0.2
        start_date = date(2025, 3, 10) if interval_days == 1 else date(2022, 1, 1)
        for day in (
            start_date + timedelta(n)
            for n in range(0, (date(2026, 6, 20) - start_date).days, interval_days)
        ):
            level = round(
                level + (0.1 if series == "STEADY" else rng.choice([-0.1, 0, 0.1])), 1
            )
            loaded_at = f"{day + timedelta(rng.randrange(-1, 20))} 18:20"
            rows.append(make_observation(series, day, level, loaded_at, day))
            while rng.random() < 0.3:
                revision = make_observation(
                    series,
                    day,
                    level + rng.choice([0, 0.1]),
                    rng.choice(LOAD_TIMESTAMPS),
                    day,
                )
                rows.append(
                    _inject_null(rng, revision, 3) if rng.random() < 0.3 else revision
                )
    return rows + [
        make_observation("EDGE", "2023-02-28", "0.0003"),
        make_observation("EDGE", "2024-02-29", TOP_VALUE),
        make_observation("EDGE", "2024-02-29", f"-{TOP_VALUE}", "2025-01-01 00:00"),
        make_observation("EDGE", "2025-02-28", f"-{TOP_VALUE}"),
        make_observation("EDGE", "2025-03-06", 1),
        make_observation("SINGLE", "2025-01-01", -1, LOAD_TIMESTAMPS[2]),
        make_observation("PRICES_M", "2026-06-25", 0, LOAD_TIMESTAMPS[2]),
        make_observation(None, None, None),
    ]


def _generate_document(rng, dataset, run_date):
    days = [str(run_date - timedelta(n)) for n in range(rng.randrange(6))]
    value_pool = ["12.5"] * 9 + ["7", "-0.00005", "1.23455", 3.25, "0", "."]
    values = {day: rng.choice(value_pool) for day in days}
    if rng.random() < 0.15:
        day = rng.choice([str(run_date), "2026-02-30", "2026-06"])
        values[day] = rng.choice([None, "n/a", "1,000.5", "9" * 15, "1"])
    return (
        make_price_document(values)
        if dataset == "stocks"
        else make_econ_document([*values.items()] * 2)
    )


def _generate_raw_objects(rng):
    run_date = date(2026, 6, 20)
    folders = ["2026-07-01", "2026-07-02", "2026-07-02/retry", "manual", "2026-02-30"]
    filenames = [
        "AAA.json",
        "B.B.json",
        "B.B.json.json",
        "^C+.json",
        "W.json",
        "W.JSON",
        "notes.txt",
    ]
    return [
        (
            f"raw/{dataset}/{folder}/{filename}",
            (
                _generate_document(rng, dataset, run_date)
                if rng.random() >= 0.2
                else rng.choice(MALFORMED_BODIES)
            ),
            f"2026-07-0{rng.randrange(1, 4)} 18:00",
        )
        for dataset in ("stocks", "econ", "stocks_old")
        for folder in folders
        for filename in filenames
    ]


def _generate_responses(rng):
    errors = [
        {"Error Message": 'Refusé: "x"', "Note": "Busy"},
        {"Error Message": 5},
        {"Note": None},
        {"note": "x", "nested": {"Note": "x", "error_code": 1}},
        {"error_code": None},
        {"error_code": 400, "error_message": "No such series"},
    ]
    failure_payloads = [None, *MALFORMED_BODIES, *map(json.dumps, errors)]
    rows = []
    for response_id in rng.sample(range(10**6), 160):
        dataset = rng.choice(["stocks", "econ"])
        run_date = date(2026, 7, rng.choice([8, 9, 13]))
        entity = rng.choice(["AAA", "aaa", "B.B", "W", "SPREAD_D", SYMBOLS[-1]])
        payload = (
            _generate_document(rng, dataset, run_date)
            if rng.random() < 0.5
            else rng.choice(failure_payloads)
        )
        delay = timedelta(minutes=5 * rng.randrange(12), microseconds=rng.randrange(2))
        fetched_at = datetime.fromisoformat(f"{run_date} 23:30") + delay
        http_status = rng.choice([200] * 12 + [399, 400, 599, 600, None])
        rows.append(
            (response_id, dataset, run_date, entity, payload, http_status, fetched_at)
        )
    return rows


def _generate_company_lists(rng):
    timestamps = [
        "2025-03-03 00:00",
        "2025-06-02 09:00:00.120",
        "2025-06-02 23:59:59",
        "2025-12-31 18:00",
    ]
    timestamps += ["2026-01-01 18:00:00.000001", "2026-04-01 18:00"]
    rows = []
    for symbol in [*SYMBOLS[1:], "UNTRADED", None]:
        for timestamp in rng.sample(timestamps, 5):
            sector = rng.choice(["Tech"] * 6 + ["Fuel", "tech", None])
            row = (
                symbol,
                "Name",
                sector,
                "Chips",
                rng.choice(["Small"] * 4 + ["Mid", None]),
                timestamp,
            )
            rows += [row, _inject_null(rng, row, 5)] if rng.random() < 0.15 else [row]
    return rows
