"""Generate random input tables with many edge cases. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta

from barmart.schemas import MARKET_INDEX
from tests.tables import OHLCV_FIELDS, make_bar, make_reply, make_request

PEER_TICKERS = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
EDGE_CASE_TICKERS = [
    "",
    " AAA",
    "aaa ",
    "0700",
    "700",
    "EUR=X",
    "A/B",
    'Q"T',
    "a:b",
    "%41",
    "_x",
    ".",
    "[*]",
    "NULL",
]
# These two tickers sort in opposite orders by code point and by UTF-16 code unit.
PEER_TICKERS += [
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{MATHEMATICAL BOLD CAPITAL A}",
]

_NUMBER_CELLS = [
    *[
        None,
        "",
        " ",
        "0",
        "-0.0",
        " 12.5 ",
        "+12.5",
        "1.25e1",
        "125E-1",
        "12.",
        ".5",
        "1e999",
        "1e",
        "12.5.0",
    ],
    *[
        "NaN",
        "inf",
        "Infinity",
        "12d",
        "12f",
        "0x1p3",
        "1_0",
        "1 2",
        "\t12",
        "١٢",
        "n/a",
        ".",
        "9" * 400,
    ],
]
_DATE_CELLS = [
    *[
        None,
        "",
        "2024-02-30",
        "2024-13-01",
        "2024-1-2",
        "2024",
        "20240102",
        "01/02/2024",
        "2024-01-02x",
        "Date",
    ],
    *[" 2024-01-03 ", "2024-01-04T00:00:00", "2024-01-05 23:30:00-05:00", "2024-02-29"],
]
_HEADERS = [
    "Date,Open,High,Low,Close,Volume,Ticker",
    "\ufeffDate,Open,High,Low,Close,Volume,Ticker",
    " date , CLOSE,high,Low,open,Volume ,ticker",
    "Date,Open,High,Low,Close,Adj Close,Volume,Ticker",
    "Date,Close,Close,Open,High,Low,Volume,Ticker,",
    "Date,Close",
    "Date,Open,High,Low",
    "<html>",
    "\ufeff",
    " ",
    "",
]


def generate_edge_case_records(seed: int) -> dict[str, list[dict]]:
    """Return random records for all input tables, keyed by table name."""
    rng = random.Random(seed)
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(760)]
    sessions = [day for day in days if day.weekday() < 5 and rng.random() > 0.03]
    requests, replies = _generate_requests_and_replies(rng)
    return {
        "daily_bars": _bars(
            rng,
            [day for day in days[230:735] if day.weekday() < 5 or rng.random() < 0.05],
        ),
        "raw_bars": _generate_raw_bars(rng),
        "snapshot_files": _files(rng),
        "fetch_requests": requests,
        "provider_replies": replies,
        "run_log": _generate_log_records(rng),
        "watchlists": _generate_watchlists(rng, days),
        "listings": _generate_listings(rng, days),
        "corporate_actions": _generate_corporate_actions(rng, days),
        "ticker_changes": _generate_ticker_changes(rng, days),
        "trading_days": [{"session_date": day} for day in sessions],
    }


def _maybe_inject_edge_case(
    rng: random.Random, default, probability: float, edge_cases: list
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _bars(rng: random.Random, days: list[date]) -> list[dict]:
    market_returns = [rng.gauss(0, 0.02) for _ in days]
    closes_by_ticker = {}
    for ticker in [MARKET_INDEX, *PEER_TICKERS, *EDGE_CASE_TICKERS, None]:
        price = rng.uniform(1, 90)
        beta = rng.choice([-0.5, 0.3, 1, 1.5])
        closes = {}
        start = (
            rng.randrange(5, 20)
            if ticker in (MARKET_INDEX, *PEER_TICKERS)
            else rng.randrange(len(days) - 10)
        )
        length = (
            len(days) - 30
            if ticker in (MARKET_INDEX, *PEER_TICKERS)
            else rng.choice([1, 2, 15, 21, 61, 90])
        )
        for day, market_return in list(zip(days, market_returns, strict=True))[
            start : start + length
        ]:
            price *= _maybe_inject_edge_case(
                rng,
                math.exp(beta * market_return + rng.gauss(0, 0.02)),
                0.01,
                [0.5, 2.0],
            )
            if rng.random() > 0.04:
                closes[day] = round(price, 1) + 0.105
        closes_by_ticker[ticker] = closes

    records = []
    for ticker, closes in closes_by_ticker.items():
        for day, close in closes.items():
            for _ in range(_maybe_inject_edge_case(rng, 1, 0.2, [2, 3, 5])):
                records += [
                    _generate_bar(rng, ticker, day, close)
                ] * _maybe_inject_edge_case(rng, 1, 0.05, [2, 3])
    clean_series = {
        "FROZEN": [5.0] * len(days),
        "RISING": [1.0 + step for step in range(len(days))],
        "THAWED": [5.0] * 200 + [5.0 + step % 3 for step in range(len(days) - 200)],
        "TWIN1": [10 + market_return * 50 for market_return in market_returns],
        "TWIN2": [10 + market_return * 50 for market_return in market_returns],
        "EARLY": [10 - market_return * 50 for market_return in market_returns[:150]],
    }
    for ticker, closes in clean_series.items():
        for day, close in zip(days, closes, strict=False):
            records.append(
                make_bar(
                    ticker,
                    day,
                    close,
                    close,
                    close,
                    close,
                    at=datetime.combine(day, time(22)),
                )
            )
    rng.shuffle(records)
    return records


def _generate_bar(
    rng: random.Random, ticker: str | None, day: date, close: float
) -> dict:
    def maybe_corrupt_price(price: float) -> float | None:
        return _maybe_inject_edge_case(
            rng,
            price,
            0.05,
            [None, 0.0, -1.0, 0.3, 0.45, close * 2, close / 1.5, close * 1.1],
        )

    # The edge-case timestamps are a month boundary and a time in New York's daylight saving gap.
    default_ts = datetime.combine(
        day + timedelta(days=rng.choice([0, 1, 1, 3, 40])), time(9, rng.choice([0, 15]))
    )
    ingestion_ts = _maybe_inject_edge_case(
        rng,
        default_ts,
        0.04,
        [datetime(2024, 7, 1), datetime(2024, 3, 10, 2, 44, 59, 999_999)],
    )
    prices = [
        maybe_corrupt_price(price)
        for price in (
            rng.choice([close, 16.0, close + 0.1]),
            close + 0.2,
            close - 0.1,
            close,
        )
    ]
    volume = _maybe_inject_edge_case(
        rng, rng.choice([100.0, 101.0, 300.0]), 0.05, [None, 0.0, -5.0, 0.5, 5e9]
    )
    return make_bar(
        ticker,
        _maybe_inject_edge_case(rng, day, 0.01, [None]),
        *prices,
        volume,
        ingestion_ts,
        rng.getrandbits(60) - 2**59,
    )


def _generate_snapshot_cells(rng: random.Random, ticker: str) -> dict[str, str | None]:
    """Return a snapshot row that passes the quality gate: an edge-case high is never a number below the low."""
    numeric_defaults = {
        "open": "10",
        "high": "13",
        "close": rng.choice(["12.5", "12.5", "15", "15.01"]),
        "volume": "7",
    }
    return {
        "date": _maybe_inject_edge_case(
            rng, f"2024-01-{rng.randrange(2, 12):02d}", 0.2, _DATE_CELLS
        ),
        "low": rng.choice(["0", "0.0", None]),
        "ticker": _maybe_inject_edge_case(rng, ticker, 0.1, [None, *EDGE_CASE_TICKERS]),
    } | {
        name: _maybe_inject_edge_case(rng, default, 0.15, _NUMBER_CELLS)
        for name, default in numeric_defaults.items()
    }


def _generate_raw_bars(rng: random.Random) -> list[dict]:
    records = []
    for file_index in range(45):
        ticker = rng.choice(["AAA", "BBB", "NEW", "0700"])
        watchlist_id = rng.choice([1, 2])
        snapshot_date = date(2025, 1, rng.choice([9, 10, 11, 13]))
        path = f"raw/w{file_index}/{ticker}_{snapshot_date}.csv"
        file_metadata = {
            "file_path": path,
            "watchlist_id": watchlist_id,
            "snapshot_date": snapshot_date,
        }
        for line_no in range(2, rng.randrange(3, 30)):
            cells = _maybe_inject_edge_case(
                rng, _generate_snapshot_cells(rng, ticker), 0.02, [{}]
            )
            prices = {
                f"{name}_price": cells.get(name)
                for name in ("open", "high", "low", "close")
            }
            records.append(
                file_metadata
                | cells
                | prices
                | {"line_no": line_no, "trade_date": cells.get("date")}
            )
    return records


def _files(rng: random.Random) -> list[dict]:
    edge_case_filenames = [
        "A_B_2025-01-13.csv",
        "_2025-01-13.csv",
        "AAA_2025-02-30.csv",
        "AAA_2025-01-13.csv.tmp",
        "AAA (copy).csv",
    ]
    records = []
    for file_index in range(120):
        header = _HEADERS[file_index % len(_HEADERS)]
        lines = [header]
        for _ in range(rng.choice([0, 1, 2, 8])):
            cells = _generate_snapshot_cells(rng, "AAA") | _maybe_inject_edge_case(
                rng, {}, 0.1, [{"low": "-1"}, {"low": "99"}]
            )
            text = ",".join(
                cells.get(name.strip("\ufeff ").lower(), "1") or ""
                for name in header.split(",")
            )
            lines.append(
                _maybe_inject_edge_case(
                    rng, text, 0.15, ["", " ", header, text + ",", text[:12]]
                )
            )
        line_ending = rng.choice(["\n", "\r\n"])
        path = f"raw/w{file_index}/{_maybe_inject_edge_case(rng, '^X=Y_2025-01-14.csv', 0.3, edge_case_filenames)}"
        text = line_ending.join(lines) + rng.choice(["", line_ending, line_ending * 2])
        records.append(
            {"file_path": path, "modified_at": datetime(2025, 1, 14), "csv_text": text}
        )
    return records


def _generate_requests_and_replies(rng: random.Random) -> tuple[list[dict], list[dict]]:
    start = datetime(2024, 3, 10, 1, 58)
    run_timestamps = [
        start,
        start + timedelta(microseconds=900_000),
        start + timedelta(minutes=30),
        start + timedelta(days=1),
    ]
    requests, replies = [], []
    for request_id in range(150):
        run_ts = rng.choice(run_timestamps)
        requested_at = run_ts + timedelta(seconds=60 * rng.randrange(9))
        ticker = rng.choice(["AAA"] * 8 + EDGE_CASE_TICKERS)
        request_overrides = {
            "list_position": rng.choice([1, 2, 3, 9_999, 10_000, 25_000]),
            "requested_at": requested_at,
        }
        if rng.random() < 0.95:
            requests.append(
                make_request(
                    request_id, ticker, run_ts, rng.choice([1, 2]), **request_overrides
                )
            )
        fields = rng.sample(
            [*OHLCV_FIELDS, "Adj Close", "Close", "close"], rng.choice([8, 8, 8, 6])
        )
        defaults = {"High": 20.0, "Low": 0.0, "Volume": rng.choice([7.0, 8.0, 0.0])}
        bars = [
            _generate_reply_bar(rng, fields, defaults)
            for _ in range(rng.choice([0, 1, 5]))
        ]
        error = _maybe_inject_edge_case(
            rng,
            None,
            0.4,
            ["", "busy", " busy : again: later", "Busy:", ":", "occupé\nencore"],
        )
        latency = timedelta(
            microseconds=rng.choice([-1, 0, 0, 1, 300_000_000, 300_000_001])
        )
        if rng.random() < 0.9:
            null_overrides = _maybe_inject_edge_case(
                rng,
                {},
                0.1,
                [{"bars": None}, {"column_labels": None}, {"bars": [None]}],
            )
            replies.append(
                make_reply(request_id, bars, fields, error, requested_at + latency)
                | null_overrides
            )
    return requests, replies


def _generate_reply_bar(
    rng: random.Random, fields: list[str], defaults: dict[str, float]
) -> list:
    day = _maybe_inject_edge_case(
        rng, date(2024, 1, rng.choice([1, 2, 3, 11, 12])), 0.1, [None]
    )
    invalid_values = [None, math.nan, math.inf]
    cells = [
        _maybe_inject_edge_case(
            rng, defaults.get(name, rng.randrange(17) / 8), 0.1, invalid_values
        )
        for name in fields
    ]
    return [day, *_maybe_inject_edge_case(rng, cells, 0.1, [[], cells[:2]])]


def _generate_log_records(rng: random.Random) -> list[dict]:
    edge_case_timestamps = [
        "202",
        "",
        "2024-02-30 09:00:00",
        "2024-03-10 02:30:00",
        "2024-12-02 24:00:00",
        "2024-12-02T09:00:00",
    ]
    records = []
    for _ in range(60):
        ticker_lists = [
            ",".join(
                rng.choices(["AAA", "BBB", *EDGE_CASE_TICKERS], k=rng.randrange(5))
            )
            for _ in range(2)
        ]
        record = {
            "watchlist_id": rng.choice([1, 2]),
            "run_timestamp": _maybe_inject_edge_case(
                rng,
                f"2024-12-0{rng.randrange(1, 6)} 09:00:00",
                0.3,
                edge_case_timestamps,
            ),
            "successful_tickers": _maybe_inject_edge_case(
                rng, ticker_lists[0], 0.2, [None]
            ),
            "failed_tickers": _maybe_inject_edge_case(
                rng, ticker_lists[1], 0.2, [None, "DOWN"]
            ),
            "total_fetched": rng.choice([None, 1]),
            "total_failed": rng.choice([None, 1]),
        }
        records += [record] * rng.choice([1, 1, 2])
    return records


def _generate_watchlists(rng: random.Random, days: list[date]) -> list[dict]:
    watchlists = [
        PEER_TICKERS + ["AAA", MARKET_INDEX],
        ["TWIN1", "TWIN2", "EARLY"],
        ["FROZEN"],
        ["BBB"],
        ["NONE"],
        EDGE_CASE_TICKERS,
    ]
    return [
        {
            "watchlist_id": watchlist_id,
            "list_position": position,
            "ticker": ticker,
            "start_date": rng.choice(days),
        }
        for watchlist_id, tickers in enumerate(watchlists)
        for position, ticker in enumerate(tickers, start=1)
    ]


def _generate_listings(rng: random.Random, days: list[date]) -> list[dict]:
    clean_series_tickers = ["FROZEN", "THAWED", "TWIN1", "TWIN2", "EARLY"]
    return [
        {
            "ticker": ticker,
            "company_name": rng.choice([None, "Société 株式会社"]),
            "venue": rng.choice([None, "north", "unknown"]),
            "sector": rng.choice([None, "energy", "", "unknown"]),
            "industry_id": (
                1 if ticker in clean_series_tickers else rng.choice([None, 1, 1, 1, 2])
            ),
            "listed_on": rng.choice([None, date(2020, 1, 1), rng.choice(days)]),
            "delisted_on": rng.choice(
                [None, None, date(2024, 12, 31), date(2025, 1, 1), rng.choice(days)]
            ),
        }
        for ticker in [
            MARKET_INDEX,
            *PEER_TICKERS,
            *clean_series_tickers,
            "Aaa",
            "0700",
            "EUR=X",
            "SILENT",
        ]
    ]


def _generate_corporate_actions(rng: random.Random, days: list[date]) -> list[dict]:
    ex_dates = [None, *rng.sample(days, 12), *days[400:404]]
    return [
        {
            "action_id": action_id,
            "ticker": rng.choice(["AAA", "BBB", "FROZEN", MARKET_INDEX, "SILENT"]),
            "ex_date": rng.choice(ex_dates),
            "action_type": rng.choice(["split", "dividend", "dividend", "Split"]),
            "amount": rng.choice([None, 0.0, -1.0, 0.1, 0.5, 2.0, 5.0]),
        }
        for action_id in range(160)
    ]


def _generate_ticker_changes(rng: random.Random, days: list[date]) -> list[dict]:
    tickers = [*PEER_TICKERS, *EDGE_CASE_TICKERS, *[f"OLD{i}" for i in range(10)]]
    pairs = [(rng.choice(tickers), rng.choice([None, *tickers])) for _ in range(40)]
    pairs += [
        ("LOOP1", "LOOP2"),
        ("LOOP2", "LOOP1"),
        ("INTO", "LOOP1"),
        ("SAME", "SAME"),
    ]
    pairs += [(f"CHAIN{i}", f"CHAIN{i + 1}") for i in range(17)]
    return [
        {
            "change_id": change_id,
            "old_ticker": old,
            "new_ticker": new,
            "effective_date": rng.choice(days[:2]),
        }
        for change_id, (old, new) in enumerate(pairs)
    ]
