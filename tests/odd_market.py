"""Generate a small market dataset with a high rate of edge cases.

All data is synthetic, including the deliberately corrupted lines and payloads. It covers tied timestamps and prices,
timestamps on window boundaries and at midnight, a hot symbol with a third of the ticks, and one heavily duplicated tick.
"""

import datetime
import json
import math
import random

from tests.building import at, quote, tick, write_table
from tickloom.functions.wire import BAR_FIELDS
from tickloom.sources import tables

HOT_SYMBOL = "HOT"
LISTED_SYMBOLS = [HOT_SYMBOL, "AAA", "BBB", "CCC", "DDD.B", "FLAT"]
EDGE_CASE_SYMBOLS = ["", "aaa", " BBB ", "ＡＡＡ", "A,B", "😀", "two\nlines", "ß"]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -5.0, 1001.0, 2**-11]
BAD_NUMBERS = [
    "n/a",
    "1,250",
    "",
    "NaN",
    "Infinity",
    "-",
    "1.2.3",
    "0x1p3",
    "1e999",
    True,
    [1],
]
BAD_TIMESTAMPS = [
    "2024-02-30 14:00:00",
    "0000-00-00 00:00:00",
    "pending",
    "2024-01-01T23:50:00",
    "2024-1-1 23:50:00",
    None,
    7,
]
BAD_LINES = [
    "",
    "   ",
    "\t",
    "<html>down</html>",
    "null",
    '{"symbol": "AAA"}',
    '[{"symbol": "AA',
    "[0]",
    "[[]]",
    "[] []",
]
# Session opening times, in minutes from the base timestamp. The first session spans midnight; the last is a week later.
SESSION_START_MINUTES = [23 * 60, 47 * 60 - 120, 8 * 24 * 60 - 60]


def write_edge_case_tables(output_dir, seed=0):
    rng = random.Random(seed)
    ticks = _ticks(rng)
    rows_by_table = {
        tables.TICKS: ticks,
        tables.TICK_REVISIONS: _make_revisions(rng, ticks),
        tables.FEED_LINES: _make_feed_lines(rng),
        tables.TOPIC_MESSAGES: _make_topic_messages(rng),
        tables.WATCHLIST_ENTRIES: _make_watchlist_entries(rng),
        tables.LISTINGS: _make_listings(),
        tables.SHARE_SPLITS: _make_splits(),
    }
    for table, rows in rows_by_table.items():
        write_table(output_dir, table, rng.sample(rows, len(rows)))


def _random_symbol(rng):
    return (
        rng.choice(EDGE_CASE_SYMBOLS)
        if rng.random() < 0.05
        else rng.choice([HOT_SYMBOL, HOT_SYMBOL, *LISTED_SYMBOLS])
    )


def _random_timestamp(rng, session_minutes=150):
    minute = rng.choice(SESSION_START_MINUTES) + rng.randrange(session_minutes)
    return at(minute, microseconds=rng.choice([0, 0, 0, -1, 1, 30_000_000]))


def _ticks(rng):
    rows = []
    for tick_id in rng.sample(range(-500, 5000), 2000):
        symbol = _random_symbol(rng)
        ts = _random_timestamp(rng)
        market_move = (
            random.Random(ts.timestamp() // 300).randint(-2, 2)
            if symbol in LISTED_SYMBOLS[:3]
            else 0
        )
        open_price = 100 + rng.randrange(12) / 10
        close_price = open_price + (market_move + rng.randint(-2, 2)) / 10
        if symbol == "FLAT":
            open_price = close_price = 50.0
        delay = datetime.timedelta(
            seconds=rng.choice(
                [0, 0, 0.25, 1, 60, 300, 360, 660, 900, -2, -900, 90_000]
            )
        )
        bar = {
            "open": open_price,
            "high": max(open_price, close_price),
            "low": min(open_price, close_price),
        }
        row = tick(
            tick_id,
            symbol,
            ts,
            close_price,
            **bar,
            volume=rng.randrange(4) * 100.0,
            received_at=ts + delay,
        )
        if rng.random() < 0.12:
            row[rng.choice(BAR_FIELDS)] = rng.choice(EDGE_CASE_VALUES)
        if rng.random() < 0.03:
            row[rng.choice(["symbol", "ts"])] = None
        rows.append(row)
    duplicate_tick = tick(
        9000,
        HOT_SYMBOL,
        at(SESSION_START_MINUTES[0] + 7),
        100.5,
        open=100.4,
        volume=1e5,
    )
    return [*rows, *rng.sample(rows, 100), *[duplicate_tick] * 300]


def _make_revisions(rng, ticks):
    tick_ids = [row["tick_id"] for row in rng.sample(ticks, 60)] + [77_777]
    return [
        {
            "revision_id": revision_id,
            "tick_id": rng.choice(tick_ids),
            "kind": rng.choice(
                ["cancel", "correct", "correct", "correct", "correct", "Cancel", "note"]
            ),
            "revised_at": at(days=10, minutes=rng.randrange(3)),
            **{
                name: rng.choice([None, None, 99.0, 101.5, math.nan])
                for name in BAR_FIELDS
            },
        }
        for revision_id in range(150)
    ]


def _make_feed_line(rng, arrived_at):
    if rng.random() < 0.1:
        return rng.choice(BAD_LINES)
    quotes = [_make_quote(rng, arrived_at) for _ in range(rng.randrange(6))]
    return rng.choice(["", "", " "]) + json.dumps(
        quotes, ensure_ascii=rng.random() < 0.5
    )


def _make_quote(rng, arrived_at):
    def randomize_format(number):
        return rng.choice(
            [
                f"{number:.4f}",
                f"{number:.4f}",
                number,
                f" {number} ",
                f"{number:e}",
                f"{number}d",
            ]
        )

    bar_time = arrived_at - datetime.timedelta(
        minutes=rng.choice([1, 1, 2, 10, 11, 1500])
    )
    prices = {
        name: randomize_format(100 + rng.randrange(4) / 10) for name in BAR_FIELDS
    }
    record = quote(_random_symbol(rng), f"{bar_time:%Y-%m-%d %H:%M}:00", **prices)
    record["priceData"]["volume"] = randomize_format(rng.choice([0, 100, 5e6]))
    field = rng.choice(BAR_FIELDS)
    match rng.randrange(40):
        case 0:
            return None
        case 1:
            del record[rng.choice(list(record))]
        case 2:
            record["priceData"] = rng.choice([None, 0, {}, [], "{}"])
        case 3 | 4:
            record["priceData"][field] = rng.choice([*BAD_NUMBERS, None])
        case 5:
            record["priceData"][field.title()] = record["priceData"].pop(field)
        case 6:
            record["timestamp"] = rng.choice(BAD_TIMESTAMPS)
        case 7:
            record |= {"symbol": 7203, "délai": {"deeper": 1}}
    return record


def _make_feed_lines(rng):
    rows = []
    for file_index in range(250):
        file_name = rng.choice(["a/", "a/", "A/", "b/deep/", ""]) + f"{file_index}.json"
        arrived_at = _random_timestamp(rng, 70)
        if arrived_at > at(days=3):
            arrived_at -= datetime.timedelta(days=7)
        for line_no in range(1, rng.choice([2, 2, 4])):
            text = _make_feed_line(rng, arrived_at)
            rows.append(
                {
                    "file_name": file_name,
                    "line_no": line_no,
                    "arrived_at": arrived_at,
                    "line_text": text,
                }
            )
    return rows


def _make_topic_messages(rng):
    rows = []
    for message_id in range(200):
        published_at = _random_timestamp(rng, 70)
        payload = _make_feed_line(rng, published_at).encode()
        if rng.random() < 0.06:
            payload = rng.choice(
                [None, b"\xff\x81", payload.replace(b'"symbol": "', b'"symbol": "\xff')]
            )
        rows.append(
            {
                "message_id": message_id,
                "shard": 0,
                "published_at": published_at,
                "payload": payload,
            }
        )
    return [*rows, *rng.sample(rows, 20), *[rows[0]] * 50]


def _make_watchlist_entries(rng):
    return [
        {
            "entry_id": entry_id,
            "watchlist_id": rng.choice([1, 1, rng.randrange(20)]),
            "symbol": rng.choice([_random_symbol(rng)] * 9 + ["NEVER"]),
            "added_at": rng.choice(
                [at(days=-30), _random_timestamp(rng), _random_timestamp(rng)]
            ),
            "removed_at": rng.choice([None, _random_timestamp(rng)]),
            "target_price": rng.choice(
                [
                    None,
                    math.nan,
                    -math.inf,
                    50.0,
                    100.5,
                    101.0,
                    101.2,
                    101.3,
                    101.4,
                    2000.0,
                ]
            ),
        }
        for entry_id in range(200)
    ]


def _make_listings():
    sectors = ["Tools", "Tools", "Tools", None, "unknown", "Food"]
    industries = ["Saws", "Saws", None, "Saws", "Saws", "Saws"]
    names = [None if symbol == "AAA" else f"{symbol} 商事" for symbol in LISTED_SYMBOLS]
    rows = [
        {"symbol": symbol, "company_name": name, "sector": sector, "industry": industry}
        for symbol, name, sector, industry in zip(
            LISTED_SYMBOLS, names, sectors, industries, strict=True
        )
    ]
    return [*rows, {"symbol": "SS"}]


def _make_splits():
    hot_symbol_splits = [
        (HOT_SYMBOL, 1, 2, 1),
        (HOT_SYMBOL, 1, 2, 1),
        (HOT_SYMBOL, 1, 3, 1),
        (HOT_SYMBOL, 8, 1, 10),
        (HOT_SYMBOL, 9, 5, 1),
    ]
    return [
        {
            "symbol": symbol,
            "ex_date": at(days=day).date(),
            "new_shares": new_shares,
            "old_shares": old_shares,
        }
        for symbol, day, new_shares, old_shares in [
            *hot_symbol_splits,
            ("AAA", 2, None, None),
            ("BBB", 2, 0, 1),
            ("CCC", -3, 2, 1),
        ]
    ]
