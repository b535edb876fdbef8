"""Builders for small synthetic test inputs: ticks, feed lines, feed files and data directories."""

import datetime
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.sources.tables import FEED_LINES, TICKS

START_TIME = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
START_TIME_MS = int(START_TIME.timestamp() * 1000)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes=0, **timedelta_kwargs):
    """Return ``START_TIME`` offset by ``minutes`` and any other ``timedelta`` arguments."""
    return START_TIME + datetime.timedelta(minutes=minutes, **timedelta_kwargs)


def epoch_ms_at(minutes):
    return START_TIME_MS + minutes * 60_000


def tick(tick_id, symbol, ts, close, **overrides):
    """Build a tick. Unless overridden, all OHLC prices equal ``close``, volume is 100 and there is no arrival delay."""
    bar = {"open": close, "high": close, "low": close, "close": close, "volume": 100.0}
    return {
        "tick_id": tick_id,
        "symbol": symbol,
        "ts": ts,
        **bar,
        "received_at": ts or START_TIME,
        **overrides,
    }


def quote(symbol, timestamp="2024-01-01 00:00:00", **price_data):
    return {"symbol": symbol, "timestamp": timestamp, "priceData": price_data}


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
        ),
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_ticks_df(spark, rows):
    return make_df(spark, TICKS, rows)


def make_feed_lines_df(spark, lines):
    """Build a DataFrame of feed lines from a single file that arrived at ``START_TIME``."""
    rows = [
        {
            "file_name": "c/poll.json",
            "line_no": line_no,
            "arrived_at": START_TIME,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(spark, FEED_LINES, rows)


def write_table(data_dir, table, rows, name=None):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), Path(data_dir, f"{name or table.name}.parquet")
    )


def write_feed_file(feed_dir, name, arrived_at, *lines):
    """Atomically write a file to a feed directory. Each line is either a list of quotes or raw text."""
    path = Path(feed_dir, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text(
        "".join(
            (line if isinstance(line, str) else json.dumps(line)) + "\n"
            for line in lines
        ),
        "utf-8",
    )
    os.utime(temp_path, (arrived_at.timestamp(),) * 2)
    temp_path.rename(path)


def read_reports(output_dir):
    """Read each report's lines without Spark, keyed by its ``*_ms`` partition value. Expects one file per report."""
    reports = {}
    for report_dir in Path(output_dir).glob("*_ms=*"):
        (file,) = report_dir.iterdir()
        reports[int(report_dir.name.split("=")[1])] = file.read_text(
            "utf-8"
        ).splitlines()
    return reports
