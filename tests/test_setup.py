"""Tests for the CLI, Spark session configuration and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import (
    at,
    write_feed_file,
    epoch_ms_at,
    quote,
    read_reports,
    tick,
    write_table,
)
from tests.comparing import assert_rows_equal
from tickloom.cli import build_parser, main
from tickloom.session import scoped_settings
from tickloom.sources.tables import TICKS, WATCHLIST_ENTRIES
from tickloom.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_temp_path,
    shared_folder,
)


def test_watch_defaults_to_live_mode_fail_fast_and_one_minute_polls():
    args = build_parser().parse_args(["watch", "rsi", "in", "out"])
    assert (args.mode, args.poll, args.on_error) == ("live", 60, "fail")
    assert not args.signed_single_loss


def test_rejects_unknown_analysis(capsys):
    with pytest.raises(SystemExit):
        main(["replay", "median", "in", "out"])
    assert "invalid choice: 'median'" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", [["replay"], ["watch", "--mode", "finish"]], ids=["replay", "watch"]
)
def test_report_commands_forward_options(spark, tmp_path, command):
    write_feed_file(
        tmp_path / "in",
        "1.json",
        at(2),
        [quote("A", open=1, close=3), quote("A", open=2, close=1), None],
    )
    options = [
        "--signed-single-loss",
        "--on-error",
        "drop",
        "--length",
        "240",
        "--slide",
        "120",
        "--offset",
        "60",
    ]
    main([*command, "rsi", str(tmp_path / "in"), str(tmp_path / "out"), *options])
    assert read_reports(tmp_path / "out") == {
        epoch_ms_at(3): ["(A,200.0)"],
        epoch_ms_at(5): ["(A,200.0)"],
    }


def test_table_commands(spark, tmp_path):
    write_table(
        tmp_path, TICKS, [tick(1, "A", at(60), 2.0), tick(2, "A", at(60, days=1), 3.0)]
    )
    entry = {
        "entry_id": 7,
        "watchlist_id": 1,
        "symbol": "A",
        "added_at": at(),
        "target_price": 2.5,
    }
    write_table(tmp_path, WATCHLIST_ENTRIES, [entry])
    ticks_path = TICKS.path(tmp_path)
    entries_path = WATCHLIST_ENTRIES.path(tmp_path)

    main(
        [
            "backfill",
            "moving_average",
            ticks_path,
            f"{tmp_path}/averages",
            "--date",
            "2024-01-02",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/averages").select("avg_close"), [(3.0,), (3.0,)]
    )
    main(
        [
            "stream",
            "target_alerts",
            ticks_path,
            f"{tmp_path}/alerts",
            "--entries",
            entries_path,
            "--mode",
            "catch-up",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/alerts").select("entry_id", "tick_id"), [(7, 2)]
    )
    main(["run", "bar_change", str(tmp_path), "--output", f"{tmp_path}/changes"])
    assert spark.read.parquet(f"{tmp_path}/changes").count() == 2


def test_list_command_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "candles                     Chart bars at three zoom levels"
        in capsys.readouterr().out
    )


def test_scoped_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": 99, "spark.tickloom.unset": "x"}
    original_values = [spark.conf.get(key, None) for key in settings]
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == original_values


def test_checkpoints_and_temp_paths_use_configured_shared_folder(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) > checkpoints
    assert Path(new_temp_path(spark, "job")).parent == Path(shared_dir)


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)
