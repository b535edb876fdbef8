"""Analytics for market quotes on Apache Spark."""

import argparse
import datetime
import inspect
from collections.abc import Sequence
from dataclasses import replace

from tickloom.batch.backfill import backfill
from tickloom.batch.reports import replay_feed_folder
from tickloom.catalog import ANALYSES, get_analysis
from tickloom.functions.clock import TEN_MINUTE_WINDOWS, Windows
from tickloom.operators.quotes import ERROR_MODES, FAIL
from tickloom.plans import all_plans
from tickloom.session import build_session
from tickloom.sources.feed import LAYOUTS, TEXT, naming_lines, read_feed
from tickloom.sources.tables import (
    FEED_LINES,
    LISTINGS,
    TICKS,
    TOPIC_MESSAGES,
    WATCHLIST_ENTRIES,
)
from tickloom.streaming import alerts, boards, ingest, windowed
from tickloom.streaming.bulletins import watch_by_wall_clock
from tickloom.streaming.reports import watch_feed
from tickloom.streaming.run import LIVE, Mode, Run

# Jobs available under the stream command, keyed by source table.
STREAM_JOBS = {
    FEED_LINES: [
        ingest.ingest_feed_ticks,
        windowed.feed_volumes,
        windowed.volume_ranking,
        boards.latest_bars,
        boards.distinct_bar_volume,
        alerts.rsi_alerts,
    ],
    TOPIC_MESSAGES: [ingest.ingest_topic_ticks, windowed.sector_leaders],
    TICKS: [
        windowed.close_open_profits,
        windowed.event_time_average,
        windowed.delay_quantiles,
        boards.latest_quotes,
        boards.quote_sessions,
        boards.volume_leaders,
        alerts.target_alerts,
    ],
}
# Feed jobs that depend on line numbers, which requires reading each text file whole.
NUMBERING_JOBS = (ingest.ingest_feed_ticks, boards.latest_bars)
# Lookup tables required by some streaming jobs, keyed by parameter name.
SIDE_TABLES = {"listings": LISTINGS, "entries": WATCHLIST_ENTRIES}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    arguments.command(arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    watch_parser = add_command("watch", _watch)
    _add_options(
        watch_parser,
        _analysis_options,
        _folder_options,
        _feed_options,
        _window_options,
        _run_options,
    )
    watch_parser.add_argument(
        "--from-launch",
        action="store_true",
        help="pass over files from before the job's first start",
    )

    replay_parser = add_command("replay", _replay)
    _add_options(
        replay_parser,
        _analysis_options,
        _folder_options,
        _feed_options,
        _window_options,
    )

    bulletins_parser = add_command("bulletins", _bulletins)
    _add_options(
        bulletins_parser, _folder_options, _feed_options, _window_options, _run_options
    )
    bulletins_parser.add_argument(
        "--launched-at",
        type=int,
        metavar="EPOCH_SECONDS",
        help="resume an earlier launch",
    )
    bulletins_parser.set_defaults(wall_clock=True)

    backfill_parser = add_command("backfill", _backfill)
    _add_options(backfill_parser, _analysis_options, _folder_options, _window_options)
    backfill_parser.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        action="append",
        default=[],
        help="only this date",
    )

    job_subparsers = add_command("stream", _stream).add_subparsers(
        required=True, metavar="job"
    )
    for table, job_funcs in STREAM_JOBS.items():
        for func in job_funcs:
            job_parser = job_subparsers.add_parser(
                func.__name__,
                help=_get_doc_summary(func),
                description=f"Reads {table.name}.",
            )
            job_parser.set_defaults(table=table, start=func)
            parameters = inspect.signature(func).parameters
            _add_options(job_parser, _folder_options, _run_options)
            if table is FEED_LINES:
                _feed_options(job_parser)
            if "windows" in parameters:
                _window_options(job_parser)
            for name in SIDE_TABLES.keys() & parameters:
                job_parser.add_argument(
                    f"--{name}",
                    required=True,
                    help=f"path of the table {SIDE_TABLES[name].name}",
                )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=all_plans(), metavar="job", help="a name from the list command"
    )
    run_parser.add_argument(
        "data_dir", help="folder that holds the tables as NAME.parquet"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    add_command("list", _list)
    return parser


def _watch(arguments: argparse.Namespace) -> None:
    """Watch a feed folder and write a text report for every window."""
    options = _get_report_options(arguments) | {"from_launch": arguments.from_launch}
    for config in _build_run_configs(arguments):
        watch_feed(
            build_session(),
            arguments.analysis,
            arguments.input,
            arguments.output,
            config,
            **options,
        ).wait()


def _replay(arguments: argparse.Namespace) -> None:
    """Write the text reports for a complete feed folder in batch mode."""
    folders = (arguments.input, arguments.output)
    replay_feed_folder(
        build_session(), arguments.analysis, *folders, **_get_report_options(arguments)
    )


def _bulletins(arguments: argparse.Namespace) -> None:
    """Publish all four analyses at every slide of the wall clock, ignoring files from before the launch."""
    watch_by_wall_clock(
        build_session(),
        arguments.input,
        arguments.output,
        _build_run_config(arguments),
        launched_at_seconds=arguments.launched_at,
        layout=arguments.layout,
        on_error=arguments.on_error,
        windows=_build_windows(arguments),
    ).wait()


def _backfill(arguments: argparse.Namespace) -> None:
    """Run an analysis on a tick table and write the result partitioned by date."""
    analysis = get_analysis(arguments.analysis, arguments.signed_single_loss)
    ticks_df = TICKS.load(build_session(), arguments.input)
    backfill(
        ticks_df,
        analysis.over_ticks,
        arguments.output,
        arguments.date,
        _build_windows(arguments),
    )


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job that maintains an output table."""
    spark, options = build_session(), {}
    if "length" in arguments:
        options["windows"] = _build_windows(arguments)
    for name, table in SIDE_TABLES.items():
        if name in arguments:
            options[name] = table.load(spark, getattr(arguments, name))
    if "on_error" in arguments:
        options["on_error"] = arguments.on_error
    if arguments.table is not FEED_LINES or arguments.layout != TEXT:
        # Parquet file modification times may not follow row order, so only order-insensitive jobs limit batch size.
        order_insensitive = inspect.getmodule(arguments.start) in (boards, ingest)
        source_df = arguments.table.load(
            spark,
            arguments.input,
            True,
            arguments.batch_bytes if order_insensitive else None,
        )
        arguments.start(
            source_df, arguments.output, _build_run_config(arguments), **options
        ).wait()
        return
    for config in _build_run_configs(arguments):
        read_options = {
            "streaming": True,
            "numbered": arguments.start in NUMBERING_JOBS,
            "batch_bytes": config.batch_bytes,
        }
        lines_df = read_feed(spark, arguments.input, arguments.layout, **read_options)
        with naming_lines(spark, arguments.input):
            arguments.start(lines_df, arguments.output, config, **options).wait()


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a data folder."""
    result_df = all_plans()[arguments.job](build_session(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _list(arguments: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, plan in all_plans().items():
        print(f"{name:28}{_get_doc_summary(plan)}")


def _add_options(parser: argparse.ArgumentParser, *option_groups) -> None:
    for add_group in option_groups:
        add_group(parser)


def _analysis_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("analysis", choices=ANALYSES)
    parser.add_argument(
        "--signed-single-loss",
        action="store_true",
        help="for rsi: let a lone loss keep its sign",
    )


def _folder_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="folder to read")
    parser.add_argument("output", help="folder to write; it is created if missing")


def _feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--layout",
        choices=LAYOUTS,
        default=TEXT,
        help="JSON files (default) or a Parquet recording",
    )
    parser.add_argument(
        "--on-error",
        choices=ERROR_MODES,
        default=FAIL,
        help="stop at bad input (default) or skip it",
    )


def _window_options(parser: argparse.ArgumentParser) -> None:
    _add_seconds_option(
        parser, "--length", TEN_MINUTE_WINDOWS.length_seconds, "length of a window"
    )
    _add_seconds_option(
        parser,
        "--slide",
        TEN_MINUTE_WINDOWS.slide_seconds,
        "time between the starts of windows",
    )
    _add_seconds_option(
        parser,
        "--offset",
        TEN_MINUTE_WINDOWS.offset_seconds,
        "shift of the windows from the epoch",
    )


def _run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mode",
        type=Mode,
        choices=list(Mode),
        default=LIVE.mode,
        help="default: %(default)s",
    )
    _add_seconds_option(
        parser, "--poll", LIVE.poll_seconds, "time between looks for new input"
    )
    _add_seconds_option(
        parser, "--wait", LIVE.wait_seconds, "time that a window waits for late input"
    )
    parser.add_argument(
        "--wall-clock",
        action="store_true",
        help="also close windows as real time passes",
    )
    help_text = "how much of a backlog to take at once (default: %(default)s)"
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=LIVE.max_batch_bytes,
        metavar="BYTES",
        help=help_text,
    )


def _add_seconds_option(
    parser: argparse.ArgumentParser, flag: str, default: int, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=int,
        default=default,
        metavar="SECONDS",
        help=f"{help_text} (default: {default})",
    )


def _get_report_options(arguments: argparse.Namespace) -> dict:
    return {
        "layout": arguments.layout,
        "on_error": arguments.on_error,
        "windows": _build_windows(arguments),
        "signed_single_loss": arguments.signed_single_loss,
    }


def _build_windows(arguments: argparse.Namespace) -> Windows:
    return Windows(arguments.length, arguments.slide, arguments.offset)


def _build_run_config(arguments: argparse.Namespace) -> Run:
    timing_args = (arguments.mode, arguments.poll, arguments.wait, arguments.wall_clock)
    return Run(*timing_args, max_batch_bytes=arguments.batch_bytes)


def _build_run_configs(arguments: argparse.Namespace) -> list[Run]:
    """Return the configs to run in order. FINISH reads one batch, so a text feed's backlog needs CATCH_UP first."""
    config = _build_run_config(arguments)
    if config.mode == Mode.FINISH and arguments.layout == TEXT:
        return [replace(config, mode=Mode.CATCH_UP, wall_clock=False), config]
    return [config]


def _get_doc_summary(func) -> str:
    return inspect.getdoc(func).splitlines()[0]
