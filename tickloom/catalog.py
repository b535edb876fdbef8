"""Registry of the four analyses, each with its quote validation rule, result computation and report format."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import Windows
from tickloom.functions.text import format_pair_line
from tickloom.functions.wire import BAR_FIELDS, VOLUME_ONLY_RULE, QuoteRule
from tickloom.operators import analyses
from tickloom.operators.quotes import parse_ticks
from tickloom.operators.totals import window_measures
from tickloom.sinks.reports import write_window_pairs, write_window_report


@dataclass(frozen=True)
class Analysis:
    """Definition of a windowed analysis.

    ``pair_value`` names the column reported for each symbol. If unset, each window reports its ``message`` column.
    """

    rule: QuoteRule
    conclude: Callable[[DataFrame], DataFrame]
    pair_value: str | None = None

    def over_ticks(self, ticks: DataFrame, windows: Windows) -> DataFrame:
        return self.conclude(window_measures(ticks, self.rule.needs, windows))

    def measure(self, lines: DataFrame, windows: Windows, on_error: str) -> DataFrame:
        """Parse feed lines and aggregate them over arrival-time windows to produce the input to :attr:`conclude`."""
        return window_measures(
            parse_ticks(lines, self.rule, on_error), self.rule.needs, windows
        )

    def report_lines(self, measures: DataFrame) -> DataFrame:
        """Return the formatted report lines, with columns ``window_end_ms`` and ``line``."""
        line = (
            format_pair_line(F.col("symbol"), F.col(self.pair_value))
            if self.pair_value
            else F.col("message")
        )
        return self.conclude(measures).select("window_end_ms", line.alias("line"))

    def write_reports(self, measures: DataFrame, folder: str) -> None:
        if self.pair_value:
            write_window_pairs(self.conclude(measures), folder, self.pair_value)
        else:
            write_window_report(self.conclude(measures), folder)


_CLOSE_RULE = QuoteRule(needs=("close",), checks=BAR_FIELDS)
_OPEN_AND_CLOSE_RULE = QuoteRule(needs=("open", "close"), checks=BAR_FIELDS)

ANALYSES = {
    "moving_average": Analysis(
        _CLOSE_RULE, analyses.conclude_moving_average, "avg_close"
    ),
    "max_profit": Analysis(_OPEN_AND_CLOSE_RULE, analyses.conclude_max_profit),
    "rsi": Analysis(_OPEN_AND_CLOSE_RULE, analyses.conclude_rsi, "rsi"),
    "highest_volume": Analysis(VOLUME_ONLY_RULE, analyses.conclude_highest_volume),
}
RULES = {name: analysis.rule for name, analysis in ANALYSES.items()}


def get_analysis(name: str, signed_single_loss: bool = False) -> Analysis:
    """Look up an analysis by name. ``signed_single_loss`` enables the compatibility mode for ``rsi``."""
    if name not in ANALYSES:
        raise ValueError(
            f"unknown analysis {name!r}; choose from {', '.join(ANALYSES)}"
        )
    if not signed_single_loss:
        return ANALYSES[name]
    if name != "rsi":
        raise ValueError("signed_single_loss applies only to rsi")
    return replace(
        ANALYSES[name], conclude=partial(analyses.conclude_rsi, signed_single_loss=True)
    )
