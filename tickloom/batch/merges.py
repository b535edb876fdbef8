"""Tables updated incrementally from revisions and late-arriving ticks. Only affected date partitions are rewritten."""

import datetime
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import TEN_MINUTE_WINDOWS, Windows, utc_date, window_date
from tickloom.functions.wire import BAR_FIELDS
from tickloom.operators.analyses import moving_average
from tickloom.operators.revisions import (
    consolidate_revisions,
    restated_averages,
    apply_revisions,
    tick_versions,
)
from tickloom.operators.ticks import deduplicate_ticks
from tickloom.operators.totals import with_window_end, price_totals
from tickloom.sinks.increment_log import IncrementLog
from tickloom.sinks.merge_table import MergeTable
from tickloom.sources.tables import TICK_REVISIONS

_WINDOW_KEY = ["window_end_ms", "symbol"]


class _RevisedTickTable(ABC):
    """Base class for tick tables that apply revisions from the source.

    Revisions are persisted in ``notices``, deduplicated by ``revision_id``. Loading ticks and revisions is therefore
    idempotent and order-independent, and a cancelled tick stays cancelled when it is redelivered.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, utc_date("ts"))
        self.notices = MergeTable(spark, f"{path}/notices", utc_date("revised_at"))

    def add(self, ticks: DataFrame) -> None:
        """Insert ticks that are not already in the table, applying the revisions loaded so far."""
        has_no_revisions = self.notices.last_increment() is None
        revisions = (
            TICK_REVISIONS.empty(self.table.spark)
            if has_no_revisions
            else self.notices.read()
        )
        self.table.insert(
            self._new_rows(deduplicate_ticks(ticks), revisions), "tick_id"
        )

    def revise(self, revisions: DataFrame) -> None:
        """Persist the revisions, then update each affected tick from its full revision history."""
        self.notices.insert(revisions.dropDuplicates(["revision_id"]), "revision_id")
        if self.table.last_increment() is not None:
            self._apply(
                self.notices.read().join(
                    revisions.select("tick_id"), "tick_id", "left_semi"
                )
            )

    @abstractmethod
    def _new_rows(self, ticks: DataFrame, revisions: DataFrame) -> DataFrame:
        """Build the rows to insert from deduplicated ticks as originally delivered."""

    @abstractmethod
    def _apply(self, revisions: DataFrame) -> None:
        """Update the stored ticks. ``revisions`` must contain every revision of each affected tick."""


class TickHistory(_RevisedTickTable):
    """Table with one row per tick, holding its latest corrected values."""

    def _new_rows(self, ticks: DataFrame, revisions: DataFrame) -> DataFrame:
        initial_count = F.lit(0).cast("long").alias("correction_count")
        return apply_revisions(
            ticks.select("tick_id", "symbol", "ts", *BAR_FIELDS, initial_count),
            consolidate_revisions(revisions),
        )

    def _apply(self, revisions: DataFrame) -> None:
        # A revision identifies its tick only by tick_id, so look up ts to find the partition to rewrite.
        revisions_with_ts = (
            self.table.read()
            .select("tick_id", "ts")
            .join(consolidate_revisions(revisions), "tick_id")
        )
        self.table.merge(
            self.table.next_increment(),
            revisions_with_ts,
            lambda stored, updates: apply_revisions(stored, updates.drop("ts")),
        )


class TickVersions(_RevisedTickTable):
    """Table with every version of each tick and its validity interval (SCD Type 2)."""

    def as_known_at(self, as_of: datetime.datetime) -> DataFrame:
        """Return a point-in-time snapshot of the ticks, for auditing a past report against what was known then."""
        is_current = (F.col("valid_from") <= as_of) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
        )
        return self.table.read().filter(is_current)

    def _new_rows(self, ticks: DataFrame, revisions: DataFrame) -> DataFrame:
        return tick_versions(ticks, revisions)

    def _apply(self, revisions: DataFrame) -> None:
        def replace_versions(stored: DataFrame, new: DataFrame) -> DataFrame:
            return stored.join(
                new.filter(F.col("version_no") == 1), "tick_id", "left_anti"
            ).unionByName(new)

        original_ticks = (
            self.table.read()
            .filter(F.col("version_no") == 1)
            .withColumnRenamed("valid_from", "received_at")
        )
        affected_ticks = original_ticks.drop("version_no", "valid_to").join(
            revisions, "tick_id", "left_semi"
        )
        self.table.merge(
            self.table.next_increment(),
            tick_versions(affected_ticks, revisions),
            replace_versions,
        )


class PublishedAverages:
    """Table of the latest published moving averages."""

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows = TEN_MINUTE_WINDOWS
    ) -> None:
        self.table = MergeTable(spark, path, window_date(windows))
        self.windows = windows

    def publish(self, ticks: DataFrame) -> None:
        """Upsert the moving averages of the ticks as originally delivered."""
        self._upsert(
            moving_average(ticks, self.windows).select(*_WINDOW_KEY, "avg_close")
        )

    def restate(self, ticks: DataFrame, revisions: DataFrame) -> DataFrame:
        """Upsert the averages affected by revisions, and delete those with no remaining close price.

        Returns their old and new values, which are also logged to ``restatements`` under the table path.
        """
        restatement_log = IncrementLog(
            self.table.spark, f"{self.table.path}/restatements"
        )
        restated_df = restated_averages(ticks, revisions, self.windows)
        logged_df = restatement_log.append(self.table.next_increment(), restated_df)
        if logged_df is None:
            return restated_df.limit(0)
        self._upsert(
            logged_df.select(*_WINDOW_KEY, F.col("new_avg_close").alias("avg_close"))
        )
        return logged_df

    def _upsert(self, averages: DataFrame) -> None:
        def replace_averages(stored: DataFrame, new: DataFrame) -> DataFrame:
            return stored.join(new, _WINDOW_KEY, "left_anti").unionByName(
                new.filter(F.col("avg_close").isNotNull())
            )

        self.table.merge(self.table.next_increment(), averages, replace_averages)


class PriceTotals:
    """Table of sums and counts per window and symbol, updated incrementally with no cutoff for late ticks."""

    def __init__(
        self, spark: SparkSession, path: str, windows: Windows = TEN_MINUTE_WINDOWS
    ) -> None:
        self.table = MergeTable(spark, path, window_date(windows))
        self.windows = windows

    def load(self, ticks: DataFrame, received_until_us: int) -> None:
        """Add the ticks received after the last load, up to and including ``received_until_us`` (epoch microseconds).

        This high-water mark is committed together with the totals, so loads are idempotent.
        """
        received_at = F.col("received_at")
        high_water_mark_us = self.table.last_increment()
        new_ticks = ticks.filter(
            received_at <= F.timestamp_micros(F.lit(received_until_us))
        )
        if high_water_mark_us is not None:
            new_ticks = new_ticks.filter(
                received_at > F.timestamp_micros(F.lit(high_water_mark_us))
            )
        self.table.merge(
            received_until_us,
            with_window_end(price_totals(new_ticks, self.windows)),
            _merge_totals,
        )


def _merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in new.drop(*_WINDOW_KEY).columns)
    return stored.unionByName(new).groupBy(*_WINDOW_KEY).agg(*sum_exprs)
