"""Exponential smoothing over segmented series.

Each value depends on the previous one, which Spark's window functions cannot express. Because the recurrence is
linear, each segment can be smoothed independently from zero. Its true initial level is added afterwards,
decayed by the number of steps since the start of the segment.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.operators.series import Series
from tickloom.workspace import materialize


class ExponentialAverage(NamedTuple):
    """An exponential moving average of ``column`` with smoothing factor (alpha) ``weight``."""

    column: str
    weight: float


def smooth(
    series: Series, averages: Mapping[str, ExponentialAverage], warm_up: int = 1
) -> DataFrame:
    """Add the ``averages``, each seeded with the mean of a series' first ``warm_up`` values. Earlier rows are dropped.

    The first segment of a multi-segment series must have at least ``warm_up`` rows.
    """
    smoothed = _smooth_segments(series, averages, warm_up)
    if not series.is_cut:
        return smoothed.drop("step")
    smoothed = materialize(smoothed)
    end_levels = (
        series.with_rows(smoothed)
        .cut_rows.groupBy(*series.segment_key)
        .agg(
            F.max("step").alias("steps"),
            *(F.max_by(name, "step").alias(name) for name in averages)
        )
    )
    start_levels = _starting_levels(series, end_levels, averages).select(
        *series.segment_key, F.struct(*averages).alias("start")
    )
    corrected = {
        name: F.col(name)
        + F.coalesce(
            F.col("start")[name] * F.pow(F.lit(1 - average.weight), "step"), F.lit(0.0)
        )
        for name, average in averages.items()
    }
    return (
        smoothed.join(F.broadcast(start_levels), series.segment_key, "left")
        .withColumns(corrected)
        .drop("start", "step")
    )


def _smooth_segments(
    series: Series, averages: Mapping[str, ExponentialAverage], warm_up: int
) -> DataFrame:
    df = series.rows
    schema = df.withColumns(
        {"step": F.lit(0).cast("long"), **{name: F.lit(0.0) for name in averages}}
    ).schema
    arrow_schema = to_arrow_schema(schema)
    sort_keys = [(name, "ascending") for name in series.order]

    def smooth_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by(sort_keys)
        is_first = segment["segment"][0].as_py() == 0
        output_rows = segment.slice(warm_up - 1) if is_first else segment
        if len(segment) < warm_up and is_first:
            return arrow_schema.empty_table()
        levels = []
        for column, weight in averages.values():
            values = segment[column].to_numpy()
            seeded = (
                np.append(values[:warm_up].mean(), values[warm_up:])
                if is_first
                else np.append(0.0, values)
            )
            levels.append(
                pd.Series(seeded)
                .ewm(alpha=weight, adjust=False)
                .mean()
                .to_numpy()[-len(output_rows) :]
            )
        return pa.table(
            [*output_rows.columns, np.arange(1, len(output_rows) + 1), *levels],
            schema=arrow_schema,
        )

    return df.groupBy(*series.segment_key).applyInArrow(smooth_segment, schema)


def _starting_levels(
    series: Series, end_levels: DataFrame, averages: Mapping[str, ExponentialAverage]
) -> DataFrame:
    """Derive each segment's true initial levels from segment-local end levels. Each group has one row per segment."""

    def propagate_levels(segments: pd.DataFrame) -> pd.DataFrame:
        segments = segments.sort_values("segment")
        for name, average in averages.items():
            levels = [0.0]
            for local_end_level, steps in zip(segments[name], segments["steps"]):
                levels.append(
                    local_end_level + levels[-1] * (1 - average.weight) ** steps
                )
            segments[name] = levels[:-1]
        return segments

    return end_levels.groupBy(*series.keys).applyInPandas(
        propagate_levels, end_levels.schema
    )
