"""Batch first-passage search: find the first tick at or after a given time whose close reaches a given level.

Joining requests to ticks on symbol would pair each request with every tick of a heavily traded symbol. Instead, each
request is routed to at most two segments of its symbol's series and resolved there in logarithmic time.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.lanes import plan_salts
from tickloom.operators.series import Series, segment_series


def find_first_passages(ticks: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the first matching tick's ``at_us, tick_id, close`` to each request, dropping unmatched requests.

    Ticks have ``symbol, at_us, tick_id, close`` and are ordered by ``at_us``, then ``tick_id``. Requests are
    distinct rows with ``symbol, since_us, level``. A tick matches if ``at_us >= since_us`` and ``close >= level``.
    """
    series = segment_series(ticks, ["symbol"], ["close"], order=["at_us", "tick_id"])
    series = series.stored() if series.is_cut else series
    request_count = requests.count()
    routed = (
        _route_requests(series, requests, request_count)
        if series.is_cut
        else requests.withColumn("segment", F.lit(0))
    )
    matches = _resolve_requests(
        series.rows, routed, ["symbol", "segment"], "tick_id", request_count
    )
    first_match = F.min(F.struct("at_us", "tick_id", "close")).alias("first")
    return (
        matches.groupBy(*requests.columns)
        .agg(first_match)
        .select(*requests.columns, "first.*")
    )


def _route_requests(
    series: Series, requests: DataFrame, request_count: int
) -> DataFrame:
    """Route each request to up to two segments that reach its level.

    These are the first to end and the first to start at or after the request's time. The former might only reach
    the level before that time; the latter is guaranteed to contain a match.
    """
    boundaries = (
        series.rows.groupBy(*series.segment_key)
        .agg(
            F.array(F.min("at_us"), F.max("at_us")).alias("edges"),
            F.max("close").alias("close"),
        )
        .select(
            "symbol", "segment", "close", F.posexplode("edges").alias("edge", "at_us")
        )
    )
    boundary_requests = requests.withColumn("edge", F.explode(F.lit([0, 1])))
    matches = _resolve_requests(
        boundaries, boundary_requests, ["symbol", "edge"], "segment", request_count
    )
    return matches.select(*requests.columns, "segment")


def _resolve_requests(
    df: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    id_col: str,
    request_count: int,
) -> DataFrame:
    """Find each request's first match among rows with the same ``keys``. Rows per key in ``df`` must be bounded."""
    result_cols = ["at_us", id_col, "close"]
    salt_plan = plan_salts(requests, keys, request_count)
    df = salt_plan.copy(df.select(*keys, *result_cols))
    requests = salt_plan.deal(requests, *requests.columns)
    schema = StructType([*requests.schema, *df.select(*result_cols).schema])
    arrow_schema = to_arrow_schema(schema)

    def search_group(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return arrow_schema.empty_table()
        candidates = candidates.select(result_cols).sort_by(
            [("at_us", "ascending"), (id_col, "ascending")]
        )
        starts = np.searchsorted(
            candidates["at_us"].to_numpy(), queries["since_us"].to_numpy()
        )
        indices = first_at_least(
            candidates["close"].to_numpy(), starts, queries["level"].to_numpy()
        )
        matched = indices < len(candidates)
        return pa.table(
            [
                *queries.filter(matched).columns,
                *candidates.take(indices[matched]).columns,
            ],
            schema=arrow_schema,
        )

    return (
        df.groupBy(*keys, "lane")
        .cogroup(requests.groupBy(*keys, "lane"))
        .applyInArrow(search_group, schema)
    )


def first_at_least(
    values: np.ndarray, starts: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """For each start and level, return the first ``i >= start`` with ``values[i] >= level``, or ``len(values)``."""
    leaf_count = 1 << len(values).bit_length()
    # Build a max segment tree. Unused leaves are padded with infinity, so every search ends by index len(values).
    tree = np.full(2 * leaf_count, np.inf)
    tree[leaf_count : leaf_count + len(values)] = values
    width = leaf_count // 2
    while width:
        tree[width : 2 * width] = tree[2 * width : 4 * width].reshape(-1, 2).max(axis=1)
        width //= 2

    # Move right over larger subtrees until one's maximum reaches the level, then descend to its first matching leaf.
    nodes = starts + leaf_count
    while (below_level := tree[nodes] < levels).any():
        next_nodes = nodes[below_level] + 1
        nodes[below_level] = next_nodes // (next_nodes & -next_nodes)
    while (is_internal := nodes < leaf_count).any():
        left = 2 * nodes[is_internal]
        nodes[is_internal] = left + (tree[left] < levels[is_internal])
    return nodes - leaf_count
