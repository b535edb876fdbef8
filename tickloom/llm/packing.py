"""Pack document pieces into as few training sequences as possible using an island-model genetic algorithm.

Pieces are hash-partitioned into pools of bounded size, each reflecting the length distribution of the corpus. Several
islands evolve packings for each pool, with one Spark group per island. Between epochs, a shuffle migrates each island's
best packing to the next island in a ring. Finally, the pieces in each pool's emptiest sequence are repacked together.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.genetic import Island
from tickloom.session import shuffle_partitions
from tickloom.workspace import materialize, store

_ISLAND_SCHEMA = "pool long, island int, lengths array<int>, population array<array<int>>, bins long, evenness long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings.

    Each pool of about ``pool_pieces`` pieces has ``islands`` populations, each breeding ``children`` per epoch.
    """

    pool_pieces: int = 8192
    islands: int = 4
    population: int = 6
    children: int = 40
    epochs: int = 3
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, max_tokens: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0 up to ``max_tokens``.

    ``pieces`` must have ``doc_id`` and ``length``. The grouping is deterministic given those columns and ``config``,
    unless very many pieces share an id; the sequence ids themselves are arbitrary. Every row is placed exactly once,
    including duplicates and null ids. Raises ``ValueError`` if a length is null or outside 1 to ``max_tokens``. Empty
    input returns no rows. All columns are preserved, except that an existing ``sequence_id`` or ``offset`` is replaced.
    """
    length = F.col("length")
    items = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        F.monotonically_increasing_id().alias("item"),
        F.xxhash64(F.lit(config.seed), "doc_id", length).alias("key"),
        length.cast("int"),
    )
    items = store(items, "pieces")
    if not items.filter(length.isNull() | ~length.between(1, max_tokens)).isEmpty():
        raise ValueError(f"every piece must have a length from 1 to {max_tokens}")

    full_items = items.filter(length == max_tokens)
    short_items = items.filter(length < max_tokens)
    placed = short_items.join(
        _compute_placements(short_items.drop("piece"), max_tokens, config), "item"
    )
    singletons = full_items.select(
        "piece.*",
        F.col("item").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return placed.select("piece.*", "sequence_id", "offset").union(singletons)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids`` and their ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part_ids: F.concat(acc, part_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select("sequence_id", ids, "parts.doc_id", "parts.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def _compute_placements(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each ``item`` with its ``offset`` and ``sequence_id``, which is the id of the sequence's first item."""
    packed, num_pools = _pack_pools(items, capacity, config)
    if num_pools > 1:
        packed = materialize(packed)
        repacked, _ = _pack_pools(
            packed.filter("emptiest").select(*items.columns), capacity, config
        )
        packed = packed.filter("NOT emptiest").unionByName(repacked)
    return packed.select("item", "sequence_id", "offset")


def _pack_pools(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> tuple[DataFrame, int]:
    """Place each item using its pool's best packing, and return the placements and the number of pools."""
    num_items, max_key_count = (
        items.groupBy("key")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    num_pools = max(1, math.ceil(num_items / config.pool_pieces))
    partition_key = "key" if max_key_count <= config.pool_pieces // 8 else "item"
    pool = F.pmod(F.xxhash64(partition_key), F.lit(num_pools)).alias("pool")
    members = F.sort_array(F.collect_list(F.struct("length", "key", "item")))
    pools = materialize(items.groupBy(pool).agg(members.alias("members")))

    num_partitions = min(
        num_pools * config.islands, shuffle_partitions(items.sparkSession)
    )
    best = pools.join(
        _find_best_packings(pools, capacity, config, num_partitions), "pool"
    )
    placed = best.select("pool", F.inline(F.arrays_zip("members", "bin"))).select(
        "pool", "bin", "members.*"
    )
    bin_window = Window.partitionBy("pool", "bin")
    ordered_window = bin_window.orderBy(F.desc("length"), "key", "item")
    placed = placed.withColumns(
        {
            "sequence_id": F.first("item").over(ordered_window),
            "offset": F.sum("length").over(ordered_window) - F.col("length"),
            "fill": F.sum("length").over(bin_window),
        }
    )
    emptiest_bin = F.min(F.struct("fill", "bin")).over(Window.partitionBy("pool")).bin
    return placed.withColumn("emptiest", F.col("bin") == emptiest_bin), num_pools


def _find_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig, num_partitions: int
) -> DataFrame:
    """Return each pool's best packing across all islands, as a ``bin`` array with one entry per member."""
    islands = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("members.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("population"),
    )
    for epoch in range(config.epochs):
        epoch_input = _with_migrants(islands, config.islands) if epoch else islands
        grouped = epoch_input.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        islands = grouped.applyInArrow(
            _make_evolve_fn(capacity, config, epoch), _ISLAND_SCHEMA
        )
    best = F.min_by(F.col("population")[0], F.struct("bins", "evenness", "island"))
    return islands.groupBy("pool").agg(best.alias("bin"))


def _with_migrants(islands: DataFrame, num_islands: int) -> DataFrame:
    """Return each island's row plus a migrant row that copies its best packing to the next island."""
    resident = F.struct("island", "lengths", "population")
    migrant = F.struct(
        ((F.col("island") + 1) % num_islands).alias("island"),
        F.lit(None).cast("array<int>").alias("lengths"),
        F.slice("population", 1, 1).alias("population"),
    )
    return islands.select("pool", F.inline(F.array(resident, migrant)))


def _make_evolve_fn(capacity: int, config: EvolutionConfig, epoch: int):
    def evolve(rows: pa.Table) -> pa.Table:
        # Shuffle order is not guaranteed, so sort the island's own row before the migrant row (null lengths).
        rows = rows.take(np.argsort(rows["lengths"].is_null().to_numpy()))
        rng = np.random.default_rng(
            [config.seed, rows["pool"][0].as_py(), rows["island"][0].as_py(), epoch]
        )
        island = Island(rows["lengths"][0].values.to_numpy(), capacity, rng)
        population = [
            packing.values.to_numpy()
            for group in rows["population"]
            for packing in group
        ]
        population = island.evolve(population, config.population, config.children)
        num_bins, evenness = island.cost(population[0])
        evolved = {
            "population": [population],
            "bins": [num_bins],
            "evenness": [evenness],
        }
        return pa.table(
            {name: rows[name][:1] for name in ("pool", "island", "lengths")} | evolved
        )

    return evolve
