"""Shards that are even in bytes, tokens and rows at once, by vector bin packing.

A group of equal texts is a vector of its shares of the three totals. From the largest down,
each goes to the bin whose residual capacity has the highest dot product with it (Panigrahy et
al., 2011), among the bins that still have room for its bytes.

That is sequential, so it runs twice. Tasks pack the light groups of their lanes into parcels.
Then the parcels and the heavy groups, of which there is a fixed number at most, are packed
into the shards.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark.llm.runtime import (
    Groups,
    map_groups,
    dedupe_by_doc_id,
    checkpoint_to_storage,
    text_bytes,
)
from fxspark.llm.words import SPACED_WORD_PATTERN
from fxspark.operators.skew import rank_within_groups
from fxspark.session import create_literal_df

DIMENSIONS = ("bytes", "tokens", "rows")
# By default a task packs this many groups, in a number of lanes within these limits.
GROUPS_PER_LANE = 1_000_000
MIN_LANES, MAX_LANES = 256, 16_384


class Bins:
    """`count` bins that share the capacity `total` equally. Bytes are the first dimension."""

    def __init__(self, count: int, total: np.ndarray) -> None:
        self.residual = np.tile(total / count, (count, 1))

    def place(self, item: np.ndarray) -> int:
        """Put `item` into its bin. If its bytes fit nowhere, that is the one with most room."""
        room = self.residual[:, 0]
        best = np.where(room >= item[0], self.residual @ item, -np.inf).argmax()
        if room[best] < item[0]:
            best = room.argmax()
        self.residual[best] -= item
        return int(best)


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    tokens: Column | None = None,
    lanes: int | None = None,
) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot``.

    Runs jobs. The size is a text's UTF-8 bytes plus one for its separator. `tokens` counts a
    row's tokens; by default its words stand in. Slots number a shard's rows from 0 by id.

    Equal texts share a shard. No shard's size is further from the mean than the largest group or
    parcel, and a parcel is about one in `lanes` of a shard. So a group that is larger than a
    shard's share fills one alone, and the others share the rest. No more than
    4 * `lanes` * `shards` rows are collected or broadcast. By default the lanes follow the number
    of groups.

    A null text equals an empty one, and a null token count is 0. Rows without an id are left
    out, of rows with one id the greatest text counts, other columns are ignored, and an empty
    table gives an empty result. A text of any length counts whole. Groups of equal weight are
    placed in the order of their digests, and of equally good shards they take the first.
    """
    if shards < 1 or (lanes is not None and lanes < 1):
        raise ValueError("There must be at least one shard and one lane.")
    if tokens is None:
        tokens = F.regexp_count(
            F.col("text").cast("string"), F.lit(SPACED_WORD_PATTERN)
        )
    rows = checkpoint_to_storage(
        dedupe_by_doc_id(docs).select(
            "doc_id",
            (F.octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
            F.coalesce(tokens.cast("bigint"), F.lit(0)).alias("n_tokens"),
            F.crc32(text_bytes()).alias("text_crc32"),
            F.sha2(text_bytes(), 256).alias("group"),
        )
    )
    groups = checkpoint_to_storage(
        rows.groupBy("group").agg(
            F.sum("size").alias("bytes"),
            F.sum("n_tokens").alias("tokens"),
            F.count("*").alias("rows"),
        )
    )
    totals = np.array(
        [max(total or 0, 1) for total in groups.agg(*_dimension_sums()).first()], float
    )
    lanes = lanes or min(max(groups.count() // GROUPS_PER_LANE, MIN_LANES), MAX_LANES)
    parcels = _assign_bundles(groups, totals, shards, lanes)
    loads = parcels.groupBy("parcel").agg(*_dimension_sums()).collect()
    shard_of = create_literal_df(
        docs.sparkSession, _bin_pack(loads, totals, shards), "parcel string, shard int"
    )
    packed = rows.join(parcels.select("group", "parcel"), "group")
    placed = packed.join(F.broadcast(shard_of), "parcel")
    ranked = rank_within_groups(
        checkpoint_to_storage(placed.drop("group", "parcel")),
        "shard",
        [F.col("doc_id")],
    )
    return ranked.withColumn("slot", F.col("place") - 1).drop("place")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write `docs` as Parquet to the new folder `path`, in one ``shard=N`` folder per shard.

    A shard may have many files. Each holds a range of its ``slot``s, in order.
    """
    places = assignment.select("doc_id", "shard", "slot")
    placed = dedupe_by_doc_id(docs).drop("shard", "slot").join(places, "doc_id")
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSIONS]


def _assign_bundles(
    groups: DataFrame, totals: np.ndarray, shards: int, lanes: int
) -> DataFrame:
    """The groups with their ``parcel``. A heavy group is a parcel of its own."""
    shares = [F.col(name) / float(total) for name, total in zip(DIMENSIONS, totals)]
    is_heavy = F.greatest(*shares) * (lanes * shards) >= 1
    light = groups.filter(~is_heavy).withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(lanes))
    )
    lane_loads = light.groupBy("lane").agg(*_dimension_sums()).collect()
    capacities = {lane: np.divide(load, totals) for lane, *load in lane_loads}

    def pack_lanes(lanes: Groups) -> Iterator[tuple]:
        for members in lanes:
            bins = None
            for group, *load, lane in members:
                bins = bins or Bins(shards, capacities[lane])
                yield group, *load, f"{lane}/{bins.place(load / totals)}"

    schema = "group string, bytes bigint, tokens bigint, rows bigint, parcel string"
    packed = map_groups(
        light, "lane", [sum(shares).desc(), "group"], pack_lanes, schema
    )
    return checkpoint_to_storage(
        packed.unionByName(groups.filter(is_heavy).withColumn("parcel", F.col("group")))
    )


def _bin_pack(
    loads: list[tuple], totals: np.ndarray, shards: int
) -> list[tuple[str, int]]:
    """The shard of each parcel. Those that overflow a shard get one each, before the others."""
    items = {parcel: load / totals for parcel, *load in loads}
    left = sum(items.values(), np.zeros(len(totals)))
    placed = []
    for parcel in sorted(items, key=lambda parcel: (-items[parcel][0], parcel))[
        : shards - 1
    ]:
        if items[parcel][0] <= left[0] / (shards - len(placed)):
            break
        left = left - items.pop(parcel)
        placed.append((parcel, len(placed)))
    bins = Bins(shards - len(placed), left)
    first = len(placed)
    by_weight = sorted(items, key=lambda parcel: (-items[parcel].sum(), parcel))
    return placed + [
        (parcel, first + bins.place(items[parcel])) for parcel in by_weight
    ]
