"""Graph algorithms on the currency network, with currencies as vertices and pairs as edges.

The iterative algorithms trigger Spark jobs. Each iteration is materialized to truncate lineage,
limit recomputation after executor loss to one iteration, and give joins accurate size statistics.
To handle skew, high-degree currencies are only aggregated or joined to a materialized DataFrame,
so Spark can either broadcast it based on its size or split the skewed partitions.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.schemas import EURO, PAIR
from fxspark.session import (
    drop_materialized,
    materialize,
    materialize_with,
    create_literal_df,
)

_ROUTES_SCHEMA = "currency string, hops int, via string, units_per_euro double"


def build_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Return a `via` to `currency` edge in both directions for each pair, excluding self-loops.

    `inverse` marks the quote-to-base direction. Other columns are preserved.
    """
    both_directions = F.expr(
        "inline(array(struct(base AS via, quote AS currency, false AS inverse), "
        "struct(quote AS via, base AS currency, true AS inverse)))"
    )
    return pairs.filter("base <> quote").select("*", both_directions).drop(*PAIR)


def conversion_routes(pair_rates: DataFrame, root: str = EURO) -> DataFrame:
    """Price each currency against `root` along the shortest path, given one rate per pair.

    `hops` is the path length and `via` is the smallest neighbouring code one hop closer to `root`.
    A direct rate from `via` takes precedence over an inverted one. Currencies that are
    unreachable from `root` get nulls.
    """
    edges = materialize(build_bidirectional_edges(pair_rates.select(*PAIR, "rate")))
    levels = [
        create_literal_df(
            pair_rates.sparkSession, [(root, 0, None, 1.0)], _ROUTES_SCHEMA
        )
    ]
    while True:
        level, metrics = materialize_with(
            _expand_frontier(edges, levels), currencies=F.count("*")
        )
        if not metrics["currencies"]:
            break
        levels.append(level)
    routes = reduce(DataFrame.unionByName, levels)
    return edges.select("currency").distinct().join(routes, "currency", "left")


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `currency` with `group_code`, the smallest code in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), until every component is a star centred on its
    smallest code. Even a long chain converges in a logarithmic number of iterations.
    """
    edges = materialize(_to_canonical_edges(pairs))
    materialized_dfs = [edges]
    for iteration in count():
        labels, metrics = materialize_with(
            _find_min_neighbours(edges), unsettled=F.count_if("unsettled")
        )
        min_neighbours = labels.drop("unsettled")
        if not metrics["unsettled"]:
            drop_materialized(*materialized_dfs)
            return min_neighbours
        materialized_dfs.append(labels)
        if iteration % 2:
            edges = _small_star(edges, min_neighbours)
            drop_materialized(*materialized_dfs)
            materialized_dfs = [edges]
        else:
            edges = _large_star(edges, min_neighbours)


def find_pegged_pairs(
    analysis: DataFrame,
    band_pct: float = 0.05,
    min_share_pct: int = 95,
    min_changes: int = 20,
) -> DataFrame:
    """Return pairs with at least `min_share_pct` of their daily changes within `band_pct`."""
    change = F.col("daily_change_pct")
    return (
        analysis.groupBy(*PAIR)
        .agg(
            F.count(change).alias("changes"),
            F.count_if(F.abs(change) <= band_pct).alias("calm"),
        )
        .filter(F.col("changes") >= min_changes)
        .filter(F.col("calm") * 100 >= F.col("changes") * min_share_pct)
        .select(*PAIR)
    )


def find_pegged_groups(analysis: DataFrame) -> DataFrame:
    """Return the connected component and its size for each currency in `find_pegged_pairs`."""
    groups = find_connected_components(find_pegged_pairs(analysis))
    sizes = materialize(
        groups.groupBy("group_code").agg(F.count("*").alias("group_size"))
    )
    return groups.join(sizes, "group_code").select(
        "currency", "group_code", "group_size"
    )


def _expand_frontier(edges: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the best route to each unvisited currency one hop beyond the last BFS level."""
    frontier = levels[-1].selectExpr(
        "currency AS via", "hops", "units_per_euro AS nearer"
    )
    candidates = edges.join(frontier, "via").selectExpr(
        "currency",
        "struct(true AS is_new, hops + 1 AS hops, via, inverse, "
        "if(inverse, nearer / rate, nearer * rate) AS units_per_euro) AS route",
    )
    # Edges are bidirectional, so a visited neighbour must be in one of the last two levels.
    visited = reduce(DataFrame.unionByName, levels[-2:]).selectExpr(
        "currency",
        "struct(false AS is_new, hops, via, false AS inverse, units_per_euro) AS route",
    )
    return (
        candidates.unionByName(visited)
        .groupBy("currency")
        .agg(F.min("route").alias("best"))
        .filter("best.is_new")
        .select("currency", "best.hops", "best.via", "best.units_per_euro")
    )


def _to_canonical_edges(pairs: DataFrame) -> DataFrame:
    """Return distinct edges from the `larger` code to the `smaller`, excluding self-loops."""
    return (
        pairs.filter(F.col("base") != F.col("quote"))
        .select(F.greatest(*PAIR).alias("larger"), F.least(*PAIR).alias("smaller"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest code among each currency and its neighbours.

    At convergence, a currency with a smaller neighbour has no other neighbours.
    """
    min_neighbour = F.min("via")
    currency = F.col("currency")
    return (
        build_bidirectional_edges(edges.toDF(*PAIR))
        .groupBy(currency)
        .agg(
            F.least(min_neighbour, currency).alias("group_code"),
            ((min_neighbour < currency) & (min_neighbour != F.max("via"))).alias(
                "unsettled"
            ),
        )
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each currency's larger neighbours to the smallest code in its neighbourhood."""
    joined = edges.join(
        min_neighbours.withColumnRenamed("currency", "smaller"), "smaller"
    )
    return joined.select("larger", F.col("group_code").alias("smaller"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each currency and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(
        min_neighbours.withColumnRenamed("currency", "larger"), "larger"
    )
    new_edges = joined.select(
        F.explode(F.array("larger", "smaller")), "group_code"
    ).toDF(*PAIR)
    return materialize(_to_canonical_edges(new_edges))
