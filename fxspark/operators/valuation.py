"""One value per currency that best agrees with all quotes of a day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.operators.network import (
    find_connected_components,
    build_bidirectional_edges,
)
from fxspark.schemas import EURO, PAIR
from fxspark.session import (
    drop_materialized,
    materialize,
    materialize_with,
    create_literal_df,
    temporary_steps,
)

# The fit ends when no currency's equation is off by more than this per link.
_TOLERANCE = 1e-13


def fit_currency_values(day_rates: DataFrame, root: str = EURO) -> DataFrame:
    """The `units_per_euro` of every currency that `day_rates` join to `root`. Runs jobs.

    The values minimise the squared differences between the logarithm of each rate and that
    of the ratio of its two values, with `root` fixed at 1. All rates weigh the same.

    Currencies with one or two neighbours are first eliminated exactly, about a third of them in
    each step, so a chain takes a logarithmic number of steps. The normal equations of the core that
    is left are solved by conjugate gradients, and the others' values follow from their neighbours'.
    All vectors are tables, so no task ever holds the network.
    """
    with temporary_steps() as keep:
        log_ratio = F.when(F.col("inverse"), -F.log("rate")).otherwise(F.log("rate"))
        quoted = build_bidirectional_edges(day_rates.select(*PAIR, "rate"))
        links, found = materialize_with(
            _merge_parallel_edges(
                quoted.withColumns({"weight": F.lit(1.0), "log_ratio": log_ratio})
            ),
            at_root=F.count_if(F.col("currency") == root),
        )
        anchor = [(root, 0.0)] if found["at_root"] else []
        values = create_literal_df(
            day_rates.sparkSession, anchor, "currency string, value double"
        )
        core, eliminated = _eliminate_chains(links, root)
        values = values.unionByName(
            _solve_conjugate_gradient(_get_component_edges(core, root), root)
        )
        for currencies in reversed(eliminated):
            values = materialize(
                values.unionByName(_compute_implied_values(currencies, values))
            )
        return keep(
            materialize(
                values.select("currency", F.exp("value").alias("units_per_euro"))
            )
        )


def _merge_parallel_edges(links: DataFrame) -> DataFrame:
    """One link for all between the same currencies, with their total weight and mean ratio."""
    mean = F.expr("sum(weight * log_ratio) / sum(weight) AS log_ratio")
    return links.groupBy("currency", "via").agg(F.sum("weight").alias("weight"), mean)


def _eliminate_chains(links: DataFrame, root: str) -> tuple[DataFrame, list[DataFrame]]:
    """The links of the core, and step by step the eliminated currencies with their links.

    The two links of such a currency act like one between its neighbours, as springs in series do.
    Of two candidates that are neighbours, one waits for a later step.
    """
    eliminated = []
    link = F.struct("via", "weight", "log_ratio")
    while True:
        turn = F.struct(
            "neighbours", F.xxhash64("currency", F.lit(len(eliminated))), "currency"
        )
        thin = (
            links.filter(F.col("currency") != root)
            .groupBy("currency")
            .agg(F.count("*"), F.min(link), F.max(link))
            .toDF("currency", "neighbours", "one", "other")
            .filter("neighbours <= 2")
            .withColumn("turn", turn)
        )
        rivals = thin.selectExpr(
            "explode(array(one.via, other.via)) AS rival", "turn AS its_turn"
        )
        must_wait = F.expr("currency = rival AND its_turn < turn")
        chosen, found = materialize_with(
            thin.join(rivals, must_wait, "left_anti").drop("turn"),
            currencies=F.count("*"),
        )
        if not found["currencies"]:
            return links, eliminated
        eliminated.append(chosen)
        bridges = chosen.filter("neighbours = 2").selectExpr(
            "one.weight * other.weight / (one.weight + other.weight) AS weight",
            "stack(2, one.via, other.via, other.log_ratio - one.log_ratio, "
            "other.via, one.via, one.log_ratio - other.log_ratio) AS (currency, via, log_ratio)",
        )
        rest = links.join(chosen, "currency", "left_anti")
        rest = rest.join(chosen.selectExpr("currency AS via"), "via", "left_anti")
        finished = links
        links = materialize(_merge_parallel_edges(rest.unionByName(bridges)))
        drop_materialized(finished)


def _compute_implied_values(eliminated: DataFrame, values: DataFrame) -> DataFrame:
    """The weighted mean of what its neighbours' `values` imply for each `eliminated` currency."""
    each_link = "inline(slice(array(one, other), 1, int(neighbours)))"
    links = eliminated.selectExpr("currency", each_link)
    return (
        links.join(values.withColumnRenamed("currency", "via"), "via")
        .groupBy("currency")
        .agg(F.expr("sum(weight * (value + log_ratio)) / sum(weight) AS value"))
    )


def _get_component_edges(links: DataFrame, root: str) -> DataFrame:
    """The links of the currencies that a chain joins to `root`, without its own."""
    groups = find_connected_components(links.select("via", "currency").toDF(*PAIR))
    anchor = groups.filter(F.col("currency") == root).select("group_code").first()
    anchored = groups.filter(
        F.col("group_code") == F.lit(anchor and anchor["group_code"])
    )
    free = anchored.filter(F.col("currency") != root)
    return materialize(links.join(free, "currency", "left_semi"))


def _solve_conjugate_gradient(links: DataFrame, root: str) -> DataFrame:
    """Solve ``sum(weight * (value - linked value - log_ratio)) = 0`` for every currency.

    This is the variant of Chronopoulos and Gear (1989), which gets both inner products of a step
    from the same pass. It is preconditioned by each currency's total weight, its ``degree``.
    """
    free_links = links.filter(F.col("via") != root).select("currency", "via", "weight")
    state, size = materialize_with(
        links.groupBy("currency").agg(
            F.sum("weight").alias("degree"),
            F.expr("sum(weight * log_ratio) AS residual"),
            *(F.lit(0.0).alias(name) for name in ("value", "direction", "change")),
        ),
        currencies=F.count("*"),
    )
    previous = state
    max_steps = 10 * size["currencies"] + 100
    correction = F.expr("residual / degree")
    last_product = length = None
    for _ in range(max_steps):
        state, totals = materialize_with(
            _with_matvec_product(state, free_links),
            product=F.expr("sum(residual * residual / degree)"),
            curvature=F.expr("sum(effect * residual / degree)"),
            largest=F.max(F.abs(correction)),
        )
        drop_materialized(previous)
        if (totals["largest"] or 0) <= _TOLERANCE:
            return state.select("currency", "value")
        product, previous = totals["product"], state
        momentum = product / last_product if last_product else 0.0
        length = product / (
            totals["curvature"] - (momentum * product / length if length else 0)
        )
        last_product = product
        direction = f"(residual / degree + {momentum:.17e}D * direction)"
        change = f"(effect + {momentum:.17e}D * change)"
        state = state.selectExpr(
            "currency",
            "degree",
            f"residual - {length:.17e}D * {change} AS residual",
            f"value + {length:.17e}D * {direction} AS value",
            f"{direction} AS direction",
            f"{change} AS change",
        )
    raise ArithmeticError(f"The currency values did not settle in {max_steps} steps.")


def _with_matvec_product(state: DataFrame, free_links: DataFrame) -> DataFrame:
    """Append how correcting every value by its own residual would change each equation."""
    corrections = state.selectExpr("currency AS via", "-residual / degree AS effect")
    own = state.selectExpr("*", "residual AS effect")
    linked = free_links.join(corrections, "via")
    passed_on = linked.selectExpr("currency", "weight * effect AS effect")
    carried = [F.max(name).alias(name) for name in state.columns if name != "currency"]
    return (
        own.unionByName(passed_on, allowMissingColumns=True)
        .groupBy("currency")
        .agg(*carried, F.sum("effect").alias("effect"))
    )
