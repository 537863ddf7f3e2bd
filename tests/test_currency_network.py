"""Test the iterative graph operators against in-memory references on small synthetic networks."""

import math
import random

import numpy as np
import pytest

from fxspark.jobs import currencies
from fxspark.jobs.common import clean_history
from fxspark.jobs.defaults import VALUATION_DATE
from fxspark.operators import valuation
from fxspark.operators.changes import latest_rates
from fxspark.operators.network import find_connected_components, conversion_routes
from fxspark.operators.valuation import fit_currency_values
from fxspark.session import create_literal_df
from tests.builders import collect_rows

PAIR_RATES_SCHEMA = "base string, quote string, rate double"


def build_complex_network():
    """Build a graph with a dense core, a chain, inverse pairs, a self-loop and an isolated pair."""
    rng = random.Random(11)
    core = ["EUR", "", "usd", *(f"C{n}" for n in range(8))]
    pairs = {tuple(rng.sample(core, 2)) for _ in range(22)}
    pairs |= {
        ("C1", "T1"),
        ("T2", "T1"),
        ("T2", "T3"),
        ("T3", "T2"),
        ("SELF", "SELF"),
        ("X", "Y"),
    }
    return [(base, quote, math.exp(rng.gauss(0, 2))) for base, quote in sorted(pairs)]


def compute_reference_routes(pair_rates):
    rates = {(base, quote): rate for base, quote, rate in pair_rates if base != quote}
    codes = {code for pair in rates for code in pair}
    routes = frontier = {"EUR": (0, None, 1.0)}
    while frontier:
        parents, frontier = frontier, {}
        for code in codes - set(routes):
            neighbours = [
                via for via in parents if (via, code) in rates or (code, via) in rates
            ]
            if neighbours:
                via = min(neighbours)
                hops, _, units = routes[via]
                direct_rate = rates.get((via, code))
                value = units * direct_rate if direct_rate else units / rates[code, via]
                frontier[code] = (hops + 1, via, value)
        routes = routes | frontier
    return {code: routes.get(code, (None, None, None)) for code in codes}


def compute_reference_fit(pair_rates):
    reachable = [
        code for code, route in compute_reference_routes(pair_rates).items() if route[0]
    ]
    design_matrix = np.array(
        [
            [(code == quote) - (code == base) for code in reachable]
            for base, quote, _ in pair_rates
        ]
    )
    log_values = np.linalg.lstsq(
        design_matrix, np.log([rate for *_, rate in pair_rates]), rcond=None
    )[0]
    return {"EUR": 1.0, **dict(zip(reachable, np.exp(log_values)))}


def collect_by_currency(df):
    rows = collect_rows(df)
    assert len({row[0] for row in rows}) == len(rows)
    return {
        code: tuple(values) if len(values) > 1 else values[0] for code, *values in rows
    }


def test_routes_use_fewest_hops_and_break_ties_by_smallest_code(spark):
    network = build_complex_network()
    routes_df = conversion_routes(create_literal_df(spark, network, PAIR_RATES_SCHEMA))
    assert collect_by_currency(routes_df) == compute_reference_routes(network)


def test_no_currency_is_reachable_without_euro_pairs(spark):
    network_df = create_literal_df(
        spark, [("X", "Y", 2.0), ("EUR", "EUR", 1.0)], PAIR_RATES_SCHEMA
    )
    assert collect_by_currency(conversion_routes(network_df)) == dict.fromkeys(
        "XY", (None, None, None)
    )
    assert collect_rows(fit_currency_values(network_df)) == []


def test_connected_components_span_long_chains(spark):
    rng = random.Random(4)
    components = [
        [f"{prefix}{n:03}" for n in range(size)]
        for prefix, size in (("A", 200), ("B", 90), ("C", 2))
    ]
    rng.shuffle(components[1])
    pairs = [
        (base, quote, 1.0)
        for codes in components
        for base, quote in zip(codes, codes[1:])
    ]
    pairs += [("Z", code, 1.0) for code in components[1][::9]]
    components[1].append("Z")
    actual = collect_by_currency(
        find_connected_components(create_literal_df(spark, pairs, PAIR_RATES_SCHEMA))
    )
    assert actual == {code: min(codes) for codes in components for code in codes}


def test_fit_matches_least_squares_and_stays_distributed(spark, monkeypatch):
    plans = []
    materialize_with = valuation.materialize_with

    def capture_plan(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize_with(df, **metrics)

    monkeypatch.setattr(valuation, "materialize_with", capture_plan)
    network = build_complex_network()
    fit_df = fit_currency_values(create_literal_df(spark, network, PAIR_RATES_SCHEMA))
    assert collect_by_currency(fit_df) == pytest.approx(
        compute_reference_fit(network), rel=1e-10
    )
    assert len(plans) > 3
    assert all("hashpartitioning(currency" in plan for plan in plans[1:])
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Pandas", "Arrow", "SinglePartition")
    )


def test_fit_on_long_chain_converges_in_logarithmic_steps(spark, monkeypatch):
    steps = []
    materialize_with = valuation.materialize_with
    rng = random.Random(5)
    monkeypatch.setattr(
        valuation,
        "materialize_with",
        lambda df, **metrics: steps.append(1) or materialize_with(df, **metrics),
    )
    chain = ["EUR", *(f"L{n}" for n in range(1000))]
    edges = [*zip(chain, chain[1:]), ("L300", "L700"), ("X", "Y")]
    network = [(*edge, math.exp(rng.gauss(0, 0.1))) for edge in edges]
    fit_df = fit_currency_values(create_literal_df(spark, network, PAIR_RATES_SCHEMA))
    assert collect_by_currency(fit_df) == pytest.approx(
        compute_reference_fit(network), rel=1e-10
    )
    assert len(steps) < 30


def test_fit_reproduces_consistent_rates(spark):
    network = [("EUR", "USD", 1.0), ("USD", "EUR", 1.0)]
    assert collect_by_currency(
        fit_currency_values(create_literal_df(spark, network, PAIR_RATES_SCHEMA))
    ) == {
        "EUR": 1,
        "USD": 1,
    }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_jobs_match_reference_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rates_df = clean_history(spark, data_dir)
    latest_rows = collect_rows(latest_rates(rates_df), "base", "quote", "rate")
    assert collect_by_currency(
        currencies.conversion_routes(spark, data_dir)
    ) == compute_reference_routes(latest_rows)
    valuation_rows = collect_rows(
        rates_df.where(rates_df["date"] == VALUATION_DATE), "base", "quote", "rate"
    )
    fitted_values = collect_by_currency(
        currencies.consistent_euro_values(spark, data_dir)
    )
    assert fitted_values == pytest.approx(
        compute_reference_fit(valuation_rows), rel=1e-10
    )
