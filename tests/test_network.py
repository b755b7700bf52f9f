"""Test the graph jobs against single-machine reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from statistics import fmean

import pytest

from cardrisk.inputs import ParquetInputs
from cardrisk.operators.components import connected_components
from cardrisk.operators.propagation import propagate_risk
from cardrisk.plans import network
from cardrisk.plans.terms import COMMON_CTES
from cardrisk.sources.workspace import get_shared_folder
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.samples import HIGHEST_ID, LOWEST_ID, make_df


def merge_overlapping(groups) -> list[set]:
    merged = []
    for group in map(set, groups):
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return merged


def expected_rings(data_dir: str) -> list[tuple]:
    sql = """SELECT list(card_id) FROM traceable
             WHERE merchant_id IS NOT NULL AND regexp_matches(errors, 'Bad PIN|Bad CVV')
             GROUP BY merchant_id, day, hour"""
    rings = merge_overlapping(
        cards for (cards,) in run_sql(f"{COMMON_CTES} {sql}", data_dir)[1]
    )
    return [
        (card, min(ring), len(ring)) for ring in rings if len(ring) > 1 for card in ring
    ]


def expected_risks(data_dir: str, iterations: int, prior_weight: float) -> list[tuple]:
    sql = """SELECT DISTINCT card_id, merchant_id, card_on_dark_web FROM enriched
             WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL"""
    cards_by_merchant = defaultdict(list)
    merchants_by_card = defaultdict(list)
    prior = {}
    for card, merchant, dark_web_flag in run_sql(f"{COMMON_CTES} {sql}", data_dir)[1]:
        cards_by_merchant[merchant].append(card)
        merchants_by_card[card].append(merchant)
        prior[card] = float(dark_web_flag == "Yes")
    card_risk = prior
    for _ in range(iterations):
        merchant_risk = {
            m: fmean(card_risk[c] for c in neighbors)
            for m, neighbors in cards_by_merchant.items()
        }
        card_risk = {
            c: prior_weight * prior[c]
            + (1 - prior_weight) * fmean(merchant_risk[m] for m in neighbors)
            for c, neighbors in merchants_by_card.items()
        }
    return [("card", *c) for c in card_risk.items()] + [
        ("merchant", *m) for m in merchant_risk.items()
    ]


def test_rings_match_reference_on_sample_tables(spark, medium_dir):
    expected = expected_rings(medium_dir)
    assert expected
    assert_same_rows(
        collect_rows(network.card_testing_rings(spark, medium_dir)), expected
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_rings_handle_edge_cases_without_broadcasts(spark, awkward_dir):
    expected = expected_rings(awkward_dir)
    assert expected
    assert_same_rows(
        collect_rows(network.card_testing_rings(spark, awkward_dir)), expected
    )


def test_connected_components_handle_chain_star_self_loop_and_extreme_ids(spark):
    chain = list(range(3_000))
    star = list(range(10_000, 12_000))
    random.Random(5).shuffle(chain)
    edges = [*pairwise(chain), *[(star[-1], leaf) for leaf in star]]
    edges += [(LOWEST_ID, HIGHEST_ID), (HIGHEST_ID, LOWEST_ID), (-1, -1)]
    components = [[LOWEST_ID, HIGHEST_ID], [-1], sorted(chain), star]
    expected = [(node, nodes[0], len(nodes)) for nodes in components for node in nodes]
    assert_same_rows(
        collect_rows(connected_components(make_df(spark, edges, "a long, b long"))),
        expected,
    )


@pytest.mark.parametrize(
    "job", [network.card_testing_rings, network.merchant_risk_propagation]
)
def test_graph_jobs_clean_up_intermediate_files(spark, small_dir, job):
    shared_dir = Path(get_shared_folder(spark).path.removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    assert job(spark, small_dir).count() > 0
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1


def test_propagation_matches_reference_on_sample_tables(spark, medium_dir):
    result = network.merchant_risk_propagation(spark, medium_dir)
    assert_same_rows(collect_rows(result), expected_risks(medium_dir, 10, 0.5))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("iterations", [1, 3])
def test_propagation_handles_edge_cases_without_broadcasts(
    spark, awkward_dir, iterations
):
    tables = ParquetInputs(spark, awkward_dir)
    result = propagate_risk(
        tables.purchases, tables.cards, iterations, prior_weight=0.2
    )
    assert_same_rows(collect_rows(result), expected_risks(awkward_dir, iterations, 0.2))


def test_graph_jobs_return_no_rows_for_empty_tables(spark, empty_dir):
    assert collect_rows(network.card_testing_rings(spark, empty_dir)) == []
    assert collect_rows(network.merchant_risk_propagation(spark, empty_dir)) == []
