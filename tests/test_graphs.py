"""Tests for graph operators against brute force, on worst-case graphs for naive iteration."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise, permutations

from ledgerwatch.operators import paths
from ledgerwatch.operators.components import connected_components
from ledgerwatch.operators.cycles import find_directed_triangles
from ledgerwatch.operators.propagation import propagate_risk
from ledgerwatch.sources.staging import stage
from tests.compare import assert_same_rows, collect_rows


def make_edges_df(spark, links):
    return stage(spark.createDataFrame(links, "payer long, payee long"))


def test_connected_components_on_long_chain_star_and_pairs(spark):
    chain = random.Random(1).sample(range(-300, 300), 600)
    star = [(1000, spoke) for spoke in range(1001, 1200)]
    pairs = [(2000 + 2 * i, 2001 + 2 * i) for i in range(30)]
    edges = [*pairwise(chain), *star, *star, *pairs, (3000, 3000)]

    members = defaultdict(set)
    labels = connected_components(make_edges_df(spark, edges))
    for account, component in collect_rows(labels):
        members[component].add(account)

    expected = [chain, range(1000, 1200), *pairs, [3000]]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))
    assert all(component in accounts for component, accounts in members.items())


def nearest_by_relaxation(links, targets):
    nearest = {target: (0, target) for target in targets}
    for _ in links:
        for payer, payee in links:
            if payee in nearest:
                candidate = (nearest[payee][0] + 1, nearest[payee][1])
                nearest[payer] = min(nearest.get(payer, candidate), candidate)
    return [(account, target, hops) for account, (hops, target) in nearest.items()]


def test_finds_nearest_targets_along_long_chains(spark):
    rng = random.Random(2)
    random_edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(330)]
    chains = ([*range(end * 1000, end * 1000 + 60), end] for end in (1, 2, 3))
    chain_edges = [edge for chain in chains for edge in pairwise(chain)]
    unreachable = [(9001, 9002), (9002, 9001)]
    edges = [*random_edges, *chain_edges, *unreachable]
    targets = [1, 2, 3, 8000]

    targets_df = spark.createDataFrame(
        [(target,) for target in targets], "account_id long"
    )
    actual = paths.find_nearest_targets(make_edges_df(spark, edges), targets_df)
    assert_same_rows(actual, nearest_by_relaxation(edges, targets))


def test_finds_directed_triangles_around_a_hub(spark):
    rng = random.Random(4)
    hub_edges = [edge for spoke in range(30) for edge in ((15, spoke), (spoke, 15))]
    random_edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(150)]
    txn_counts = {
        edge: rng.randint(1, 9)
        for edge in [*hub_edges, *random_edges]
        if edge[0] != edge[1]
    }
    edges_df = spark.createDataFrame(
        [(*edge, count, Decimal(-count)) for edge, count in txn_counts.items()],
        "payer long, payee long, txn_count long, total_amount decimal(22,2)",
    )

    expected = []
    for a, b, c in permutations(range(30), 3):
        edge_weights = [txn_counts.get(edge) for edge in ((a, b), (b, c), (c, a))]
        if a < min(b, c) and all(edge_weights):
            expected.append((a, b, c, sum(edge_weights), -sum(edge_weights)))
    assert_same_rows(find_directed_triangles(edges_df), expected)


def test_dangling_node_risk_is_redistributed_to_sources(spark):
    edges_df = spark.createDataFrame(
        [(1, 2, 3.0), (1, 3, 1.0)], ["payer", "payee", "weight"]
    )
    sources_df = spark.createDataFrame([(1, 7)], "account_id long, weight long")
    # After one iteration the scores are 1/2, 3/8 and 1/8; the last two then flow back to account 1.
    expected = [(1, 0.75), (2, 0.1875), (3, 0.0625)]
    assert_same_rows(
        propagate_risk(edges_df, sources_df, iterations=2, damping=0.5), expected
    )
