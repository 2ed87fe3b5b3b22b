"""Deployment detection and outage spread on graphs with long chains and high-degree hubs."""

import math
from collections import defaultdict
from random import Random

from tallyfleet.operators import graph, topology
from tallyfleet.plans import AS_OF
from tests.compare import assert_rows
from tests.made_up import at, make_df, points


def mapping(spark, pairs):
    return make_df(
        spark,
        "instance_mapping",
        [(f"{instance}@{node}", instance, node) for instance, node in pairs],
    )


def make_chain_edges(nodes):
    return [
        (f"link {left}", node)
        for left, right in zip(nodes, nodes[1:])
        for node in (left, right)
    ]


def test_long_chain_and_hub_each_form_one_deployment(spark):
    chain_nodes = [f"c{n:03}" for n in Random(1).sample(range(600), 600)]
    spokes = [f"s{n:03}" for n in range(500)]
    pairs = [
        *make_chain_edges(chain_nodes),
        *[("hub", node) for node in spokes],
        ("c000", "lone"),
        ("s000", "lone"),
    ]
    expected = [(node, "c000", 600, 599) for node in chain_nodes] + [
        (node, "s000", 500, 1) for node in spokes
    ]
    assert_rows(
        topology.find_deployments(mapping(spark, pairs)),
        [*expected, ("lone", "lone", 1, 2)],
    )


def test_hop_count_is_unbounded_and_ties_resolve_to_smallest_source(spark):
    nodes = [f"n{n:02}" for n in range(30, -1, -1)]
    heartbeat_ages = {
        "n30": 60,
        "n00": 86399.9,
        "n05": 59.9,
        "n20": 86400,
        "unmapped": 100,
    }
    heartbeats = points(
        *[
            {"measurement": "node", "node_ip": node, "ingest_time": at(-age)}
            for node, age in heartbeat_ages.items()
        ]
    )
    spread = topology.compute_outage_spread(
        mapping(spark, [*make_chain_edges(nodes), ("own", "lone")]),
        make_df(spark, "points", heartbeats),
        AS_OF,
    )
    expected = [
        (f"n{n:02}", min(n, 30 - n), "n00" if n <= 15 else "n30") for n in range(31)
    ]
    assert_rows(spread, [*expected, ("lone", None, None)])


def breadth_first(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited, frontier = {}, {source: (0, source) for source in sources}
    while frontier:
        visited |= frontier
        candidates = [
            (source, hops, neighbour)
            for vertex, (hops, source) in frontier.items()
            for neighbour in neighbours[vertex]
        ]
        frontier = {
            neighbour: (hops + 1, source)
            for source, hops, neighbour in sorted(candidates, reverse=True)
            if neighbour not in visited
        }
    return [(vertex, *label) for vertex, label in visited.items()]


def test_long_chain_with_hub_converges_in_logarithmic_steps(spark, monkeypatch):
    rng = Random(2)
    edges = [(vertex, vertex + 1) for vertex in range(4000)] + [
        (0, -spoke) for spoke in range(1, 500)
    ]
    edges += [
        (vertex, vertex + step)
        for vertex in range(10_000, 11_000)
        for step in (1, rng.randint(2, 3))
    ]
    sources = [-7, -3, 10_200, 10_600]
    relax_calls = []
    original_relax = graph._relaxed
    monkeypatch.setattr(
        graph, "_relaxed", lambda *dfs: relax_calls.append(1) or original_relax(*dfs)
    )
    sources_df = make_df(spark, "vertex INT", [(source,) for source in sources])
    assert_rows(
        graph.find_nearest_sources(make_df(spark, "a INT, b INT", edges), sources_df),
        breadth_first(edges, sources),
    )
    # Each distance doubling takes two relaxation steps to expand, plus one to fill in vertices the shortcuts skipped.
    assert len(relax_calls) <= 3 * math.log2(4000)


def test_replicated_tiers_converge_in_logarithmic_steps(spark, monkeypatch):
    nodes = {
        (tier, replica): f"n{tier:03}.{replica}"
        for tier in range(200)
        for replica in range(9)
    }
    pairs = [
        (f"{kind} {tier + offset}", node)
        for (tier, _), node in nodes.items()
        for offset in (0, 1)
        for kind in "abc"
    ]
    heartbeats = points(
        *[
            {
                "measurement": "node",
                "node_ip": nodes[0, replica],
                "ingest_time": at(-100),
            }
            for replica in (4, 6)
        ]
    )
    relax_calls, original_relax = [], graph._relaxed
    monkeypatch.setattr(
        graph, "_relaxed", lambda *dfs: relax_calls.append(1) or original_relax(*dfs)
    )
    spread = topology.compute_outage_spread(
        mapping(spark, pairs), make_df(spark, "points", heartbeats), AS_OF
    )
    expected = {node: (max(tier, 1), "n000.4") for (tier, _), node in nodes.items()}
    expected |= {node: (0, node) for node in ("n000.4", "n000.6")}
    assert_rows(spread, [(node, *label) for node, label in expected.items()])
    assert len(relax_calls) <= 3 * math.log2(400)
