"""Tests for connected components, linked account detection and contiguous territories."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import event, make_df
from tests.compare import assert_same_rows
from trailmark.operators.areas import compute_explored_territories
from trailmark.operators.collusion import account_rings, find_co_travelling_accounts
from trailmark.operators.components import connected_components
from trailmark.schemas import (
    GAME_EVENTS,
    INT,
    LONG,
    SAVED_TILES,
    STRING,
    SUSPICIOUS_EVENT,
    build_struct,
)

EDGE_SCHEMA = build_struct(a=STRING, b=STRING)
VISIT_SCHEMA = build_struct(
    user_id=STRING, tile_x=INT, tile_y=INT, tile_z=INT, timestamp=LONG
)


def expected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node: dict[str, frozenset] = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def make_random_edges() -> list[tuple]:
    rng = random.Random(3)
    return [(str(rng.randrange(700)), str(rng.randrange(700))) for _ in range(450)] + [
        ("", "😀"),
        ("loop", "loop"),
    ]


def make_shuffled_chain() -> list[tuple]:
    nodes = [str(node_id) for node_id in random.Random(4).sample(range(600), 600)]
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "edges",
    [
        make_random_edges(),
        make_shuffled_chain(),
        [("hub", str(leaf)) for leaf in range(500)],
        [],
    ],
    ids=["random", "chain", "star", "empty"],
)
def test_connected_components_match_reference_implementation(cramped, edges):
    components_df = (
        connected_components(make_df(cramped, EDGE_SCHEMA, edges))
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    components = components_df.collect()
    assert {frozenset(nodes) for _, nodes in components} == expected_components(edges)
    assert all(
        label in nodes and len(set(nodes)) == len(nodes) for label, nodes in components
    )


def test_account_rings_are_transitive_and_ignore_placeholder_ids(spark):
    links = [
        ("a", "1"),
        ("b", "1"),
        ("b", "2"),
        ("c", "2"),
        ("c", "3"),
        ("1", "a"),
        ("anonymous", "3"),
        ("anonymous", "9"),
    ]
    links += [("x", "9"), ("x", "unknown"), ("a", "unknown"), ("x", ""), ("b", "")]
    rows = [
        event(i, user_id=user, device_info={"device_id": device})
        for i, (user, device) in enumerate(links)
    ]
    rows.append(event(99, user_id="c", device_info=None, event_type=SUSPICIOUS_EVENT))
    assert_same_rows(
        account_rings(make_df(spark, GAME_EVENTS, rows)),
        [(user, "a", 3, 3, 1) for user in "abc"],
    )


def test_territories_group_edge_adjacent_tiles_per_user_and_zoom(spark):
    tiles = [
        ("ann", 0, 1, 17),
        ("ann", 1, 1, 17),
        ("ann", 1, 0, 17),
        ("ann", 2, 2, 17),
        ("ann", 1, 2, 15),
        ("bob", 1, 2, 17),
    ]
    assert_same_rows(
        compute_explored_territories(make_df(spark, SAVED_TILES, tiles * 2)),
        [
            ("ann", 17, 0, 1, 3, 1, 0, 1),
            ("ann", 17, 2, 2, 1, 2, 2, 2),
            ("ann", 15, 1, 2, 1, 1, 2, 2),
            ("bob", 17, 1, 2, 1, 1, 2, 2),
        ],
    )


@pytest.mark.parametrize("min_tiles", [1, 3])
def test_co_travelling_accounts_match_brute_force_comparison(spark, min_tiles):
    rng = random.Random(5)
    visits = [
        (
            f"u{rng.randrange(40)}",
            int(rng.expovariate(0.3)),
            0,
            17,
            rng.randrange(-60_000, 180_000),
        )
        for _ in range(500)
    ]
    slots_by_user: dict[str, set] = {}
    for user, tile, _, _, time in visits:
        slots_by_user.setdefault(user, set()).add((tile, time // 60_000 * 60_000))
    expected = [
        (
            user_a,
            user_b,
            len(shared_slots),
            tile_count,
            min(minute for _, minute in shared_slots),
        )
        for user_a in slots_by_user
        for user_b in slots_by_user
        if user_a < user_b
        and (shared_slots := slots_by_user[user_a] & slots_by_user[user_b])
        and (tile_count := len(dict(shared_slots))) >= min_tiles
    ]
    assert expected
    assert_same_rows(
        find_co_travelling_accounts(
            make_df(spark, VISIT_SCHEMA, visits), min_tiles, block_users=4
        ),
        expected,
    )


def test_skewed_tiles_are_counted_without_generating_all_pairs(spark):
    skewed_visits_df = spark.range(200_000).selectExpr(
        "string(id div 2) AS user_id",
        "int(id % 2) AS tile_x",
        "0 AS tile_y",
        "17 AS tile_z",
        "0L AS timestamp",
    )
    pair_visits_df = make_df(
        spark, VISIT_SCHEMA, [("1", 5, 0, 17, 60_000), ("2", 5, 0, 17, 60_001)]
    )
    assert_same_rows(
        find_co_travelling_accounts(skewed_visits_df.union(pair_visits_df)),
        [("1", "2", 3, 3, 0)],
    )
