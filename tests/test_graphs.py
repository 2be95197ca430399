"""Test hierarchy resolution, connected components and fuzzy matching against brute-force references."""

import itertools
import random

import pytest

from clinlake.operators.components import connected_components
from clinlake.operators.hierarchy import resolve_hierarchy
from clinlake.operators.similarity import find_pairs_within_one_edit
from tests.comparing import rows


def generate_parent_graph():
    """Return a child-to-parent mapping with shuffled node IDs.

    Includes a deep chain, a high fan-out node, cycles with and without attached chains, and random edges.
    """
    rng = random.Random(5)
    parents = {node: node - 1 for node in range(70)} | {
        node: 69 for node in range(70, 200)
    }
    for start, cycle_length, tail_length in [
        (200, 1, 0),
        (210, 2, 0),
        (220, 8, 21),
        (260, 13, 2),
    ]:
        parents |= {
            node: node - 1 for node in range(start, start + cycle_length + tail_length)
        } | {start: start + cycle_length - 1}
    parents |= {node: rng.choice([None, *range(300, 360)]) for node in range(300, 360)}
    shuffled_ids = dict(zip(range(-1, 360), rng.sample(range(361), 361)))
    return {
        shuffled_ids[node]: shuffled_ids.get(parent) for node, parent in parents.items()
    }


def test_resolve_hierarchy_matches_reference(either_session):
    parents = generate_parent_graph()
    valid_parents = {
        node: parent
        for node, parent in parents.items()
        if parent in parents and parent != node
    }
    paths = {}
    for node in parents:
        path = [node]
        while path[-1] in valid_parents and valid_parents[path[-1]] not in path:
            path.append(valid_parents[path[-1]])
        paths[node] = path

    df = either_session.createDataFrame(
        [(n, p, n) for n, p in parents.items()], "id long, boss long, weight long"
    )
    hierarchy = resolve_hierarchy(df, "id", "boss", ["weight"])
    assert rows(hierarchy.rooted) == sorted(
        (n, p[-1], len(p) - 1) for n, p in paths.items() if p[-1] not in valid_parents
    )
    expected_unrooted = [
        (node, valid_parents[path[-1]] == node)
        for node, path in paths.items()
        if path[-1] in valid_parents
    ]
    assert rows(hierarchy.trapped, "node", "on_cycle") == sorted(expected_unrooted)
    descendant_totals = [
        (parent, sum(node for node, path in paths.items() if parent in path[1:]))
        for parent in set(valid_parents.values())
    ]
    assert rows(hierarchy.totals_below()) == sorted(descendant_totals)
    assert len(hierarchy.passes) <= 9


def test_connected_components_match_reference(either_session):
    rng = random.Random(6)
    chain = rng.sample(range(150), 150)
    edges = [
        *itertools.pairwise(chain),
        *[(299, leaf) for leaf in range(200, 299)],
        (7, 7),
        (999, 999),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(400, 500)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    actual = connected_components(
        either_session.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert rows(actual) == sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )


def test_empty_graphs(spark):
    empty_df = spark.createDataFrame([], "a int, b int")
    assert connected_components(empty_df, "a", "b").isEmpty()
    assert resolve_hierarchy(empty_df, "a", "b").rooted.isEmpty()


def reference_edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    substitution_cost = reference_edit_distance(left[1:], right[1:]) + (
        left[0] != right[0]
    )
    return min(
        substitution_cost,
        reference_edit_distance(left[1:], right) + 1,
        reference_edit_distance(left, right[1:]) + 1,
    )


@pytest.mark.parametrize("lot_size", [2, 1_000])
def test_finds_all_pairs_within_one_edit(strained, lot_size):
    rng = random.Random(7)
    names = ["ab"] * 30 + [
        "".join(rng.choices("ab𝒳", k=rng.randrange(1, 5))) for _ in range(90)
    ]
    people = [
        (person_id, rng.choice("xy"), name) for person_id, name in enumerate(names)
    ]
    expected = [
        (a[0], b[0], distance)
        for a, b in itertools.combinations(people, 2)
        if a[1] == b[1] and (distance := reference_edit_distance(a[2], b[2])) <= 1
    ]
    df = strained.createDataFrame(
        [*people, (-1, None, "ab"), (-2, "x", None)], "id int, city string, name string"
    )
    assert (
        rows(find_pairs_within_one_edit(df, "id", "city", "name", lot_size)) == expected
    )
