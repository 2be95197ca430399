import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from clinlake.llm import queries
from clinlake.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_near_duplicates,
    build_similarity_edges,
)
from tests.comparing import sort_rows, rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)) or "0",
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= distance
    ]


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    components = find_connected_components(fingerprints, edges)
    expected = sort_rows(
        (
            doc,
            f"{fingerprints[doc]:016x}",
            min(components[doc]),
            doc == min(components[doc]),
        )
        for doc in fingerprints
    )
    assert rows(queries.simhash_near_dedup(spark, sample_dir)) == expected


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**9, 10**11])
def test_four_bit_flips_leave_at_least_one_mask_unaffected(fingerprints):
    masks = block_masks(fingerprints, 4)
    rng = Random(0)
    for _ in range(2_000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped for mask in masks)


@pytest.mark.parametrize("distance", [2, 4])
def test_dense_cluster_components_are_exact_without_emitting_all_pairs(spark, distance):
    rng = Random(1)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(14), rng.randint(0, 7))) - 2**63
        for _ in range(700)
    }
    chain = {(1 << 4 * steps) - 1 for steps in range(16)}
    fingerprints = sorted(
        dense_cluster | chain | {rng.getrandbits(63) for _ in range(100)}
    )
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = rows(build_similarity_edges(df, distance, cell_size=32))
    pairs = find_pairs_within_distance(fingerprints, distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 2


def test_handles_edge_case_rows(either_session):
    actual = find_near_duplicates(
        with_conflicting_columns(create_documents_df(either_session, EDGE_CASE_ROWS))
    )
    actual = [
        (doc, value & UINT64_MASK, group_id)
        for doc, value, group_id in rows(actual, *actual.columns[:3])
    ]
    canonical_ids = {
        reference_fingerprint(None): 900,
        reference_fingerprint(generate_text(907)): 907,
    }
    fingerprints = [
        (doc, reference_fingerprint(text)) for doc, text, _ in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(
        (doc, value, canonical_ids.get(value, doc)) for doc, value in fingerprints
    )


def test_keeps_one_document_per_duplicate_group(spark):
    original = generate_text(1, 3_000)
    near_duplicates = [
        (3, original),
        (1, original + " more"),
        (2, "Before " + original),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*near_duplicates, *EDGE_CASE_ROWS])
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [doc for (doc,) in rows(deduped, "doc_id")] == [
        None,
        1,
        900,
        903,
        904,
        905,
        906,
        907,
        908,
        908,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
