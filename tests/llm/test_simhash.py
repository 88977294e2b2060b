"""Tests for SimHash fingerprints, pigeonhole search and near-duplicate grouping."""

import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from billweave.llm import simhash
from billweave.llm.pigeonhole import (
    SearchConfig,
    allocate_thresholds,
    group_bits,
    hamming_links,
)
from billweave.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.corpus import documents, id_order, make_edge_case_rows, generate_text
from tests.support import assert_rows, create_df


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in product(fingerprints, repeat=2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprint_is_independent_of_slice_size(monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_BYTES", 3)
    for text in ["", "  ", "One", " alpha      beta ", "a b c", generate_text(1, 300)]:
        assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, [17, 40, 63]] = bits[:, [2]]
    parts = group_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(parts, [])) == list(range(64))
    assert any({2, 17, 40, 63} <= set(part) for part in parts)


@pytest.mark.parametrize("parts", [1, 2, 4])
def test_threshold_allocation_minimizes_cost(parts):
    costs = np.random.default_rng(parts).random((parts, 5, 30)).cumsum(axis=1)
    candidates = [
        choice
        for choice in product(range(-1, 4), repeat=parts)
        if sum(choice) == 3 - parts + 1
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            candidates,
            key=lambda choice: costs[range(parts), np.add(choice, 1), i].sum(),
        )


@pytest.mark.parametrize(
    ("distance", "search"),
    [(2, SearchConfig(max_cell=150)), (3, SearchConfig(parts=2))],
)
def test_hamming_link_components_match_brute_force(spark, distance, search):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(1000)
    ]
    # Skew the data so that most fingerprints cluster around one centre.
    nodes = {
        (rng.choice(centres[:1] * 70 + centres) ^ mask) - 2**63 for mask in flip_masks
    }
    edges = hamming_links(
        create_df(spark, "fingerprint bigint", zip(nodes)), distance, search
    ).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, find_close_pairs(nodes, distance)
    )


def test_groups_match_brute_force_for_near_duplicates_and_edge_cases(
    spark, as_if_large
):
    rows = [
        (n, generate_text(n % 5, 600).upper() + " " + generate_text(n + 10, n // 3))
        for n in range(40)
    ] + make_edge_case_rows(5000)
    hashes = [reference_fingerprint(text) for _, text in rows]
    groups = reference_components(hashes, find_close_pairs(hashes, 2))
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (row[0] for row, other in zip(rows, hashes) if other in groups[fp]),
                key=id_order,
            ),
        )
        for (doc_id, _), fp in zip(rows, hashes)
    ]
    assert max(map(len, groups.values())) > 2
    assert_rows(
        near_duplicates(documents(spark, rows)).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )


def test_keeps_one_document_per_group(spark):
    duplicates = [(3, "A b c d"), (2, "a b  c d"), (2, "a b  c d")]
    docs = documents(spark, [*duplicates, (2, "something else"), (5, None), (4, "")])
    assert_rows(
        drop_near_duplicates(docs).select("doc_id", "text"),
        [(2, "a b  c d"), (2, "something else"), (4, "")],
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
