"""Tests for the disk-backed priority queue, induced suffix sorting, and exact substring deduplication."""

import heapq
import random
import tracemalloc
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billweave.llm.induced_sorting import sorted_suffixes
from billweave.llm.spill import DiskQueue
from billweave.llm.suffix_dedup import ShardingConfig, remove_repeated_strings
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows

FRAGMENTS = [b"a", b"b", b"\0", b"\xff", b"aaaa", b"abaab", b"banana"]


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if substring_counts[text[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = True
        deduplicated = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        num_spans = sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        )
        results.append(
            (doc_id, len(text), len(text) - len(deduplicated), num_spans, deduplicated)
        )
    return results


def removed(spark, rows: list[tuple], *options):
    result_df = remove_repeated_strings(documents(spark, rows), *options)
    return result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")


def test_disk_queue_preserves_heap_order_when_spilling():
    rng, queue, heap = random.Random(0), DiskQueue(memory_bytes=256), []
    for keys in np.random.default_rng(0).permutation(6000).reshape(-1, 20):
        queue.push(np.column_stack([keys, -keys]))
        heap = list(heapq.merge(heap, sorted(keys.tolist())))
        smallest = queue.peek()[: rng.randrange(15)]
        queue.pop(len(smallest))
        assert smallest.tolist() == [[key, -key] for key in heap[: len(smallest)]]
        del heap[: len(smallest)]
    assert np.concatenate(list(queue.drain()))[:, 0].tolist() == heap


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40), st.integers(3, 11))
def test_suffix_and_lcp_arrays_match_naive_sort(parts, memory_bits):
    text = b"".join(parts)
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    lcp = [
        len(commonprefix([text[prev:], text[pos:]]))
        for prev, pos in zip([len(text), *suffix_array], suffix_array)
    ]
    blocks = sorted_suffixes(np.frombuffer(text, np.uint8), 256, 1 << memory_bits)
    assert [pair for block in blocks for pair in zip(*block)] == list(
        zip(suffix_array, lcp)
    )


def test_suffix_sort_peak_memory_is_well_below_output_size():
    text = np.frombuffer(generate_text(1, 60).encode() * 700, np.uint8)
    tracemalloc.start()
    result_bytes = sum(
        positions.nbytes + lcp.nbytes
        for positions, lcp in sorted_suffixes(text, 256, 1 << 14)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert result_bytes == 16 * len(text) > 4 * peak_bytes


def test_dedup_matches_brute_force_on_duplicates_and_edge_cases(spark):
    passage = generate_text(1, 200)
    base_text = generate_text(2, 400)
    rows = [
        (
            n,
            generate_text(10 + n, 30 * n)
            + passage[: 396 + n]
            + str(n)
            + generate_text(30 + n, 40),
        )
        for n in range(8)
    ]
    rows += [
        (10, base_text),
        (11, base_text[:900] + "é" + base_text[900:]),
        (12, "x" * 401),
        (13, "y" * 400),
        (14, "né" * 900),
    ]
    # A substring split across adjacent documents must not count as a match.
    rows += [
        (15, generate_text(3, 99)[:500]),
        (16, generate_text(3, 99)[:250]),
        (17, generate_text(3, 99)[250:500]),
        *make_edge_case_rows(),
    ]
    rows.append((18, dict(rows)[905][65_000:66_500]))
    assert_rows(removed(spark, rows), brute_force_dedup(rows, 400))


def test_splitting_skewed_cores_preserves_all_matches(spark, as_if_large):
    rng = random.Random(5)
    contexts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(300)]
    rows = [
        (n, contexts[n] + "a passage that is everywhere" + contexts[-n])
        for n in range(150)
    ]
    config = ShardingConfig(
        reach=16, shard_bytes=2000, max_variants=20, memory_bytes=1024
    )
    assert_rows(removed(spark, rows, 38, config), brute_force_dedup(rows, 38))


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, []).collect() == []


def test_rejects_min_bytes_below_anchor_length(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        removed(spark, [], 7)
