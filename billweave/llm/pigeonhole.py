"""Hamming-distance similarity search over 64-bit fingerprints using the generalised pigeonhole principle.

Based on Qin et al., "GPH: similarity search in Hamming space" (2018). Split the bits into m parts and
assign each a threshold of at least -1, so that the thresholds sum to ``distance - m + 1``. Two fingerprints
within ``distance`` are then within the threshold on at least one part. Each fingerprint uses the thresholds
with the fewest estimated candidates, skipping parts where its value is common, and probes those index *cells*.
A cell is a bucket keyed by a bit ``mask`` and the masked ``value``; its candidates are verified on all 64 bits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, some

from billweave.llm.batches import Batches, map_batches, sum_vectors
from billweave.llm.corpus import store
from billweave.operators.joins import join_skewed, union_all
from billweave.sources.scratch import discard, materialize_counted

_CELL_KEY = ["mask", "value"]
_ENTRIES_SCHEMA = (
    "mask bigint, value bigint, fingerprint bigint, indexed boolean, probing boolean"
)

# Maximum number of bits covered by one histogram.
_HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 32


@dataclass(frozen=True)
class SearchConfig:
    """Performance settings for the search. They do not affect the result.

    ``parts`` defaults to a value chosen from the fingerprint count. A cell with more than
    ``max_cell`` entries is split on the bits outside its mask.
    """

    parts: int | None = None
    max_cell: int = 2048


def hamming_links(
    fingerprints: DataFrame, distance: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) connecting distinct fingerprints that are within ``distance``.

    Each task emits only a spanning forest of its verified pairs, which preserves the connected components.
    """
    count = fingerprints.count()
    cooccurrences = sum_vectors(
        fingerprints, _count_bit_cooccurrences, 64 * 64
    ).reshape(64, 64)
    parts = group_bits(
        cooccurrences, count, config.parts or _choose_part_count(count, distance)
    )
    groups = [group for part in parts for group in _histogram_groups(part)]
    histograms = sum_vectors(
        fingerprints,
        partial(_histograms, groups=groups),
        len(groups) << _HISTOGRAM_BITS,
    )
    distance_distributions = {
        group: _shares_by_distance(histogram / max(count, 1), len(group), distance)
        for group, histogram in zip(groups, histograms.reshape(len(groups), -1))
    }
    cost_model = {"parts": parts, "nearby": distance_distributions, "count": count}
    entries = map_batches(
        fingerprints, _index_and_probe, _ENTRIES_SCHEMA, distance=distance, **cost_model
    )
    cells = (
        union_all(_split_oversized_cells(entries, distance, config.max_cell))
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY)
    )
    return map_batches(
        cells, _verify_cells, "node bigint, neighbour bigint", distance=distance
    )


def group_bits(cooccurrences: np.ndarray, count: int, parts: int) -> list[list[int]]:
    """Split the bits into evenly sized parts, greedily adding the most correlated bit to each part.

    ``cooccurrences[i, j]`` is the number of fingerprints, out of ``count``, with both bits i and j set.
    """
    frequencies = cooccurrences / max(count, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance) / np.outer(stddevs, stddevs)
    unassigned, groups = list(range(64)), []
    for size in map(len, np.array_split(unassigned, parts)):
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds[part, fingerprint], given costs[part, threshold + 1, fingerprint].

    Uses dynamic programming over the parts: a part with threshold t uses t + 1 of ``distance + 1`` units.
    """
    parts, num_options, num_fingerprints = costs.shape
    min_costs, choices = costs[0], np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(num_options)[:, None]
    for part in range(1, parts):
        allocation_costs = [
            costs[part, : units + 1] + min_costs[units::-1]
            for units in range(num_options)
        ]
        choices[part] = [cost.argmin(axis=0) for cost in allocation_costs]
        min_costs = np.array([cost.min(axis=0) for cost in allocation_costs])
    thresholds = np.zeros((parts, num_fingerprints), np.int64)
    remaining_units = np.full(num_fingerprints, num_options - 1)
    for part in reversed(range(parts)):
        thresholds[part] = (
            choices[part, remaining_units, np.arange(num_fingerprints)] - 1
        )
        remaining_units -= thresholds[part] + 1
    return thresholds


def _choose_part_count(count: int, distance: int) -> int:
    """Choose the part count with the lowest estimated cost.

    Fewer, wider parts need more probes but yield fewer false positives, which pays off with billions of fingerprints.
    """

    def estimate_cost(parts: int) -> float:
        probes = np.cumsum(
            [
                0,
                *[
                    math.comb(64 // parts, num_flips)
                    for num_flips in range(distance + 1)
                ],
            ]
        )
        costs = probes * (_PROBE_COST + count / 2 ** (64 // parts))
        return costs[
            allocate_thresholds(np.tile(costs[:, None], (parts, 1, 1))) + 1
        ].sum()

    return min(range(1, distance + 2), key=estimate_cost)


def _count_bit_cooccurrences(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        bits = (batch["fingerprint"].to_numpy()[:, None] >> np.arange(64) & 1).astype(
            np.float64
        )
        yield (bits.T @ bits).astype(np.int64).ravel()


def _histogram_groups(part: list[int]) -> list[tuple[int, ...]]:
    return [
        tuple(group.tolist())
        for group in np.array_split(part, math.ceil(len(part) / _HISTOGRAM_BITS))
    ]


def _histograms(
    batches: Batches, groups: list[tuple[int, ...]]
) -> Iterator[np.ndarray]:
    for batch in batches:
        values = [
            _extract_bits(batch["fingerprint"].to_numpy(), group) for group in groups
        ]
        yield np.concatenate(
            [np.bincount(value, minlength=1 << _HISTOGRAM_BITS) for value in values]
        )


def _shares_by_distance(
    frequencies: np.ndarray, bits: int, distance: int
) -> np.ndarray:
    """Return the fraction of fingerprints differing from each value in exactly d histogram bits, indexed [d, value]."""
    values = np.arange(1 << bits)[:, None]
    return np.array(
        [
            frequencies[values ^ _flip_masks(range(bits), num_flips)].sum(axis=1)
            for num_flips in range(distance + 1)
        ]
    )


def _estimated_costs(
    fingerprints: np.ndarray, part: list[int], nearby: dict, count: int, distance: int
) -> np.ndarray:
    """Estimate a part's probe and verification costs[threshold + 1, fingerprint], assuming independent histograms."""
    distribution = np.eye(distance + 1, 1)
    for group in _histogram_groups(part):
        group_distribution = nearby[group][:, _extract_bits(fingerprints, group)]
        distribution = np.array(
            [
                (distribution[: total + 1] * group_distribution[total::-1]).sum(axis=0)
                for total in range(distance + 1)
            ]
        )
    probes = np.array(
        [[math.comb(len(part), num_flips)] for num_flips in range(distance + 1)]
    )
    return np.cumsum(
        [np.zeros(len(fingerprints)), *(_PROBE_COST * probes + count * distribution)],
        axis=0,
    )


def _index_and_probe(
    batches: Batches, parts: list[list[int]], nearby: dict, count: int, distance: int
) -> Batches:
    """Emit index and probe entries for each fingerprint and part. The index entry doubles as the exact-match probe."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        costs = np.array(
            [
                _estimated_costs(fingerprints, part, nearby, count, distance)
                for part in parts
            ]
        )
        for part, thresholds in zip(parts, allocate_thresholds(costs)):
            mask = _bit_mask(part)
            yield _build_entry_batch(
                mask, fingerprints & mask, fingerprints, True, thresholds >= 0
            )
            for num_flips in range(1, thresholds.max(initial=0) + 1):
                probe_fingerprints = fingerprints[thresholds >= num_flips]
                for flip_mask in _flip_masks(part, num_flips):
                    yield _build_entry_batch(
                        mask,
                        (probe_fingerprints ^ flip_mask) & mask,
                        probe_fingerprints,
                        False,
                        True,
                    )


def _split_oversized_cells(
    entries: DataFrame, distance: int, max_cell: int
) -> Iterator[DataFrame]:
    """Split oversized cells until none remain, yielding the entries of cells that can contain a candidate pair."""
    oversized_count = True
    while oversized_count:
        entries = store(entries)
        has_index_and_probe = some("indexed") & some("probing")
        cell_sizes = entries.groupBy(*_CELL_KEY).agg(
            F.count("*").alias("size"), has_index_and_probe.alias("met")
        )
        # Stop splitting once at most `distance` bits are unmasked: the cell only holds the probes of a few fingerprints.
        is_oversized = (col("size") > max_cell) & (bit_count("mask") < 64 - distance)
        candidate_cells = cell_sizes.filter("met AND size > 1").select(
            *_CELL_KEY, is_oversized.alias("crowded")
        )
        flagged_entries, oversized_count = materialize_counted(
            join_skewed(entries, candidate_cells, _CELL_KEY), col("crowded")
        )
        discard(entries)
        yield flagged_entries.filter("NOT crowded").drop("crowded")
        entries = map_batches(
            flagged_entries.filter("crowded"),
            _split_cells,
            _ENTRIES_SCHEMA,
            distance=distance,
        )


def _split_cells(batches: Batches, distance: int) -> Batches:
    """Split cells on ``distance + 1`` slices of their unmasked bits; a matching pair must agree on at least one slice."""
    for batch in batches:
        masks, *columns = _entries_to_numpy(batch)
        for mask in np.unique(masks):
            values, fingerprints, indexed, probing = [
                column[masks == mask] for column in columns
            ]
            unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
            for slice_mask in map(
                _bit_mask, np.array_split(unmasked_bits, distance + 1)
            ):
                yield _build_entry_batch(
                    mask | slice_mask,
                    values | fingerprints & slice_mask,
                    fingerprints,
                    indexed,
                    probing,
                )


def _verify_cells(batches: Batches, distance: int) -> Batches:
    """Compare all entries within each cell at increasing offsets and emit a spanning forest of the matches."""
    for cell_ids, (_, _, fingerprints, indexed, probing) in _align_batches_to_cells(
        batches
    ):
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        positions = np.arange(len(cell_ids))
        cell_ends = cell_ids.searchsorted(cell_ids, "right")
        for offset in range(1, np.bincount(cell_ids).max()):
            positions = positions[positions + offset < cell_ends[positions]]
            similar = positions[
                np.bitwise_count(
                    (fingerprints[positions] ^ fingerprints[positions + offset]).view(
                        np.uint64
                    )
                )
                <= distance
            ]
            matches = similar[
                (
                    probing[similar] & indexed[similar + offset]
                    | indexed[similar] & probing[similar + offset]
                )
                == 1
            ]
            roots = _union_roots(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "neighbour": nodes[roots[is_non_root]]}
        )


def _align_batches_to_cells(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted entries so that no cell crosses a batch boundary, yielding (cell IDs, entries)."""
    pending = np.empty((5, 0), np.int64)
    for batch in batches:
        entries = np.concatenate([pending, _entries_to_numpy(batch)], axis=1)
        cell_ids = np.append(
            0, np.cumsum((entries[:2, 1:] != entries[:2, :-1]).any(axis=0))
        )
        last_cell_start = cell_ids.searchsorted(cell_ids[-1])
        pending = entries[:, last_cell_start:]
        if last_cell_start:
            yield cell_ids[:last_cell_start], entries[:, :last_cell_start]
    if pending.size:
        yield np.zeros(pending.shape[1], np.int64), pending


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given node pairs using union-find and return each node's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_entry_batch(
    mask: np.int64, values: np.ndarray, fingerprints: np.ndarray, indexed, probing
) -> pa.RecordBatch:
    size = len(values)
    columns = [
        np.full(size, mask),
        values,
        fingerprints,
        np.full(size, indexed, bool),
        np.full(size, probing, bool),
    ]
    return pa.record_batch(
        columns, names=[*_CELL_KEY, "fingerprint", "indexed", "probing"]
    )


def _entries_to_numpy(entries: pa.RecordBatch) -> np.ndarray:
    return np.array(
        [
            np.asarray(entries[name])
            for name in (*_CELL_KEY, "fingerprint", "indexed", "probing")
        ],
        np.int64,
    )


def _bit_mask(bits) -> np.int64:
    return np.bitwise_or.reduce(1 << np.array(bits, np.int64))


def _flip_masks(bits, num_flips: int) -> np.ndarray:
    return np.array(
        [_bit_mask(flipped_bits) for flipped_bits in combinations(bits, num_flips)],
        np.int64,
    )


def _extract_bits(fingerprints: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )
