"""Tests for counting quotient filters and the exact deduplication built on them."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from billweave.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    exact_duplicates,
)
from billweave.llm.jobs import exact_duplicate_groups
from billweave.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import documents, id_order, make_edge_case_rows
from tests.support import assert_rows


def build_quotient_filter(counts: dict[int, int], bits: int) -> QuotientFilter:
    return QuotientFilter.of(
        *np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T, bits
    )


@settings(deadline=None, database=None, max_examples=60)
@given(st.data(), st.sampled_from([2, 5, 9, 62]))
def test_filter_merge_is_lossless_for_any_size(data, bits):
    counts = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 10**12),
        max_size=60,
    )
    parts = data.draw(st.lists(counts, min_size=1, max_size=4))
    fingerprints, totals = QuotientFilter.merge(
        [build_quotient_filter(part, bits) for part in parts], bits
    ).items()
    assert list(zip(fingerprints, totals)) == sorted(
        sum(map(Counter, parts), Counter()).items()
    )


def test_filter_is_smaller_than_raw_fingerprints():
    qf = build_quotient_filter(
        dict.fromkeys(
            np.random.default_rng(0).integers(2**26, size=60_000).tolist(), 1
        ),
        26,
    )
    assert 8 * (len(qf.slots) + 3 * len(qf.occupied)) < 15 * 60_000


def test_groups_match_brute_force_with_fingerprint_collisions(spark, as_if_large):
    rows = [(n, f"text {n % 150}" + " " * (n % 4)) for n in range(200)] + [
        (n, "hot") for n in range(200, 400)
    ]
    rows += [(400, "a\xa0b"), (401, "ab"), (402, "AB"), *make_edge_case_rows()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), id_order(doc_id), doc_id)
        )
    expected = [
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            sha256(normalised.encode()).hexdigest(),
        )
        for normalised, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    ]
    assert_rows(
        [
            row[:5]
            for row in exact_duplicates(documents(spark, rows), spare_bits=0).collect()
        ],
        expected,
    )


def test_drops_duplicates_and_preserves_columns(spark):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (0, "ab"), (1, "other"), (None, "alone")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, "a b", "extra"), (1, "other", "extra"), (None, "alone", "extra")]
    assert_rows(deduped_df.select("doc_id", "text", "row"), expected)


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        assert_rows(
            exact_duplicate_groups(spark, medium_dir),
            conn.sql(EXACT_DUPLICATES_SQL).fetchall(),
        )


def test_empty_input(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
