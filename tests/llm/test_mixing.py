"""Tests for temperature-based sampling weights and source mixing."""

import math
from collections import Counter

import pytest

from billweave.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mixture,
    temperature_weights,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows, create_df

SOURCES = ["large"] * 16 + ["medium"] * 3 + [None]
ROWS = [(n, "word " * (n % 7), "en", SOURCES[n % 20]) for n in range(2000)]


def weights(spark, **config_kwargs) -> list:
    sources_df = create_df(spark, "source_tokens bigint", [(100,), (400,), (2500,)])
    return (
        temperature_weights(sources_df, MixtureConfig(**config_kwargs))
        .orderBy("source_tokens")
        .collect()
    )


def test_exponent_achieves_target_entropy(spark):
    sqrt_weights = [1 / 8, 2 / 8, 5 / 8]
    actual = weights(
        spark,
        target_entropy=-sum(weight * math.log2(weight) for weight in sqrt_weights),
    )
    assert actual[0].exponent == pytest.approx(0.5, abs=1e-5)
    assert [row.quota for row in actual] == pytest.approx([375, 750, 1875], rel=1e-4)


def test_max_epochs_limits_upsampling(spark):
    assert weights(spark, target_entropy=10, max_epochs=2)[0].quota == pytest.approx(
        200, rel=1e-4
    )
    assert [
        row.quota for row in weights(spark, target_entropy=10, budget_tokens=300)
    ] == pytest.approx([100] * 3)


def test_preserves_source_proportions_when_entropy_exceeds_target(spark):
    assert [row.quota for row in weights(spark, target_entropy=0.1)] == pytest.approx(
        [100, 400, 2500]
    )


def test_infeasible_token_budget_raises(spark):
    with pytest.raises(ValueError, match="budget"):
        weights(spark, max_epochs=2, budget_tokens=6001)


def test_fills_quotas_by_epoch_and_interleaves_sources_evenly(spark, as_if_large):
    config = MixtureConfig(max_epochs=2.5, block_documents=16)
    plan_rows = plan_mixture(documents(spark, ROWS), config).collect()
    budget = sum(n % 7 + 1 for n in range(2000))
    for source in set(SOURCES):
        source_rows = [row for row in plan_rows if row.source == source]
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            source_rows[0].weight * budget, abs=3.5
        )
        first_quarter_tokens = sum(
            row.n_tokens for row in source_rows if row.position < 0.25
        )
        assert first_quarter_tokens == pytest.approx(
            source_rows[0].weight * budget / 4, abs=3.5
        )
        doc_counts = Counter(row.doc_id for row in source_rows)
        assert (
            len({doc_counts[row[0]] for row in ROWS if row[3] == source}) == 2
            and max(doc_counts.values()) <= 3
        )
    assert_rows(
        plan_mixture(documents(spark, ROWS[::-1]).repartition(3), config), plan_rows
    )


def test_preserves_columns_and_distinct_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    mixed_df = mix_sources(docs)
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df.select("doc_id", "text"), set(make_edge_case_rows()))


def test_empty_input(spark):
    assert mix_sources(documents(spark, [])).collect() == []
