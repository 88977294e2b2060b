"""Tests for text statistics, robust covariance estimation and quality filtering."""

import re
from collections import Counter

import numpy as np
import pytest

from billweave.llm.quality import judge_quality, text_statistics
from billweave.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, run_and_get_plan, create_df


def reference_counts(text: str | None) -> tuple:
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_chi_square_quantiles():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 6)] == pytest.approx(
        [5.0239, 14.4494], abs=1e-4
    )


def test_counts_and_base_rules_match_brute_force(spark):
    unique = [f"w{n}" for n in range(50)]
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c d",
        "ab c d a bc d",
        "x\n \n \nx\nx \nx\r\nx",
        "#*$%&|<>@",
    ]
    texts += [
        " ".join(words)
        for words in (
            unique[:49],
            unique,
            ["r"] * 25 + unique[:25],
            ["r"] * 26 + unique[:25],
        )
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = judge_quality(documents(spark, rows)).collect()
    assert_rows(
        [row[:7] for row in actual],
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )
    assert all(row.kept is False for row in actual if row.base_failed) and all(
        row.kept is not None for row in actual
    )


def test_robust_covariance_resists_outlier_masking(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 2]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 2000)
    # Multivariate outliers: each coordinate is in the normal range, but the combination is anomalous.
    outliers = rng.normal([2, -2, 0], 0.4, (600, 3))
    rows = [
        (group, n, *(point + 10 * group))
        for group in (0, 1)
        for n, point in enumerate([*inliers, *outliers])
    ]
    df = create_df(
        spark,
        "group bigint, n int, x0 double, x1 double, x2 double",
        [*rows, (2, 0, 1.0, 1.0, 1.0)],
    )
    distances_df = with_mahalanobis_distance(
        df, fit_robust_covariance(df, [0.01] * 3, 0.6)
    ).orderBy("group", "n")
    *distances, singleton_distance = distances_df.toArrow()[
        "squared_distance"
    ].to_numpy()
    expected = np.einsum("ij,jk,ik->i", inliers, np.linalg.inv(covariance), inliers)
    for actual in np.reshape(distances, (2, -1)):
        assert np.abs(np.sqrt(actual[:2000]) - np.sqrt(expected)).max() < 0.3
        assert actual[2000:].min() > chi_square_quantile(0.999, 3)
    assert singleton_distance == pytest.approx(0)


def test_outlier_filter_is_per_source_and_unaffected_by_duplicates(spark, as_if_large):
    # Synthetic text, deliberately corrupted for this test.
    table_texts = [generate_text(n, 200).replace(" ", " | ") for n in range(40)]
    clean_rows = [(n, generate_text(n, 60 + 10 * n), "en", None) for n in range(60)]
    outlier_texts = [
        *table_texts[:10],
        generate_text(1, 200).upper(),
        *[table_texts[0]] * 200,
    ]
    outlier_rows = [(100 + n, text, "en", None) for n, text in enumerate(outlier_texts)]
    table_source_rows = [
        (500 + n, text, "en", "tables") for n, text in enumerate(table_texts)
    ]
    actual = judge_quality(
        documents(spark, clean_rows + outlier_rows + table_source_rows)
    )
    assert_rows(
        actual.filter("kept").select("doc_id"),
        [row[:1] for row in clean_rows + table_source_rows],
    )


def test_statistics_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = run_and_get_plan(
        text_statistics(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input(spark):
    assert judge_quality(documents(spark, [])).collect() == []
