"""Filter out documents whose statistics are outliers for their language and source, using only Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    size,
    split,
)

from billweave.llm.corpus import (
    DOC_KEY_COLUMNS,
    WHITESPACE,
    filter_documents_by_key,
    document_id,
    document_key,
    group_key,
    repartition_if_small,
    store,
    text_or_empty,
    words,
)
from billweave.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from billweave.sources.scratch import frees_scratch

# Feature expressions mapped to their minimum standard deviations, which apply even if a feature is
# constant within a source. Log and square-root transforms stabilise the variance of the ratios.
_FEATURE_MIN_SPREADS = {
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.18,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules require ``min_words`` words, with at most ``max_repeat_percent`` repeated.

    The estimate is fitted on the ``support`` fraction of each group and is robust to outliers in the rest.
    The distance cutoff is set so that a ``tail`` fraction of normally distributed vectors would exceed it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    tail: float = 1e-6


@frees_scratch
def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Flag rows as ``kept`` if they pass the base rules and are near the robust centre of their ``lang`` and ``source``.

    Centre and covariance are minimum-covariance-determinant estimates over the group's distinct feature
    vectors that pass the base rules, so neither outliers nor heavily duplicated texts can bias them. Null
    is treated as a separate language or source. Null texts and texts without words fail the base rules.
    If a group has a single document, only the base rules apply.

    Returns one row per input row with ``doc_id``, the ``text_statistics`` counts, ``base_failed``, ``kept``,
    the Mahalanobis ``distance`` (null if the base rules fail) and ``DOC_KEY_COLUMNS``.
    """
    group = group_key("lang", "source").alias("group")
    texts = repartition_if_small(
        docs.select(document_id(), *document_key(), group, text_or_empty())
    )
    base_failed_sql = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features = {
        f"x{i}": expr(f"if(base_failed, NULL, {formula})")
        for i, formula in enumerate(_FEATURE_MIN_SPREADS)
    }
    features_df = (
        store(text_statistics(texts))
        .withColumn("base_failed", expr(base_failed_sql))
        .withColumns(features)
    )

    points = store(
        features_df.filter("NOT base_failed").select("group", *features).distinct()
    )
    scored_df = with_mahalanobis_distance(
        features_df,
        fit_robust_covariance(
            points, list(_FEATURE_MIN_SPREADS.values()), rules.support
        ),
    )
    cutoff = chi_square_quantile(1 - rules.tail, len(_FEATURE_MIN_SPREADS))
    return scored_df.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        f"NOT base_failed AND squared_distance <= {cutoff}D AS kept",
        "sqrt(squared_distance) AS distance",
        "n_lines",
        "n_non_letters",
        "n_capitals",
        *DOC_KEY_COLUMNS,
    )


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with word, character and line counts.

    Adds ``n_words``; ``word_chars`` (characters in words) and its subsets ``n_symbols``, ``n_non_letters``
    and ``n_capitals``; ``n_lines`` (non-blank lines); ``n_dup_lines`` (duplicates of an earlier line);
    and ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    parsed_df = _with_repeated_windows(
        texts.withColumns({"words": words(col("text")), "lines": lines})
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_matches("[#*$%&|<>]"),
        "n_non_letters": _count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE}]"),
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": expr(
            "size(array_distinct(flatten(transform(windows, w -> sequence(w.at, w.at + 2)))))"
        ),
    }
    passthrough_columns = texts.drop("text").columns
    return parsed_df.select(
        *passthrough_columns,
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``judge_quality``, preserving all columns."""
    return filter_documents_by_key(docs, judge_quality(docs, rules).filter("kept"))


def _count_matches(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add a ``windows`` column of repeated word trigrams, each with the index ``at`` of its first word.

    Sorting makes duplicates adjacent. All trigrams are first sorted as longs, with a hash in the high bits
    and the position in the low bits. Only those that share a hash are then sorted by their words.
    """

    def filter_to_duplicates(key_template: str) -> str:
        current_key, previous_key, next_key = (
            key_template.format(window)
            for window in ("w", "get(windows, i - 1)", "get(windows, i + 1)")
        )
        return f"filter(windows, (w, i) -> {current_key} = {previous_key} OR {current_key} = {next_key})"

    trigram_sql = "words[at], words[at + 1], words[at + 2]"
    steps = [
        "if(size(words) < 3, array(), sequence(0, size(words) - 3))",
        f"sort_array(transform(windows, at -> shiftleft(xxhash64({trigram_sql}), 32) | at))",
        f"transform({filter_to_duplicates('shiftright({}, 32)')}, w -> int(w & 2147483647))",
        f"sort_array(transform(windows, at -> named_struct('words', concat_ws(' ', {trigram_sql}), 'at', at)))",
        filter_to_duplicates("{}.words"),
    ]
    for step in steps:
        df = df.withColumn("windows", expr(step))
    return df
