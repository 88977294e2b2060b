"""Source mixing by temperature sampling, which flattens the source distribution within a token budget.

A source's weight is its token share raised to an exponent between 1 (proportional) and 0 (uniform),
then normalised. Its quota (weight times budget) is filled by sampling blocks of its documents in a
seeded random order, reshuffled each epoch.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from billweave.llm.corpus import (
    DOC_KEY_COLUMNS,
    WHITESPACE,
    document_id,
    document_key,
    group_key,
    to_keyed_rows,
    store,
    text_or_empty,
)
from billweave.operators.joins import join_skewed
from billweave.operators.ordered import with_running_sums
from billweave.sources.scratch import frees_scratch

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 7
_SEARCH_PASSES = 3


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    The exponent is lowered until the entropy of the weights reaches ``target_entropy`` bits, or until
    lowering it further would exceed ``max_epochs`` for some source. By default, the target is 75% of
    the way from the natural entropy to the uniform entropy, and ``budget_tokens`` is the corpus size.
    Each block holds about ``block_documents`` documents.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_documents: int = 64
    seed: int = 0


@frees_scratch
def plan_mixture(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig(), tokens: str | None = None
) -> DataFrame:
    """Build a sampling plan with one row per document occurrence, independent of input row order.

    ``tokens`` names a token count column, in which nulls and values below 1 are treated as 1. The
    default is the word count plus one end token. A null ``source`` is treated as a separate source,
    and duplicate rows count as one document. Documents are never truncated, so each source meets its
    quota to within half a document. Raises ValueError if the budget exceeds ``max_epochs`` times the
    corpus size.

    Returns ``doc_id``, ``source``, ``n_tokens``, a 0-based ``epoch``, ``block``, the source's ``weight``,
    the ``exponent``, ``DOC_KEY_COLUMNS``, and a ``position`` between 0 and 1. Sorting by ``position``
    interleaves the sources in proportion to their weights.
    """
    token_count = (
        col(tokens)
        if tokens
        else regexp_count(text_or_empty(), lit(f"[^{WHITESPACE}]+")) + 1
    )
    doc_tokens_df = docs.select(
        document_id(),
        *document_key("source"),
        col("source").cast("string"),
        group_key("source").alias("source_key"),
        greatest(token_count.cast("bigint"), lit(1)).alias("n_tokens"),
    )
    doc_tokens_df = store(
        doc_tokens_df.groupBy(*doc_tokens_df.drop("n_tokens").columns).agg(
            F.max("n_tokens").alias("n_tokens")
        )
    )
    num_blocks = ceil(count("*") / mixture.block_documents).alias("blocks")
    sources_df = store(
        doc_tokens_df.groupBy("source_key").agg(
            F.sum("n_tokens").alias("source_tokens"), num_blocks
        )
    )
    doc_blocks_df = join_skewed(
        doc_tokens_df, temperature_weights(sources_df, mixture), "source_key"
    )
    doc_blocks_df = doc_blocks_df.withColumn(
        "block", pmod(xxhash64(lit(mixture.seed), *DOC_KEY_COLUMNS), "blocks")
    )

    scheduled_df = doc_blocks_df.join(
        _block_schedule(doc_blocks_df, mixture.seed), ["source_key", "block"]
    )
    block_window = Window.partitionBy("source_key", "block", "epoch").orderBy(
        xxhash64(*DOC_KEY_COLUMNS, "epoch"), *DOC_KEY_COLUMNS
    )
    midpoint_offset = (
        col("tokens_before")
        + F.sum("n_tokens").over(block_window)
        - col("n_tokens") / 2
    )
    return (
        scheduled_df.withColumn("position", midpoint_offset / col("quota"))
        .filter("position < 1")
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "position",
            "weight",
            "exponent",
            *DOC_KEY_COLUMNS,
        )
    )


def mix_sources(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig(), tokens: str | None = None
) -> DataFrame:
    """Sample and order documents according to ``plan_mixture``, preserving all input columns."""
    plan_df = plan_mixture(docs, mixture, tokens).select(*DOC_KEY_COLUMNS, "position")
    return (
        to_keyed_rows(docs, "source", once=True)
        .join(plan_df, DOC_KEY_COLUMNS)
        .orderBy("position", *DOC_KEY_COLUMNS)
        .select("row.*")
    )


def temperature_weights(
    sources_df: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` columns. Expects one row per source with ``source_tokens``."""
    num_sources, total_tokens = sources_df.agg(
        count("*"), F.sum("source_tokens")
    ).first()
    if not num_sources:
        return sources_df.withColumns(
            {name: lit(1.0) for name in ("exponent", "weight", "quota")}
        )
    budget = total_tokens if mixture.budget_tokens is None else mixture.budget_tokens
    if not 0 < budget <= mixture.max_epochs * total_tokens:
        raise ValueError(
            f"{mixture.max_epochs} epochs of {total_tokens} tokens cannot fill a budget of {budget}"
        )

    trials = _evaluate_exponents(sources_df, 1.0, 0.0)
    target_entropy = mixture.target_entropy
    if target_entropy is None:
        target_entropy = 0.25 * trials[0].entropy + 0.75 * math.log2(num_sources)
    for passes_left in reversed(range(_SEARCH_PASSES)):
        # Entropy and epochs both increase as the exponent decreases, so infeasible trials come last.
        num_feasible = sum(
            t.entropy <= target_entropy and budget * t.top_rate <= mixture.max_epochs
            for t in trials[1:]
        )
        best_trial = trials[num_feasible]
        if best_trial is trials[-1] or not passes_left:
            break
        trials = _evaluate_exponents(
            sources_df, best_trial.exponent, trials[num_feasible + 1].exponent
        )
    weight = F.pow("source_tokens", best_trial.exponent) / best_trial.normaliser
    return sources_df.withColumns(
        {
            "exponent": lit(best_trial.exponent),
            "weight": weight,
            "quota": weight * budget,
        }
    )


def _evaluate_exponents(sources_df: DataFrame, high: float, low: float) -> list[Row]:
    """Compute the weight entropy and maximum per-token weight for evenly spaced exponents, in descending order."""
    exponents = explode(lit(np.linspace(high, low, 2**_BISECTIONS_PER_PASS + 1)))
    raw_weights_df = sources_df.withColumn("exponent", exponents).withColumn(
        "raised", F.pow("source_tokens", "exponent")
    )
    trials_df = raw_weights_df.groupBy("exponent").agg(
        F.sum("raised").alias("normaliser"),
        expr("log2(sum(raised)) - sum(raised * log2(raised)) / sum(raised)").alias(
            "entropy"
        ),
        expr("max(raised / source_tokens) / sum(raised)").alias("top_rate"),
    )
    return sorted(trials_df.collect(), reverse=True)


def _block_schedule(doc_blocks_df: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) that starts within its source's quota, with its token offset in that source."""
    blocks_df = doc_blocks_df.groupBy(
        "source_key", "block", "source_tokens", "quota"
    ).agg(F.sum("n_tokens").alias("size"))
    epochs = explode(
        sequence(lit(0), ceil(col("quota") / col("source_tokens")).cast("int") - 1)
    )
    sort_keys = ["epoch", xxhash64(lit(seed), "source_key", "block", "epoch"), "block"]
    cumulative_df = with_running_sums(
        blocks_df.withColumn("epoch", epochs),
        ["source_key"],
        sort_keys,
        {"read": col("size")},
    )
    schedule_df = cumulative_df.withColumn(
        "tokens_before", col("read") - col("size")
    ).filter("tokens_before < quota")
    return schedule_df.select("source_key", "block", "epoch", "tokens_before")
