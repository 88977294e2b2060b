"""Helpers for building small test corpora. All text here and in this package's tests is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id_key text_key row rank kept group start count hash core spans words windows fingerprint position "
    "epoch block n_tokens normalised draw shard host path rule address a.b"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate sentences and paragraphs of random pseudo-words."""
    rng = random.Random(seed)
    separators = [" "] * 30 + [", ", ". ", ". ", ".\n"]
    parts = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ]
    return "".join(parts).rstrip(",. \n") + "."


def make_edge_case_rows(long_words: int = 20_000) -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, blank and very long text, a duplicate row and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "ÉTÉ\xa0世界 🙂\0 It's 12,5 %  <|endoftext|>\x1c\x85 ok\n\n"),
        (905, generate_text(905, long_words)),
        (906, generate_text(906, 90)),
        (906, generate_text(906, 90)),
        (907, generate_text(907, 70)),
        (907, generate_text(908, 80)),
        (None, generate_text(909, 75)),
        (None, None),
        (-5, generate_text(910, 60)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a documents DataFrame, padding rows with nulls and adding columns to expose name collisions."""
    return create_df(spark, schema, rows).select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0
