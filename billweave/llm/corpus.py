"""Shared helpers for corpus operators: word tokenization, document keys and document filtering."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from billweave.operators.ordered import top_n_per_group
from billweave.session import session_settings
from billweave.sources.paths import size_in_bytes
from billweave.sources.scratch import materialize

# ASCII whitespace for a regex character class: space, and tab through carriage return.
WHITESPACE = r"\x20\x09-\x0D"

# The columns returned by ``document_key``.
DOC_KEY_COLUMNS = ["id_key", "text_key"]
DOC_KEY_SCHEMA = "id_key bigint, text_key bigint"

_NULL_ID_SENTINEL = 2**63 - 1
_ROW_GROUP_BYTES = 128 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)


def group_key(*columns: str) -> Column:
    """Hash the columns into a null-safe key. Null is hashed as a distinct value, so joins on the key drop no rows."""
    return xxhash64(
        *[expr for name in columns for expr in (isnull(name), col(name).cast("string"))]
    )


def document_key(*extra_key_cols: str) -> list[Column]:
    """Build ``DOC_KEY_COLUMNS``: non-null, ordered like ``doc_id``, and distinct for different texts with one id."""
    return [
        coalesce(document_id(), lit(_NULL_ID_SENTINEL)).alias("id_key"),
        group_key("doc_id", "text", *extra_key_cols).alias("text_key"),
    ]


def to_keyed_rows(
    docs: DataFrame, *extra_key_cols: str, once: bool = False
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and the document nested in a ``row`` struct to avoid column name collisions.

    If ``once`` is set, deduplicate by key.
    """
    keyed_docs = docs.select(*document_key(*extra_key_cols), struct("*").alias("row"))
    if not once:
        return keyed_docs
    tiebreaker = col("row").dropFields("text").cast("string")
    return top_n_per_group(keyed_docs, DOC_KEY_COLUMNS, [tiebreaker], 1, "rank").drop(
        "rank"
    )


def filter_documents_by_key(
    docs: DataFrame, selected_keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose key is in ``selected_keys``, with all columns. Deduplicate if ``once`` is set."""
    return (
        to_keyed_rows(docs, once=once)
        .join(selected_keys.select(*DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores only if the input is a few small files, which Spark cannot split."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = [unquote(uri) for uri in df.inputFiles()]
    if 0 < len(files) <= parallelism // 2 and all(
        size_in_bytes(spark, file) < _ROW_GROUP_BYTES for file in files
    ):
        return df.repartition(parallelism)
    return df


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and let Spark clean up its shuffle files immediately, as they may be large."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)
