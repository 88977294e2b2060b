"""The operators with their production settings, on a folder with ``documents.parquet`` and ``pages.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from billweave.llm.corpus import DOC_KEY_COLUMNS
from billweave.llm.exact_dedup import exact_duplicates
from billweave.llm.language_id import fit_languages, identify_languages
from billweave.llm.mixing import plan_mixture
from billweave.llm.packing import pack_sequences, explode_pieces
from billweave.llm.quality import judge_quality
from billweave.llm.sentence_dedup import remove_repeated_sentences
from billweave.llm.simhash import near_duplicates
from billweave.llm.suffix_dedup import remove_repeated_strings
from billweave.llm.token_files import write_token_files
from billweave.llm.tokenizing import Vocabulary, get_tokenizer_path
from billweave.llm.url_filter import ALLOW, BLOCK, judge_urls, create_rules_df
from billweave.sources.paths import exists
from billweave.sources.scratch import resolve_output_folder
from billweave.sources.tables import table_path

# URL rules as (action, host, path).
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]
PACKING_TOKENIZER = "byte_bpe_50k.json"
EXPORT_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL or alias URLs, following ``redirects.parquet`` if it exists."""
    redirects_path = table_path(data_dir, "redirects")
    redirects_df = (
        spark.read.parquet(redirects_path) if exists(spark, redirects_path) else None
    )
    return judge_urls(
        spark.read.parquet(table_path(data_dir, "pages")),
        create_rules_df(spark, URL_RULES),
        redirects_df,
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and map each document to the one to keep."""
    return exact_duplicates(read_documents(spark, data_dir)).drop(*DOC_KEY_COLUMNS)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language after training on 75% of them; the rest are marked ``held_out``.

    ``lang_pred`` is the nearest language even if the text is ``rejected`` for exceeding the distance threshold.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    predicted_lang = col("nearest_lang").alias("lang_pred")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), predicted_lang, "score", "rejected"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan which documents to sample, how often and in what order, upweighting small sources."""
    return plan_mixture(read_documents(spark, data_dir)).drop(*DOC_KEY_COLUMNS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word, symbol and repetition counts, and reject short, repetitive and outlier documents."""
    return judge_quality(read_documents(spark, data_dir)).drop(*DOC_KEY_COLUMNS)


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing duplicate 400-byte substrings, with a digest of the remaining text."""
    return remove_repeated_strings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the location of each document piece."""
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return explode_pieces(
        pack_sequences(read_documents(spark, data_dir), vocabulary)
    ).drop("token_ids")


def token_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ``<out_dir>/token_files`` and read back each document's offset, length and checksum."""
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path(EXPORT_TOKENIZER, tokenizer_dir)
    )
    token_files = write_token_files(
        read_documents(spark, data_dir),
        vocabulary,
        resolve_output_folder(spark, out_dir, "token_files"),
    )
    return token_files.checksums().select("doc_id", "start", "n_tokens", "ids_crc32")


def texts_without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from each document and report what was removed."""
    return remove_repeated_sentences(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 2."""
    return near_duplicates(read_documents(spark, data_dir)).drop(*DOC_KEY_COLUMNS)
