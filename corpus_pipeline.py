"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py CORPUS_DIR OUT_DIR``.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns documents with the same columns as its input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from billweave.llm.corpus import store
from billweave.llm.exact_dedup import drop_exact_duplicates
from billweave.llm.jobs import PACKING_TOKENIZER, read_documents
from billweave.llm.mixing import mix_sources
from billweave.llm.packing import pack_sequences, explode_pieces
from billweave.llm.quality import drop_low_quality
from billweave.llm.simhash import drop_near_duplicates
from billweave.llm.tokenizing import Vocabulary, get_tokenizer_path
from billweave.session import build_session
from billweave.sources.scratch import discard, frees_scratch, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones, and interleave them. Repeated documents keep their IDs."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixture into 2,048-token sequences and return their pieces with token IDs."""
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(PACKING_TOKENIZER))
    return explode_pieces(pack_sequences(docs, vocabulary))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet``. Each result is written to the shared folder and read again."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = _run_and_store_stage(stage, spark, docs, sf_dir)
        discard(previous_docs)
    return docs


@frees_scratch
def _run_and_store_stage(
    stage, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return store(stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the output as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus_dir", help="folder holding documents.parquet")
    parser.add_argument(
        "out_dir",
        help="new folder for the pieces of the sequences, with their token ids",
    )
    args = parser.parse_args(argv)
    with scratch_scope():
        run(build_session(), args.corpus_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
