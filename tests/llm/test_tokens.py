"""Tests for tokenization, packing, and token files, checked against the tokenizer library's full-text encoding."""

import struct
from collections import defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from billweave.llm.batches import map_batches
from billweave.llm.jobs import EXPORT_TOKENIZER, PACKING_TOKENIZER, token_export
from billweave.llm.packing import (
    PackingConfig,
    Piece,
    balance_pieces,
    pack_lengths,
    pack_sequences,
    explode_pieces,
)
from billweave.llm.token_files import TokenFileConfig, write_token_files
from billweave.llm.tokenizing import Vocabulary, get_tokenizer_path, with_checksum
from billweave.llm.word_cache import WordCache
from billweave.session import session_settings
from tests.llm.corpus import documents, id_order, make_edge_case_rows, generate_text
from tests.support import assert_rows, run_and_get_plan

ROWS = [
    (n * 7 % 300, generate_text(n, n * 13 % 400)) for n in range(300)
] + make_edge_case_rows()
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u180e\u200b\u0301.,!'1aSΣİé×÷世🙂",
    "the",
    "'s",
    "<|endoftext|>",
    "<|",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def plain_ids(name: str, text: str | None) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def reference_checksum(ids: list[int]) -> int:
    return crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, EXPORT_TOKENIZER])
def test_word_caching_and_eviction_preserve_token_ids(name):
    word_cache = WordCache(tokenizer(name).to_str(), slot_bits=5)
    assert word_cache.by_word

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, end_offsets = word_cache.encode([text.encode() for text in texts])
        assert [[*part, 1] for part in np.split(ids, end_offsets[:-1])] == [
            plain_ids(name, text) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, EXPORT_TOKENIZER])
def test_unicode_encoding_matches_reference_tokenizer(spark, name):
    text = " ".join(f"{c}a{c} b{c}{c}, {c}" for c in map(chr, range(0x500)))
    assert Vocabulary.load(spark, get_tokenizer_path(name)).encode([text.encode()])[
        0
    ].tolist() == plain_ids(name, text)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    custom_tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    custom_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert (
        WordCache(custom_tokenizer.to_str()).encode([b"one,\ntwo"])[0].tolist()
        == custom_tokenizer.encode("one,\ntwo").ids
    )


@pytest.mark.parametrize(
    ("count", "loads"),
    [(1, [30]), (2, [14, 16]), (3, [8, 11, 11]), (6, [4, 5, 6, 7, 8])],
)
def test_differencing_balances_window_loads(count, loads):
    assert [
        window.load
        for window in balance_pieces([Piece(n, n, 0) for n in range(4, 9)], count)
    ] == loads


def test_packing_adds_windows_before_splitting_documents():
    windows = pack_lengths([6, 6, 6, 6, 6], PackingConfig(capacity=10, max_padding=0.5))
    assert [window.load for window in windows] == [6] * 5


def test_packing_splits_documents_to_reduce_padding():
    windows = pack_lengths([1100] * 900, PackingConfig())
    assert (
        max(window.load for window in windows) <= 2048
        and 1100 * 900 / (2048 * len(windows)) > 0.985
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 16))
def test_packing_preserves_all_tokens_within_padding_limit(lengths, capacity):
    windows = pack_lengths(lengths, PackingConfig(capacity))
    pieces = [piece for window in windows for piece in window.pieces]
    positions = sorted(
        (doc_index, start + offset)
        for length, doc_index, start in pieces
        for offset in range(length)
    )
    assert positions == [
        (doc_index, pos)
        for doc_index, length in enumerate(lengths)
        for pos in range(length)
    ]
    assert all(
        window.load == sum(piece.length for piece in window.pieces) <= capacity
        for window in windows
    )
    assert (len(windows) - 1) * capacity * 0.99 <= sum(lengths)


def test_each_token_belongs_to_exactly_one_piece(spark):
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(PACKING_TOKENIZER))
    sequences_df = pack_sequences(
        documents(spark, ROWS), vocabulary, PackingConfig(512, group_tokens=20_000)
    )
    pieces = explode_pieces(sequences_df).collect()
    ids_by_doc = defaultdict(list)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert (piece.start, piece.ids_crc32) == (
            len(ids),
            reference_checksum(piece.token_ids),
        )
        ids += piece.token_ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == seq_lengths[piece.sequence_id]
            and piece.length == len(piece.token_ids) > 0
        )
        seq_lengths[piece.sequence_id] += piece.length
    expected = [
        (doc_id, len(ids := plain_ids(PACKING_TOKENIZER, text)), ids)
        for doc_id, text in ROWS
    ]
    assert_rows(
        [(doc_id, size, ids) for (_, doc_id, size), ids in ids_by_doc.items()], expected
    )
    assert (
        max(seq_lengths.values()) <= 512
        and sum(seq_lengths.values()) / (512 * len(seq_lengths)) > 0.96
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_order(
    spark, as_if_large, tmp_path, encoding, stored_as
):
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(EXPORT_TOKENIZER))
    config = TokenFileConfig(encoding, row_group_bytes=10_000, page_bytes=4000)
    files = write_token_files(documents(spark, ROWS), vocabulary, str(tmp_path), config)

    parts = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    stored_rows = [
        (row["doc_id"], row["token_ids"])
        for part in parts
        for row in part.read().to_pylist()
    ]
    assert_rows(
        stored_rows,
        [(doc_id, plain_ids(EXPORT_TOKENIZER, text)) for doc_id, text in ROWS],
    )
    assert [doc_id for doc_id, _ in stored_rows] == sorted(
        (doc_id for doc_id, _ in ROWS), key=id_order
    )
    doc_id_meta, *_, token_ids_meta = map(
        parts[0].metadata.row_group(0).column, range(5)
    )
    assert len(parts) > 1 and parts[0].num_row_groups > 1
    assert (
        doc_id_meta.has_column_index
        and token_ids_meta.has_offset_index
        and stored_as in token_ids_meta.encodings
    )

    stream, expected = [], []
    for doc_id, ids in stored_rows:
        expected.append((doc_id, reference_checksum(ids), len(stream), len(ids)))
        stream += ids
    assert_rows(files.located(with_checksum(files.documents())), expected)
    for start, end in [
        (1000, 60_000),
        (5, 5),
        (len(stream) - 1, len(stream) + 9),
        (len(stream), len(stream) + 1),
    ]:
        rows = sorted(
            files.token_range(start, end).collect(), key=lambda row: row.start
        )
        assert [token for row in rows for token in row.token_ids] == stream[start:end]
    assert "token_ids" not in run_and_get_plan(files.index())


@pytest.mark.parametrize("module", ["token_files", "tokenizing"])
def test_export_limits_arrow_batch_size_for_large_shard(
    spark, tmp_path, monkeypatch, module
):
    total_bytes = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_count.add(int(batch.nbytes > 3 << 20))
        return batch

    def spy_map_batches(df, func, schema, **options):
        return map_batches(
            df, lambda batches: func(map(record_batch_size, batches), **options), schema
        )

    monkeypatch.setattr(f"billweave.llm.{module}.map_batches", spy_map_batches)
    text = generate_text(1, 5000)
    documents(spark, [(n, text) for n in range(300)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        original_conf = spark.conf.getAll
        actual = token_export(spark, str(tmp_path), str(tmp_path)).collect()
        assert spark.conf.getAll == original_conf
    ids = plain_ids(EXPORT_TOKENIZER, text)
    assert_rows(
        actual,
        [(n, n * len(ids), len(ids), reference_checksum(ids)) for n in range(300)],
    )
    assert total_bytes.value > 8 << 20 and oversized_count.value == 0


def test_long_documents_are_read_in_small_batches(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(EXPORT_TOKENIZER))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        files = write_token_files(
            documents(spark, [(n, "a " * 400_000) for n in range(6)]),
            vocabulary,
            str(tmp_path),
        )
    with files.reading():
        sizes_df = files.documents().selectExpr("size(token_ids)")
        assert_rows(sizes_df, [(400_001,)] * 6)
    columnar_to_row = sizes_df._jdf.queryExecution().executedPlan().child().child()
    assert columnar_to_row.metrics().apply("numInputBatches").value() == 3


def test_accepts_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(EXPORT_TOKENIZER))
    assert pack_sequences(documents(spark, []), vocabulary).collect() == []
    assert (
        write_token_files(documents(spark, []), vocabulary, str(tmp_path))
        .index()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), vocabulary, str(tmp_path))


def test_empty_token_files_have_no_checksums(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(EXPORT_TOKENIZER))
    assert (
        write_token_files(documents(spark, []), vocabulary, str(tmp_path))
        .checksums()
        .collect()
        == []
    )
