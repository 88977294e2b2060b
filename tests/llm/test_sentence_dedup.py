"""Tests for deduplication of repeated sentence spans."""

import random
from zlib import crc32

import pytest

from billweave.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    split_sentences,
)
from tests.llm.corpus import documents, id_order, make_edge_case_rows, generate_text
from tests.support import assert_rows


def is_span(sentences: tuple, rule: SpanRule) -> bool:
    num_words = sum(map(len, sentences))
    return (
        num_words >= rule.long_words
        or len(sentences) >= rule.sentences
        and num_words >= rule.min_words
    )


def find_word_runs(text: str, rule: SpanRule) -> list[tuple[str, range]]:
    """Return the word n-grams selected as proxies for spans, in order, with their character ranges."""
    words, offsets, ngrams = [], [], {}
    for offset, _, sentence in split_sentences(text):
        for i, word in enumerate(sentence, 1):
            offset = text.index(word, offset) + len(word)
            offsets.append(offset - len(word))
            words.append(word + ("\n" if i == len(sentence) else " "))
    offsets = [0, *offsets[1:], len(text)]
    for passage_start in range(len(words) - rule.passage_words + 1):
        candidates = range(
            passage_start, passage_start + rule.passage_words - rule.run_words + 1
        )
        start = min(candidates, key=lambda i: crc32(words[i][:-1].encode()))
        ngram = "".join(words[start : start + rule.run_words])[:-1]
        if not is_span([line.split() for line in ngram.split("\n")[1:-1]], rule):
            ngrams[start] = ngram, range(
                offsets[start], offsets[start + rule.run_words]
            )
    return list(ngrams.values())


def brute_force_dedup(rows: list[tuple], rule: SpanRule) -> list[tuple]:
    """Deduplicate by checking every sequence of consecutive sentences, not just the shortest qualifying spans."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        sentences, removed = split_sentences(text or ""), set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(tuple(words) for _, _, words in sentences[start:stop])
                if span in seen and is_span(span, rule):
                    removed.update(range(sentences[start][0], sentences[stop - 1][1]))
                seen.add(span)
        for span, char_range in find_word_runs(text or "", rule):
            removed.update(char_range if span in seen else ())
            seen.add(span)
        results[doc_id, text] = len(removed), "".join(
            c for i, c in enumerate(text or "") if i not in removed
        )
    return [(doc_id, *results[doc_id, text]) for doc_id, text in rows]


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    actual = split_sentences('\nIt is 3.5 m.  "Why?" she asks\n\nNo stop\n好。再见')
    assert [" ".join(words) for _, _, words in actual] == [
        "It is 3.5 m.",
        '"Why?"',
        "she asks",
        "No stop",
        "好。",
        "再见",
    ]


def test_keeps_first_occurrence_and_ignores_short_spans(spark):
    passage = "One two three four. Five six seven eight! Nine ten eleven twelve? "
    long_sentence = "word " * 24 + "end. "
    rows = [
        (2, f"Own start. {passage.replace(' ', '  ')}Own end."),
        (1, f"Yes. No. Well. {passage}Between. {passage}"),
        (3, f"Yes. No. Well. {long_sentence}"),
        (4, f"Before. {long_sentence}After."),
    ]
    expected = [
        (1, f"Yes. No. Well. {passage}Between. "),
        (2, "Own start. Own end."),
        rows[2],
        (4, "Before. After."),
    ]
    assert_rows(
        remove_repeated_sentences(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(2, 1, 1000), SpanRule(passage_words=3)]
)
def test_random_sentences_and_edge_cases_match_brute_force(spark, as_if_large, rule):
    rng = random.Random(3)
    pool = [
        " ".join([f"w{n}"] * size) + "."
        for n, size in enumerate([1, 1, 2, 5, 9, 14, 26])
    ]
    rows = [
        (n, " ".join(rng.choices(pool, k=rng.randrange(14)))) for n in range(60)
    ] + make_edge_case_rows(long_words=600)
    rows += [
        (doc_id, f" \n好。。再见！a\xa0b\x1cc 世界？ {doc_id}") for doc_id in (70, 71)
    ]
    actual = remove_repeated_sentences(documents(spark, rows), rule)
    assert_rows(
        actual.select("doc_id", "n_removed", "text"), brute_force_dedup(rows, rule)
    )


def test_deduplicates_passages_regardless_of_sentence_boundaries(spark):
    rng = random.Random(5)

    def make_text(prefix: str, num_words: int, period_prob: float = 0) -> str:
        return " ".join(
            f"{prefix}x{n}" + "." * (rng.random() < period_prob)
            for n in range(num_words)
        )

    passages = [make_text(f"shared{n}", 51, period_prob=n % 5 / 30) for n in range(200)]
    parts = [
        (
            make_text(f"head{n}", n % 37),
            passages[n % 200],
            make_text(f"tail{n}", n % 41),
        )
        for n in range(400)
    ]
    actual = remove_repeated_sentences(
        documents(spark, [(n, " ".join(part)) for n, part in enumerate(parts)])
    )
    rows = actual.collect()
    assert sorted(row.doc_id for row in rows if row.n_removed) == list(range(200, 400))
    for row in rows:
        head, passage, tail = parts[row.doc_id]
        assert (
            row.text.startswith(head)
            and row.text.endswith(tail)
            and (passage in row.text) == (row.doc_id < 200)
        )


def test_removes_all_text_from_very_long_duplicate(spark):
    text = generate_text(1, 200_000)
    actual = remove_repeated_sentences(documents(spark, [(None, text), (7, text)]))
    assert_rows(
        actual.selectExpr("doc_id", "n_removed", "size(spans)"),
        [(7, 0, 0), (None, len(text), 1)],
    )


def test_empty_input(spark):
    assert remove_repeated_sentences(documents(spark, [])).collect() == []
