"""Word-level tokenizer cache. Vectorized word lookups are many times faster than encoding."""

import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from billweave.llm.batches import decode

# Each 64-byte slot stores a word of up to 23 bytes, its length, and up to ten token ids.
# Ids are offset by one so that zero means empty.
SLOT_BITS = 21
_KEY_BYTES, _SLOT_IDS = 24, 10
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view("<u8")
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_WORD_BATCH_SIZE = 1 << 14

# Latin, Greek and Cyrillic letters that remain a single character after case conversion.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ"
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = "It's  12.5 km,\n\n  isn't it?\tÉté 世界\xa0a\r\nb of the McCœur ΟΔΟΣ aßЁж!? End.\nNew  "


class WordCache:
    """Tokenizer wrapper that caches token ids per word, including leading whitespace, in a fixed-size hash table.

    On a cache miss, a plain word is passed directly to the tokenizer's model after a character mapping
    that reproduces the normalizer and pre-tokenizer. This matches full-text encoding as long as the
    pre-tokenizer splits at word boundaries and never inside words, as byte-level and word-level ones do.
    Tokenizers that fail this check on a probe text fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str, slot_bits: int = SLOT_BITS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._slot_bits = slot_bits
        self._table = np.zeros((1 << slot_bits, 8), np.uint64)
        self.by_word = self._tokenizer.pre_tokenizer is not None
        if self.by_word:
            self._spelling = [
                self._prepared(chr(code)) for code in range(ord(max(_LETTERS)) + 1)
            ]
            self._spelling[ord(" ")] = self._prepared(" a").removesuffix(
                self._prepared("a")
            )
            self.by_word = self.encode([_PROBE_TEXT.encode()])[
                0
            ].tolist() == self._encode_whole(_PROBE_TEXT)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and each text's end offset in them."""
        if not self.by_word:
            ids, counts = _flatten_with_lengths(
                [self._encode_whole(decode(text)) for text in texts]
            )
            return ids, np.cumsum(counts)
        data = b"".join([*texts, bytes(_KEY_BYTES)])
        text_ends = np.cumsum([len(text) for text in texts])
        boundaries = _find_word_boundaries(np.frombuffer(data, np.uint8), text_ends)
        batches = [
            boundaries[start : start + _WORD_BATCH_SIZE + 1]
            for start in range(0, len(boundaries), _WORD_BATCH_SIZE)
        ]
        ids, counts = map(
            np.concatenate, zip(*[self._look_up(data, batch) for batch in batches])
        )
        return ids, np.append(0, np.cumsum(counts))[boundaries.searchsorted(text_ends)]

    def _look_up(
        self, data: bytes, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts. Caching a new word evicts the entry in its slot."""
        starts = boundaries[:-1]
        lengths = np.minimum(np.diff(boundaries), _KEY_BYTES)
        byte_windows = np.ndarray(
            len(data) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", data, strides=(1,)
        )
        keys = byte_windows[starts].view("<u8").reshape(-1, 3) & _KEY_MASKS.take(
            lengths, axis=0
        )
        keys.view(np.uint8)[:, -1] = lengths
        slots = (keys @ _HASH_MULTIPLIERS >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )
        entries = self._table.take(slots, axis=0)
        is_miss = (
            (entries[:, 0] != keys[:, 0])
            | (entries[:, 1] != keys[:, 1])
            | (entries[:, 2] != keys[:, 2])
        )

        misses = np.flatnonzero(is_miss)
        words = [
            data[start:end]
            for start, end in zip(
                boundaries[misses].tolist(), boundaries[misses + 1].tolist()
            )
        ]
        ids_by_word = {word: self._encode_word(decode(word)) for word in set(words)}
        new_ids, new_counts = _flatten_with_lengths(
            [ids_by_word[word] for word in words]
        )
        cacheable = (lengths[misses] < _KEY_BYTES) & (new_counts <= _SLOT_IDS)
        packed_ids = np.zeros((np.count_nonzero(cacheable), _SLOT_IDS), np.int32)
        packed_ids[np.arange(_SLOT_IDS) < new_counts[cacheable, None]] = (
            new_ids[np.repeat(cacheable, new_counts)] + 1
        )
        self._table[slots[misses[cacheable]]] = np.hstack(
            [keys[misses[cacheable]], packed_ids.view(np.uint64)]
        )

        entries[misses] = entries[:, 0] = entries[:, 1] = entries[:, 2] = 0
        id_indices = np.flatnonzero(entries.view(np.int32) != 0)
        counts = np.bincount(id_indices >> 4, minlength=len(entries))
        insert_positions = np.repeat(np.cumsum(counts)[misses], new_counts)
        counts[misses] = new_counts
        return (
            np.insert(
                entries.view(np.int32).take(id_indices) - 1, insert_positions, new_ids
            ),
            counts,
        )

    def _encode_word(self, word: str) -> list[int]:
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._encode_whole(word)

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _prepared(self, text: str) -> str:
        normalised = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return "".join(
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )


def _find_word_boundaries(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Return byte offsets where the tokenizer always splits. A missed boundary only produces a longer word."""
    is_boundary = np.zeros(len(data), bool)
    previous, current = data[:-1], data[1:]
    # Split before a space or line feed unless it follows whitespace. Non-ASCII whitespace has lead byte C2 or E1 to E3.
    is_boundary[1:] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= data[:-3] - 0xE1 > 2
    # Split between such a line feed and a letter, and between a letter and a period or comma. À to ÿ have lead byte C3.
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:] |= is_boundary[:-1] & (previous == ord("\n")) & is_letter[1:]
    is_letter[1:] |= (
        (previous == 0xC3) & (current >> 6 == 2) & (current | 0x20 != "÷".encode()[1])
    )
    is_boundary[1:] |= is_letter[:-1] & ((current == ord(".")) | (current == ord(",")))
    is_boundary[0] = is_boundary[text_ends] = True
    return np.flatnonzero(is_boundary)


def _flatten_with_lengths(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.int32), np.fromiter(
        map(len, id_lists), np.int64
    )
