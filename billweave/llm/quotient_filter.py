"""A counting quotient filter: an exact multiset of short fingerprints, using a few bits per entry.

Based on Pandey, Bender, Johnson and Patro, "A general-purpose counting filter" (2017). A fingerprint's
high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with the same
quotient form a sorted run, which starts at the home slot or the first available slot after it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FILTER_SCHEMA = "remainder_bits bigint, occupied binary, run_ends binary, counters binary, slots binary"

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A bit-packed filter with ``remainder_bits`` data bits and three metadata bits per slot.

    ``occupied`` marks the home slots that have a run, and ``run_ends`` marks each run's last slot.
    ``counters`` marks slots that store a digit of the preceding remainder's repeat count instead of a remainder.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> "QuotientFilter":
        """Build a filter sized for the fingerprints, which must be distinct, ascending and below ``2 ** fingerprint_bits``."""
        required_slots = int(
            (len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD_FACTOR
        )
        quotient_bits = min(max(required_slots.bit_length(), 1), fingerprint_bits - 1)
        remainder_bits = fingerprint_bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        repeats = counts - 1
        widths = 1 + (np.frexp(repeats)[1] + remainder_bits - 1) // remainder_bits
        packed_offsets = np.cumsum(widths) - widths
        starts = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        num_slots = int((starts + widths).max(initial=1 << quotient_bits))
        slots = np.zeros(num_slots, np.int64)
        occupied, run_ends, counters = np.zeros((3, num_slots), bool)
        slots[starts], occupied[quotients] = fingerprints, True
        run_ends[(starts + widths - 1)[np.diff(quotients, append=-1) != 0]] = True
        for digit in range(1, widths.max(initial=1)):
            has_digit = widths > digit
            slots[starts[has_digit] + digit] = repeats[has_digit] >> (
                remainder_bits * (digit - 1)
            )
            counters[starts[has_digit] + digit] = True
        bit_planes = b"".join(
            _pack_bits(slots >> bit & 1) for bit in range(remainder_bits)
        )
        return cls(
            remainder_bits,
            _pack_bits(occupied),
            _pack_bits(run_ends),
            _pack_bits(counters),
            bit_planes,
        )

    @classmethod
    def merge(
        cls, filters: Sequence["QuotientFilter"], fingerprint_bits: int
    ) -> "QuotientFilter":
        """Combine filters of any size in a single merge of their sorted contents, summing counts per fingerprint."""
        fingerprints, counts = map(
            np.concatenate,
            zip(*[quotient_filter.items() for quotient_filter in filters]),
        )
        order = fingerprints.argsort(kind="stable")
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        return cls.of(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            fingerprint_bits,
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        quotients = np.flatnonzero(_unpack_bits(self.occupied))
        ends = np.flatnonzero(_unpack_bits(self.run_ends)) + 1
        lengths = ends - np.maximum(quotients, np.append(0, ends)[:-1])
        used_slots = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        bit_planes = np.frombuffer(self.slots, np.uint8).reshape(
            self.remainder_bits, -1
        )
        values = sum(
            np.unpackbits(plane)[used_slots].astype(np.int64) << bit
            for bit, plane in enumerate(bit_planes)
        )

        is_remainder = _unpack_bits(self.counters)[used_slots] == 0
        entry_starts = np.flatnonzero(is_remainder)
        digit_positions = np.maximum(
            np.arange(len(used_slots)) - entry_starts[np.cumsum(is_remainder) - 1] - 1,
            0,
        )
        counts = np.add.reduceat(
            np.where(
                is_remainder, 1, values << (self.remainder_bits * digit_positions)
            ),
            entry_starts,
        )
        return (
            np.repeat(quotients, lengths)[entry_starts] << self.remainder_bits
            | values[entry_starts],
            counts,
        )


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits.astype(bool)).tobytes()


def _unpack_bits(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8))
