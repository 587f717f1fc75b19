"""NumPy helpers for the Arrow batches inside tasks.

Many short sequences are held as one flat array and `offsets`: sequence i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

NEWLINE_BYTE = ord("\n")


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of sequences with these lengths, the number of its sequence."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of `counts` integers from `starts`, one after another."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each sequence; 0 for an empty one. Unsigned sums wrap around."""
    running = np.cumsum(values)
    return np.diff(np.concatenate((np.zeros(1, running.dtype), running))[offsets])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binaries with these bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_lists(
    values: np.ndarray, offsets: np.ndarray, nulls: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values, mask=nulls)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about `size` bytes of `text`, which bounds the arrays made from them."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        cuts = np.flatnonzero(mark_run_starts(ends // size)).tolist()
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)


class TokenizedTexts(NamedTuple):
    """The words of some texts, which lie end to end in `data`, each followed by a line break."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Which words belong to which text."""
        return np.searchsorted(self.starts, self.text_offsets)


def split_words(texts: pa.Array, fold_case: bool = False) -> TokenizedTexts:
    """Find and hash the runs of anything but ASCII white space. A null text has no words."""
    texts = texts.cast(pa.string()).fill_null("")
    texts = pc.ascii_lower(texts) if fold_case else texts
    data, text_offsets = unpack_bytes(pc.binary_join_element_wise(texts, "", "\n"))
    inside = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = (
        np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(
        data, text_offsets, starts, ends, _hash_words(data, starts, ends - starts)
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of all bytes of each word, which are read eight at a time."""
    eights = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def block(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        beyond = (64 - 8 * np.minimum(left, 8)).view(np.uint64)
        return mix64(
            mix64(eights[at] << beyond) + left.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = block(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    word = np.repeat(long, more)
    skipped = 8 * concat_ranges(1, more)
    hashes[long] += sum_segments(
        block(starts[word] + skipped, lengths[word] - skipped), counts_to_offsets(more)
    )
    return hashes
