"""Document-level features that distinguish prose from lists, all caps, symbols and repetition."""

import string

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_segment_ids,
    mark_run_starts,
    split_words,
    sum_segments,
)

_SENTENCE_PUNCTUATION = ".,;:?'\"-()"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": _SENTENCE_PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ),
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_word_pairs",
    "log_word_length",
    "log_words",
)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and FEATURE_NAMES vector (byte and word ratios, log sizes)."""
    words = split_words(texts)
    offsets = words.offsets
    n_bytes = np.diff(words.text_offsets)
    n_words = np.diff(offsets)
    doc_indices = counts_to_segment_ids(n_words)
    word_lengths = words.ends - words.starts

    class_lookup = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values(), start=1):
        class_lookup[list(byte_values)] = class_id
    byte_classes = class_lookup.take(words.data)
    byte_ratios = [
        np.diff(
            np.searchsorted(
                np.flatnonzero(byte_classes == class_id), words.text_offsets
            )
        )
        / n_bytes
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, offsets) / np.maximum(n_words, 1)

    def duplicate_ratio(hashes: np.ndarray) -> np.ndarray:
        return mean_over_words(
            ~mark_run_starts(np.sort(doc_indices << 40 | (hashes >> 24).view(np.int64)))
        )

    prev_hashes = np.where(mark_run_starts(doc_indices), 0, np.roll(words.hashes, 1))
    columns = [
        *byte_ratios,
        mean_over_words(word_lengths <= _SHORT_WORD_BYTES),
        mean_over_words(words.hashes == prev_hashes),
        duplicate_ratio(words.hashes),
        duplicate_ratio(mix64(prev_hashes * GOLDEN_RATIO_64 + words.hashes)),
        np.log1p(mean_over_words(word_lengths)),
        np.log1p(n_words),
    ]
    return n_words, np.column_stack(columns)
