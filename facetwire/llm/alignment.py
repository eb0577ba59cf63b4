"""Smith-Waterman local alignment of word hashes, vectorized over an Arrow batch of sequence pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Score for a matching word, and penalties for a substitution and for an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1
# Each cell packs its alignment start into these low bits and its score above them, so one max tracks both.
START_BITS = 16
PAIRS_PER_BATCH = 512


def align_pairs(items: pa.ListArray, texts: pa.ListArray) -> list[np.ndarray]:
    """Return the best alignment score for each pair, with its start and end offsets in the text.

    Items are limited to 16,000 words, and texts to 32,000 words minus twice the length of their item.
    """
    results = np.zeros((3, len(items)), np.int32)
    length_order = np.argsort(items.value_lengths().to_numpy())
    for offset in range(0, len(items), PAIRS_PER_BATCH):
        indices = length_order[offset : offset + PAIRS_PER_BATCH]
        results[:, indices] = _align_batch(
            _pad_sequences(items.take(indices), 1 << 32),
            _pad_sequences(texts.take(indices), 1 << 33),
        )
    return list(results)


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    """Stack sequences of 32-bit hashes into a matrix, right-padded with a value that matches no hash."""
    lengths = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), max(lengths.max(), 1)), pad_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        sequences.flatten().to_numpy()
    )
    return matrix


def _align_batch(
    items: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fill all scoring matrices row by row. Horizontal gaps use a cumulative max to avoid looping over the text."""
    match, mismatch, gap = (
        np.int32(score << START_BITS) for score in (MATCH, -MISMATCH, GAP)
    )
    initial_row = np.arange(texts.shape[1] + 1, dtype=np.int32)
    gap_penalties = initial_row * gap
    row = best = np.tile(initial_row, (len(texts), 1))
    for words in items.T:
        cells = np.maximum(row - gap, initial_row)
        diagonal = row[:, :-1] + np.where(texts == words[:, None], match, mismatch)
        cells[:, 1:] = np.maximum(cells[:, 1:], diagonal)
        row = np.maximum.accumulate(cells + gap_penalties, axis=1) - gap_penalties
        best = np.maximum(best, row)
    ends = (best >> START_BITS).argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(len(texts)), ends], 1 << START_BITS)
    return scores, starts, ends
