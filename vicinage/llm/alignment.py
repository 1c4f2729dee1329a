"""Smith-Waterman local alignment of two word sequences."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in `passage`.

    Each DP cell packs its score into the high bits and its start offset into the low bits, so only
    one row is needed at a time. Ties are broken by earliest end, then by shortest span.
    """
    positions = np.arange(len(passage) + 1)
    gap_penalties = positions * (GAP << 32)
    row, best = positions.copy(), positions.copy()
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + (GAP << 32)), positions[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best >> 32).argmax())
    return int(best[end] >> 32), int(best[end] & 0xFFFFFFFF), end
