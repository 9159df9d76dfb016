"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, whose coordinates lie in ``range(2**bits)``.

    Cells with consecutive keys are adjacent. The number of dimensions times ``bits`` must not exceed 63.
    """
    axes = cells.T.astype(np.int64)
    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Each bit selects a half, in Gray code order, and reflects or rotates the curve within that half.
            bit = axis >> level & 1
            parity ^= bit
            keys = keys << 1 | parity
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - bit)
            axes[0] ^= low_mask * bit | swap_mask
            axis ^= swap_mask
    return keys
