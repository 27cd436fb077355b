"""Exact integer inner products, computed several per multiplication using Kronecker substitution.

The same component of several candidates is packed into one 64-bit word, each in its own bit *field* and biased to be
non-negative. Multiplying that word by an anchor's component multiplies all fields at once. After summing over the
components, each field holds one candidate's inner product plus a bias term that depends only on the anchor. Replacing
that term with a fixed offset ensures that no field is negative or overflows into the next, so the scores can be
extracted with shifts and masks. Intermediate sums may wrap around, which is safe because only the final value is read.
"""

import math

import numpy as np

_WORD_BITS = 64


def score_bound(anchors: np.ndarray, candidates: np.ndarray) -> int:
    """Return an upper bound on the absolute value of any inner product, using the Cauchy-Schwarz inequality."""
    max_norms = (
        np.linalg.norm(vectors.astype(np.float64), axis=1).max(initial=0)
        for vectors in (anchors, candidates)
    )
    return math.ceil(math.prod(max_norms) * (1 + 1e-9))


class PackedCandidates:
    """Bit-packed candidate vectors. Absolute scores must not exceed ``bound``, which must be below 2 ** 63.

    The bound determines the number of ``fields`` per word, e.g. three for unit vectors scaled by 256.
    """

    def __init__(self, candidates: np.ndarray, bound: int):
        self._count, n_dims = candidates.shape
        self._bound = bound
        self._bias = -int(candidates.min(initial=0))
        self._field_bits = max(1, (2 * bound).bit_length())
        self.fields = _WORD_BITS // self._field_bits
        self._shifts = np.arange(self.fields, dtype=np.uint64) * np.uint64(
            self._field_bits
        )

        n_words = -(-self._count // self.fields)
        biased = np.full((self.fields * n_words, n_dims), self._bias, np.int64)
        biased[: self._count] += candidates
        shifted = (
            biased.view(np.uint64).reshape(self.fields, n_words, n_dims)
            << self._shifts[:, None, None]
        )
        self._words = shifted.sum(axis=0)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner product of each anchor with each candidate, one row per anchor."""
        anchors = anchors.astype(np.int64)
        offset = (self._bound - self._bias * anchors.sum(axis=1, keepdims=True)).view(
            np.uint64
        )
        # einsum is faster than matmul on integer arrays.
        sums = np.einsum("ac,wc->aw", anchors.view(np.uint64), self._words)
        sums += offset * (np.uint64(1) << self._shifts).sum()
        fields = (sums[:, None, :] >> self._shifts[:, None]).reshape(len(anchors), -1)
        fields &= np.uint64((1 << self._field_bits) - 1)
        fields -= np.uint64(self._bound)
        return fields.view(np.int64)[:, : self._count]
