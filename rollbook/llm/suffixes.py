"""Suffix sorting within a task, using a merge sort that compares polynomial hashes.

Prefix hashes allow any two substrings to be compared in constant time. A binary search therefore finds the longest
common prefix (LCP, or *common extension*) of two suffixes, and the next byte determines their order. Because hashes
can collide, the result is verified byte by byte and re-sorted with exact comparisons if it is wrong.

The comparisons in each step of the sort are vectorized. Suffixes are grouped into *buckets* that are sorted
independently, and only the first ``depth`` bytes of a suffix are compared.
"""

from collections.abc import Callable

import numpy as np

from rollbook.llm.arrays import owners

# Any odd base works, since hashes are computed modulo 2 ** 64.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

ExtensionFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def sliding_uint64_words(content: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content) + 1, "<u8", padded, strides=1)


class HashedText:
    """A byte buffer with precomputed polynomial prefix hashes."""

    def __init__(self, content: np.ndarray):
        self._content = content
        self._words = sliding_uint64_words(content)
        self._powers = np.cumprod(np.full(len(content) + 1, _HASH_BASE))
        self._prefixes = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * content, out=self._prefixes[1:])

    def hashed_extension(
        self, left: np.ndarray, right: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of each suffix pair, capped at ``depth``. A hash collision overestimates it."""
        prefixes = self._prefixes
        lcp = np.zeros(len(left), np.int64)
        # A substring's hash is scaled by the power at its start, so cross-multiply to make both sides comparable.
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = prefixes[left] * left_scale - prefixes[right] * right_scale
        for bit in reversed(range(int(depth.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), depth)
            end_diff = (
                prefixes[left + candidate] * left_scale
                - prefixes[right + candidate] * right_scale
            )
            np.copyto(lcp, candidate, where=end_diff == start_diff)
        return lcp

    def exact_extension(
        self, left: np.ndarray, right: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Like ``hashed_extension``, but compare the bytes directly, in linear time."""
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active := active[lcp[active] < depth[active]]):
            diff_bits = (
                self._words[left[active] + lcp[active]]
                ^ self._words[right[active] + lcp[active]]
            )
            lcp[active] += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) // 8
            active = active[diff_bits == 0]
        return np.minimum(lcp, depth)

    def suffix_array(
        self, starts: np.ndarray, buckets: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stable sort order of the suffixes at ``starts``, and each one's LCP length with its predecessor.

        ``buckets`` holds offsets into ``starts``. ``depth`` is given per suffix and is constant within a bucket.
        The first suffix in each bucket has an LCP length of 0.
        """
        non_first = np.delete(np.arange(len(starts)), buckets[:-1])
        for lcp_fn in (self.hashed_extension, self.exact_extension):
            order = self._merge_sort(starts, buckets, depth, lcp_fn)
            adjacent_pairs = (
                starts[order[non_first - 1]],
                starts[order[non_first]],
                depth[non_first],
            )
            lcp = np.zeros(len(starts), np.int64)
            lcp[non_first] = self.exact_extension(*adjacent_pairs)
            if self._in_order(*adjacent_pairs, lcp[non_first]).all():
                break
        return order, lcp

    def _in_order(
        self, left: np.ndarray, right: np.ndarray, depth: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        left_byte, right_byte = (
            self._content.take(starts + lcp, mode="clip") for starts in (left, right)
        )
        return (lcp == depth) | (left_byte < right_byte)

    def _merge_sort(
        self,
        starts: np.ndarray,
        buckets: np.ndarray,
        depth: np.ndarray,
        lcp_fn: ExtensionFunction,
    ) -> np.ndarray:
        """Sort bottom-up, binary searching each left run for the insertion points of the right run's suffixes."""
        order = np.arange(len(starts))
        bucket_ids = owners(buckets)
        rank = order - buckets[bucket_ids]
        bucket_sizes = np.diff(buckets)[bucket_ids]

        def is_ordered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = starts[order[left]], starts[order[right]], depth[right]
            return self._in_order(*pairs, lcp_fn(*pairs))

        width, unsorted = 1, order.copy()
        while len(unsorted := unsorted[bucket_sizes[unsorted] > width]):
            is_right = rank[unsorted] & width > 0
            right = unsorted[is_right]
            offset_in_run = rank[right] % width
            left_starts = right - offset_in_run - width
            # Runs that are already in order, such as runs of equal suffixes, need only one comparison.
            heads = right[offset_in_run == 0]
            low = (
                is_ordered(heads - 1, heads)[np.cumsum(offset_in_run == 0) - 1] * width
            )
            high = np.full(len(right), width)
            active = np.arange(len(right))
            while len(active := active[low[active] < high[active]]):
                middle = (low[active] + high[active]) // 2
                is_after = is_ordered(left_starts[active] + middle, right[active])
                low[active[is_after]], high[active[~is_after]] = (
                    middle[is_after] + 1,
                    middle[~is_after],
                )

            # Without the running maximum, a hash collision could assign two suffixes the same position.
            positions = np.maximum.accumulate(left_starts + low) + offset_in_run
            is_occupied = np.zeros(len(order), bool)
            is_occupied[positions] = True
            order[positions], order[unsorted[~is_occupied[unsorted]]] = (
                order[right],
                order[unsorted[~is_right]],
            )
            width *= 2
        return order
