"""Bucket suffixes so that any two with the same first ``length`` bytes land in the same bucket.

Each suffix has an *anchor*: a substring of slightly more than half that length, determined only by those bytes. It
is a mod-minimizer (Groot Koerkamp and Pibiri, 2024), so adjacent suffixes usually select the same one. Consecutive
suffixes that share an anchor form a *segment*, which is shuffled as a unit with the anchor's hash as its ``key``.
With a length of 100 there is one segment for every 31 bytes.

At the boundary of a very frequent passage, one anchor maps to many distinct segments, which causes skew. Segments
with such *hot keys* are split: each suffix becomes its own segment, with all its ``length`` bytes as the anchor.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import hash_columns, concat_ranges, find_run_offsets
from rollbook.llm.blocks import stack_columns
from rollbook.llm.suffixes import sliding_uint64_words

_WORD_BYTES = 8
# Multiplying by a large odd constant gives the 64-bit words a pseudorandom order.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SegmentSplitter:
    """Splits texts into segments. The hot keys in ``crowded`` affect bucket assignment, but not correctness."""

    length: int
    crowded: pa.Int64Array = field(default_factory=lambda: pa.array([], pa.int64()))

    def cut(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a table of the texts' segments, ordered by position. Suffixes shorter than ``length`` are skipped.

        The columns are the segment's ``key``, the start of its first suffix in ``content``, its suffix count, and
        the anchor's offset from that start.
        """
        words = sliding_uint64_words(content)
        starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.length + 1, 0)
        )
        anchors = self._anchors(words, starts)
        run_offsets = find_run_offsets(anchors)
        segment_starts = starts[run_offsets[:-1]]
        counts = np.diff(run_offsets)
        anchors = anchors[run_offsets[:-1]]
        keys = _hash_substrings(words, anchors, self.length - self._choices + 1)
        segments = stack_columns(keys, segment_starts, counts, anchors - segment_starts)

        is_hot = pc.is_in(pa.array(segments[0]), self.crowded).to_numpy(
            zero_copy_only=False
        )
        hot_pos = concat_ranges(segment_starts[is_hot], counts[is_hot])
        singletons = stack_columns(
            _hash_substrings(words, hot_pos, self.length),
            hot_pos,
            np.ones_like(hot_pos),
            hot_pos * 0,
        )
        segments = np.hstack([segments[:, ~is_hot], singletons])
        return segments.take(np.argsort(segments[1], kind="stable"), axis=1)

    def words_of(
        self, content: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Pack the zero-padded bytes of the given segments into a table with ``words`` columns."""
        padded = np.concatenate([content, np.zeros(_WORD_BYTES * self.words, np.uint8)])
        windows = sliding_window_view(padded, _WORD_BYTES * self.words)[starts]
        windows *= np.arange(windows.shape[1]) < (counts + self.length - 1)[:, None]
        return windows.view(np.int64).T

    @property
    def words(self) -> int:
        """The number of 64-bit words needed to store the longest segment."""
        return -(-(self.length + self._choices - 1) // _WORD_BYTES)

    @property
    def _choices(self) -> int:
        """The number of candidate anchor positions in a suffix."""
        return max(1, (self.length - _WORD_BYTES + 1) // 2)

    def _anchors(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Locate each anchor: the offset of the minimum hash among ``2 * _choices`` words, modulo ``_choices``."""
        minima = (
            words + _HASH_MULTIPLIER
        ) * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(len(words), dtype=np.uint64)
        window_size = 1
        while step := min(window_size, 2 * self._choices - window_size):
            minima = np.concatenate(
                [np.minimum(minima[:-step], minima[step:]), minima[-step:]]
            )
            window_size += step
        positions = (minima[starts] & _POSITION_MASK).view(np.int64)
        return np.where(
            positions - starts < self._choices, positions, positions - self._choices
        )


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    *full_words, last_word = (
        words[starts + offset] for offset in range(0, length, _WORD_BYTES)
    )
    return hash_columns(
        *full_words, last_word << np.uint64(8 * (-length % _WORD_BYTES))
    )
