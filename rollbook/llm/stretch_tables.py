"""Find repeats among the text segments within a single task by sorting their suffixes.

A *run* table has a document's ``doc_id`` and ``twin`` (its tiebreaker), the offset of the run's first suffix, and the
number of suffixes. A *segment* table (``stretches``) has the columns indexed below, followed by each segment's bytes
packed into words.
"""

from collections.abc import Iterator

import numpy as np

from rollbook.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_offsets,
)
from rollbook.llm.blocks import stack_columns
from rollbook.llm.suffixes import HashedText

KEY, DOC_ID, TWIN, FIRST, COUNT, ANCHOR, WORDS = range(7)
RUN_COLUMNS = slice(DOC_ID, ANCHOR)

# Approximate bytes of segment text sorted at a time. Each byte needs about 60 bytes of memory.
_SORTED_BYTES = 1 << 19


def without_copies(stretches: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate segments. Return the earliest occurrences, sorted by key, and the runs of the later duplicates.

    Only each segment's first suffix is sorted, but it is compared over the whole segment, which also resolves the
    segment's other suffixes.
    """
    order = np.lexsort(stretches[[COUNT, KEY]])
    group_offsets = np.union1d(
        find_run_offsets(stretches[KEY, order]),
        find_run_offsets(stretches[COUNT, order]),
    )
    is_kept = np.ones(len(order), bool)
    is_duplicate = np.zeros(len(order), bool)
    for indices, bucket_offsets in _iter_candidate_buckets(group_offsets, stretches):
        batch = stretches.take(order[indices], axis=1)
        segment_idx = np.arange(len(indices))
        first_idx, duplicate_idx = _find_first_and_duplicates(
            batch,
            segment_idx,
            segment_idx * 0,
            bucket_offsets,
            batch[COUNT] + length - 1,
        )
        (
            is_kept[indices],
            is_kept[indices[first_idx]],
            is_duplicate[indices[duplicate_idx]],
        ) = (False, True, True)
    return stretches.take(order[is_kept], axis=1), joined(
        stretches[RUN_COLUMNS, order[is_duplicate]]
    )


def find_repeated_runs(stretches: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Yield the runs of suffixes whose first ``length`` bytes also occur earlier. Segments must be sorted by key.

    Suffixes are bucketed by key and by the distance from their start to their anchor.
    """
    for indices, key_offsets in _iter_candidate_buckets(
        find_run_offsets(stretches[KEY]), stretches
    ):
        batch = stretches.take(indices, axis=1)
        segment_idx = owners(lengths_to_offsets(batch[COUNT]))
        suffix_starts = concat_ranges(batch[COUNT] * 0, batch[COUNT])
        bucket_ids = (
            owners(key_offsets)[segment_idx] * length
            + batch[ANCHOR, segment_idx]
            - suffix_starts
        )
        order = np.argsort(bucket_ids, kind="stable")
        segment_idx = segment_idx[order]
        suffix_starts = suffix_starts[order]
        _, duplicate_idx = _find_first_and_duplicates(
            batch,
            segment_idx,
            suffix_starts,
            find_run_offsets(bucket_ids[order]),
            np.full(len(order), length),
        )
        doc_ids, tiebreakers, segment_starts, _ = batch[
            RUN_COLUMNS, segment_idx[duplicate_idx]
        ]
        yield joined(
            stack_columns(
                doc_ids,
                tiebreakers,
                segment_starts + suffix_starts[duplicate_idx],
                np.ones_like(duplicate_idx),
            )
        )


def joined(suffix_runs: np.ndarray, end_padding: int = 0) -> np.ndarray:
    """Sort runs in corpus order, extend each by ``end_padding``, and merge overlapping or adjacent runs."""
    starts = _corpus_sort_keys(*suffix_runs[:3])
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + suffix_runs[3])[order] + end_padding
    )
    is_gap = np.ones(len(order) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return stack_columns(
        *suffix_runs[:3, order[is_gap[:-1]]], ends[is_gap[1:]] - starts[is_gap[:-1]]
    )


def _iter_candidate_buckets(
    offsets: np.ndarray, stretches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member indices and offsets of buckets with multiple members, in batches sized for efficient sorting."""
    candidate_buckets = np.flatnonzero(np.diff(offsets) > 1)
    sizes = np.diff(offsets)[candidate_buckets]
    batch_bounds = find_run_offsets(
        lengths_to_offsets(sizes)[:-1]
        * stretches.itemsize
        * (len(stretches) - WORDS)
        // _SORTED_BYTES
    )
    for batch_slice in map(slice, batch_bounds[:-1], batch_bounds[1:]):
        yield concat_ranges(
            offsets[candidate_buckets[batch_slice]], sizes[batch_slice]
        ), lengths_to_offsets(sizes[batch_slice])


def _find_first_and_duplicates(
    stretches: np.ndarray,
    segment_idx: np.ndarray,
    suffix_starts: np.ndarray,
    bucket_offsets: np.ndarray,
    depth: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes that match to ``depth`` bytes. Return the indices of one earliest per group and of all later ones.

    Suffix ``i`` starts ``suffix_starts[i]`` bytes into segment ``segment_idx[i]``.
    """
    words = stretches[WORDS:].T.copy()
    text = HashedText(words.view(np.uint8).ravel())
    order, lcp = text.suffix_array(
        segment_idx * words.strides[0] + suffix_starts, bucket_offsets, depth
    )
    group_offsets = np.append(np.flatnonzero(lcp < depth), len(order))
    group_ids = owners(group_offsets)
    corpus_positions = (
        _corpus_sort_keys(*stretches[DOC_ID:COUNT])[segment_idx] + suffix_starts
    )[order]
    is_duplicate = (
        corpus_positions
        > np.minimum.reduceat(corpus_positions, group_offsets[:-1])[group_ids]
    )
    return (
        order[~is_duplicate][find_run_offsets(group_ids[~is_duplicate])[:-1]],
        order[is_duplicate],
    )


def _corpus_sort_keys(
    doc_ids: np.ndarray, tiebreakers: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a corpus-order sort key for each suffix. Adding an offset gives the key of a later suffix in its text."""
    order = np.lexsort((tiebreakers, doc_ids))
    doc_ranks = np.zeros(len(starts), np.int64)
    doc_ranks[order] = owners(
        np.union1d(
            find_run_offsets(doc_ids[order]), find_run_offsets(tiebreakers[order])
        )
    )
    return doc_ranks << 32 | starts
