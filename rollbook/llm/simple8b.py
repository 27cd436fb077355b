"""Vectorized Simple-8b encoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of a 64-bit word are its *selector*, which gives the count and bit width of the values packed into
the other 60 bits, starting at the least significant bit. Selector 0 is an *escape*: its word holds the top four bits
of the single value in the next word. Words never span blocks, so decoding can start at any block.
"""

import numpy as np

from rollbook.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])
SELECTOR_WIDTHS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
_ESCAPE_SELECTOR = 0
_PAYLOAD_BITS = np.uint64(60)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack the values into 64-bit words. Return the words and the number of words in each block."""
    values = values.astype(np.uint64)
    best_selectors = _choose_selectors(values)
    starts = _find_word_starts(
        np.maximum(SELECTOR_COUNTS, 1).astype(np.uint8)[best_selectors]
    )
    selectors = np.maximum(best_selectors[starts], 1)

    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        value_starts = starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= values[slot:].take(value_starts) << np.uint64(
                slot * SELECTOR_WIDTHS[selector]
            )
        words[word_idx] |= payload & _bit_mask(_PAYLOAD_BITS)

    escape_idx = np.flatnonzero(best_selectors[starts] == _ESCAPE_SELECTOR)
    words = np.insert(words, escape_idx, values[starts[escape_idx]] >> _PAYLOAD_BITS)
    return words, np.bincount(np.append(starts, starts[escape_idx]) // BLOCK_VALUES)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the values of one or more complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        value_starts = starts[word_idx]
        payload = words[word_idx]
        width = np.uint64(SELECTOR_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            values[slot:][value_starts] = payload & _bit_mask(width)
            payload >>= width
    escape_idx = np.flatnonzero(selectors == _ESCAPE_SELECTOR)
    values[starts[escape_idx]] |= words[escape_idx] << _PAYLOAD_BITS
    return values


def _bit_mask(num_bits: int) -> np.uint64:
    return np.uint64((1 << int(num_bits)) - 1)


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most values from there without crossing a block boundary."""
    # Float rounding can overestimate the bit width of a value above 2 ** 53. This may cost an escape but is lossless.
    max_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, dtype=np.int16), len(values)
    )
    selectors = (max_widths <= int(SELECTOR_WIDTHS[1])).astype(np.uint8)
    for selector in range(2, len(SELECTOR_COUNTS)):
        count_delta = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector - 1]
        max_widths = np.maximum(max_widths[:-count_delta], max_widths[count_delta:])
        fits = (max_widths <= int(SELECTOR_WIDTHS[selector])) & (
            remaining_in_block[: len(max_widths)] >= int(SELECTOR_COUNTS[selector])
        )
        if not fits.any():
            break
        selectors[: len(fits)] += fits
    return selectors


def _find_word_starts(strides: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value by following ``strides`` through all blocks in lockstep."""
    is_start = np.zeros(len(strides), bool)
    positions = np.arange(0, len(strides), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + strides[positions]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(strides))
        ]
    return np.flatnonzero(is_start)
