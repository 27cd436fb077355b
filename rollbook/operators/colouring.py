"""Graph colouring for many small graphs, one per row, so that no two adjacent nodes share a colour."""

import sys
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_BITS = 64

_RECOLOURING_PASSES = 12


def colour_graph(neighbours: Column) -> Column:
    """Return each node's colour, numbered consecutively from 1, given an array of per-node adjacency bitsets.

    A bitset is an array of ``word`` and ``bits`` structs, where node ``n`` is bit ``n % 64`` of word ``n // 64``. The
    initial pass is a first-fit colouring in descending order of degree, with ties in input order. Iterated greedy passes
    then reorder the colour classes and recolour, which never increases the number of colours and often reduces it
    (Culberson, 1992).
    """

    @F.arrow_udf("array<int>")
    def colour_batch(graphs: pa.Array) -> pa.Array:
        def decode_bitset(words: list[dict]) -> int:
            return sum(
                entry["bits"] % (1 << WORD_BITS) << WORD_BITS * entry["word"]
                for entry in words
            )

        return pa.array(
            [
                _compute_colouring(list(map(decode_bitset, graph.as_py())))
                for graph in graphs
            ],
            pa.list_(pa.int32()),
        )

    return colour_batch(neighbours)


def _compute_colouring(neighbours: Sequence[int]) -> list[int]:
    groups = _colour_first_fit(
        neighbours,
        sorted(range(len(neighbours)), key=lambda node: -neighbours[node].bit_count()),
    )
    for iteration in range(_RECOLOURING_PASSES):
        reordered = (
            sorted(groups, key=len, reverse=True)
            if iteration % 3 == 2
            else reversed(groups)
        )
        groups = _colour_first_fit(
            neighbours, [node for group in reordered for node in group]
        )
    colour_by_node = {
        node: colour for colour, group in enumerate(groups, start=1) for node in group
    }
    return [colour_by_node[node] for node in range(len(neighbours))]


def _colour_first_fit(
    neighbours: Sequence[int], order: Iterable[int]
) -> list[list[int]]:
    groups, conflict_masks = [], []
    for node in order:
        free_colour = next(
            (
                colour
                for colour, mask in enumerate(conflict_masks)
                if not mask >> node & 1
            ),
            len(groups),
        )
        if free_colour == len(groups):
            groups.append([])
            conflict_masks.append(0)
        groups[free_colour].append(node)
        conflict_masks[free_colour] |= neighbours[node]
    return groups
