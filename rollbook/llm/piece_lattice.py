"""Optimal subword segmentation, implemented as a lattice search in Spark SQL.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches form the
edges of the word's lattice. They are grouped by word, and ``aggregate`` runs the Viterbi algorithm over them.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.columns import let
from rollbook.llm.pieces import PieceVocabulary

# Minimum number of edges per chunk, large enough that a typical word fits in a single chunk.
_LEAST_STRETCH = 256


def segment_words(
    words: DataFrame, key: Sequence[str], vocabulary: PieceVocabulary
) -> DataFrame:
    """Return the ``piece_ids`` of each non-empty, normalized ``word``, identified by the ``key`` columns.

    No shuffle is needed if the input is partitioned by a subset of the key. Only the vocabulary is broadcast.
    """
    max_piece_length = max(len(piece.text) for piece in vocabulary.pieces)
    # A regex scans a long word once, whereas ``substring`` would rescan from the start for every position.
    windows = F.regexp_extract_all(
        "word", F.lit(f"(?s)(?=(.{{1,{max_piece_length}}}))."), 1
    )
    substrings = (
        words.select(*key, F.posexplode(windows).alias("start", "window"))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("window"))))
        .withColumn("text", F.left("window", "length"))
    )
    matches = substrings.join(
        F.broadcast(_build_piece_table(words.sparkSession, vocabulary)), "text", "left"
    )
    edge = F.struct(
        (F.col("start") + F.col("length")).alias("end"),
        "start",
        F.coalesce("spelling", _fallback_encoding(F.col("text"), vocabulary)).alias(
            "spelling"
        ),
        F.coalesce("score", F.lit(vocabulary.unknown_score).cast("float")).alias(
            "score"
        ),
        "rank",
        "closes",
    )
    edges = matches.where(
        F.col("spelling").isNotNull() | (F.col("length") == 1)
    ).select(*key, edge.alias("edge"))
    lattices = edges.groupBy(*key).agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )
    encoded_ids = let(
        F.col("edges"),
        lambda lattice: _viterbi_encoding(lattice, max_piece_length, vocabulary.is_bpe),
    )
    return lattices.select(
        *key,
        F.split(F.rtrim(encoded_ids.cast("string")), " ")
        .cast("array<int>")
        .alias("piece_ids"),
    )


def _build_piece_table(spark: SparkSession, vocabulary: PieceVocabulary) -> DataFrame:
    """Build the piece lookup table.

    ``spelling`` holds decimal ids, each followed by a space. It is binary so that appending in ``aggregate`` is cheap.
    """
    texts, ids, scores, ranks, boundary_ranks = zip(*vocabulary.pieces, strict=True)
    columns = {
        "text": texts,
        "spelling": [b"%d " % piece_id for piece_id in ids],
        "score": pa.array(scores, pa.float32()),
        "rank": pa.array(ranks, pa.int32()),
        "closes": pa.array(boundary_ranks, pa.list_(pa.int32())),
    }
    return spark.createDataFrame(pa.table(columns))


def _fallback_encoding(character: Column, vocabulary: PieceVocabulary) -> Column:
    if not vocabulary.byte_ids:
        return F.lit(b"%d " % vocabulary.unknown_id)
    byte_encodings = F.split(
        F.lit(",".join(f"{byte_id} " for byte_id in vocabulary.byte_ids)), ","
    )
    byte_values = (
        F.conv(F.substring(F.hex(character), pos, 2), 16, 10).cast("int")
        for pos in (1, 3, 5, 7)
    )
    return F.concat_ws(
        "", *(F.get(byte_encodings, value) for value in byte_values)
    ).cast("binary")


def _viterbi_encoding(edges: Column, max_piece_length: int, is_bpe: bool) -> Column:
    """Return the encoded ids of the best path through the lattice.

    Edges must be sorted by end and start, so that ties go to the path with the longest last piece.

    The state holds the best path to each position where an edge can still start, furthest first. Appending to
    ``spelling`` copies it, which would take quadratic time for a very long word. Edges are therefore processed in
    chunks: a path stores only the ids from its own chunk, and ``parent`` is a backpointer into the previous chunk.
    """

    def make_path(*fields: Column) -> Column:
        names = ("end", "last_edge", "score", "parent", "spelling")
        return F.struct(
            *(field.alias(name) for field, name in zip(fields, names, strict=True))
        )

    def relax_edge(paths: Column, edge_index: Column) -> Column:
        edge, furthest = edges[edge_index], paths[0]
        prefix = paths[furthest["end"] - edge["start"]]
        score = prefix["score"] + edge["score"]
        is_new_end = edge["end"] > furthest["end"]
        if is_bpe:
            is_better = is_new_end & ~_merges_across_boundary(
                edges, prefix["last_edge"], edge_index
            )
        else:
            is_better = is_new_end | (score > furthest["score"])
        extended = make_path(
            edge["end"],
            edge_index,
            score,
            prefix["parent"],
            F.concat(prefix["spelling"], edge["spelling"]),
        )
        retained = F.when(~is_new_end, F.slice(paths, 2, max_piece_length)).when(
            F.size(paths) > max_piece_length, F.slice(paths, 1, max_piece_length)
        )
        return F.when(
            is_better, F.array_prepend(retained.otherwise(paths), extended)
        ).otherwise(paths)

    def make_child_path(parent: Column, parent_index: Column) -> Column:
        return make_path(
            parent["end"],
            parent["last_edge"],
            parent["score"],
            parent_index,
            F.lit(b""),
        )

    def process_chunk(states: Column, chunk_start: Column) -> Column:
        edge_indices = F.sequence(
            chunk_start, F.least(chunk_start + chunk_size, F.size(edges)) - 1
        )
        return F.array_prepend(
            states,
            F.aggregate(
                edge_indices, F.transform(states[0], make_child_path), relax_edge
            ),
        )

    def backtrack(suffix: Column, paths: Column) -> Column:
        parent = paths[suffix["parent"]]
        return parent.withField(
            "spelling", F.concat(parent["spelling"], suffix["spelling"])
        )

    chunk_size = F.greatest(F.lit(_LEAST_STRETCH), F.sqrt(F.size(edges)).cast("int"))
    empty_path = make_path(
        F.lit(0), F.lit(-1), F.lit(0).cast("float"), F.lit(0), F.lit(b"")
    )
    states = F.aggregate(
        F.sequence(F.lit(0), F.size(edges) - 1, chunk_size),
        F.array(F.array(empty_path)),
        process_chunk,
    )
    return F.aggregate(
        states, empty_path, backtrack, lambda best_path: best_path["spelling"]
    )


def _merges_across_boundary(
    edges: Column, left_index: Column, right_index: Column
) -> Column:
    """Check whether BPE would merge across the boundary between two adjacent edges.

    Any edge that spans the boundary sorts between the two, so only that range is searched.
    """

    def merges_first(candidate: Column, left: Column, right: Column) -> Column:
        return (
            (candidate["start"] < right["start"])
            & (candidate["end"] > right["start"])
            & (candidate["start"] >= left["start"])
            & (candidate["rank"] < left["closes"][candidate["start"] - left["start"]])
            & (candidate["rank"] <= right["closes"][candidate["end"] - right["start"]])
        )

    def any_merges_first(left_edge_index: Column) -> Column:
        candidate_indices = F.sequence(right_index - 1, left_edge_index + 1, F.lit(-1))
        has_earlier_merge = F.exists(
            candidate_indices,
            lambda i: merges_first(
                edges[i], edges[left_edge_index], edges[right_index]
            ),
        )
        return (
            (left_edge_index >= 0)
            & (right_index > left_edge_index + 1)
            & has_earlier_merge
        )

    return let(left_index, any_merges_first)
