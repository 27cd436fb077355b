"""Count SentencePiece tokens without materializing them.

An Aho-Corasick automaton finds every piece in a word, ordered by end position. A Viterbi search over the matches
keeps only the best score and that path's piece count at each position. The paths themselves are not stored.
"""

from array import array
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import segment_sums
from rollbook.llm.pieces import NO_MERGE_RANK, PieceVocabulary
from rollbook.llm.texts import add_text_columns, to_bytes_objects
from rollbook.llm.word_cache import WordCache, broadcast_tokenizer

# (index of the last character, (length, score, rank, closing ranks, number of token ids))
Match = tuple[int, tuple[int, float, int, tuple[int, ...], int]]


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text excluding BOS and EOS tokens, without a shuffle.

    Null or empty texts have 0 tokens. Tie-breaking follows SentencePiece: scores accumulate in single precision,
    tied paths resolve to the longest last piece, and tied merges to the leftmost. Unlike in SentencePiece, the
    score resets to 0 for each word, so rounding does not depend on the preceding text. Duplicate rows are counted
    separately, and empty input produces empty output.
    """
    counter = broadcast_tokenizer(docs.sparkSession, TokenCounter(vocabulary))
    return add_text_columns(
        docs, "n_tokens long", lambda texts: [counter.value.count(texts)]
    )


class TokenCounter:
    def __init__(self, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        self._alphabet = frozenset(
            piece.text for piece in vocabulary.pieces if len(piece.text) == 1
        )
        self._cache = WordCache()

    def count(self, texts: pa.StringArray) -> np.ndarray:
        count_fn = _count_by_merges if self._vocabulary.is_bpe else _count_by_scores
        words = self._vocabulary.cutter.words(texts)
        counts = self._cache.results(
            to_bytes_objects(words.distinct),
            lambda misses: [count_fn(self._matches(word.decode())) for word in misses],
        )
        return segment_sums(np.array(counts, np.int64)[words.index], words.offsets)

    def _matches(self, word: str) -> list[Match]:
        """Return matches by end position, longest first. Each out-of-vocabulary character gets its own match."""
        matches = list(self._automaton.iter(word))
        if self._alphabet.issuperset(word):
            return matches
        score = self._vocabulary.unknown_score
        byte_fallback = bool(self._vocabulary.byte_ids)
        for i, char in enumerate(word):
            if char not in self._alphabet:
                matches.append(
                    (
                        i,
                        (
                            1,
                            score,
                            NO_MERGE_RANK,
                            (NO_MERGE_RANK, NO_MERGE_RANK),
                            len(char.encode()) if byte_fallback else 1,
                        ),
                    )
                )
        return sorted(matches, key=lambda match: match[0])

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._vocabulary.pieces:
            automaton.add_word(
                piece.text, (len(piece.text), piece.score, piece.rank, piece.closes, 1)
            )
        automaton.make_automaton()
        return automaton


# In both searches, index i describes the best path ending at character i, and index -1 the empty path.


def _count_by_scores(matches: list[Match]) -> int:
    n_states = matches[-1][0] + 2
    scores = array("f", [0]) * n_states
    counts = [0] * n_states
    candidate_f32 = array("f", [0])
    for end, (length, score, _, _, n_ids) in matches:
        candidate_f32[0] = scores[end - length] + score
        if not counts[end] or candidate_f32[0] > scores[end]:
            scores[end], counts[end] = candidate_f32[0], counts[end - length] + n_ids
    return counts[-2]


def _count_by_merges(matches: list[Match]) -> int:
    """Count BPE tokens. Each position has one valid path, so take the first match compatible with its predecessor."""
    n_states = matches[-1][0] + 2
    counts = [0] * n_states
    closing_ranks_at = [()] * n_states
    merges = []
    for end, (length, _, rank, closing_ranks, n_ids) in matches:
        boundary = end - length
        if not counts[end]:
            prev_ranks = closing_ranks_at[boundary]
            for merge_boundary, merge_end, merge_rank in reversed(merges):
                if merge_end <= boundary:
                    counts[end], closing_ranks_at[end] = (
                        counts[boundary] + n_ids,
                        closing_ranks,
                    )
                    break
                overlap = boundary - merge_boundary
                if (
                    0 < overlap < len(prev_ranks)
                    and prev_ranks[~overlap]
                    > merge_rank
                    <= closing_ranks[merge_end - boundary]
                ):
                    break
            else:
                counts[end], closing_ranks_at[end] = (
                    counts[boundary] + n_ids,
                    closing_ranks,
                )
        if length > 1:
            merges.append((boundary, end, rank))
    return counts[-2]
