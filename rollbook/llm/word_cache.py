"""Per-word result caching. A few hundred thousand distinct words cover nearly all of any text."""

from collections.abc import Callable, Sequence
from itertools import compress, islice, repeat
from operator import is_

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Longer words rarely repeat, and caching them would make memory usage unbounded.
_MAX_CACHED_WORD_LENGTH = 40


class WordCache:
    """Caches results for the first ``capacity`` words seen, which will include the most frequent ones."""

    def __init__(self, capacity: int = 690_000):
        self._capacity = capacity
        self._known = {}

    def results(
        self, words: Sequence[bytes], compute: Callable[[list[bytes]], Sequence]
    ) -> list:
        """Return the result for each of the distinct ``words``, passing all cache misses to ``compute`` in one batch."""
        results = list(map(self._known.get, words))
        miss_indices = list(
            compress(range(len(words)), map(is_, results, repeat(None)))
        )
        if miss_indices:
            for i, result in zip(
                miss_indices, compute([words[i] for i in miss_indices]), strict=True
            ):
                results[i] = result
            new_entries = (
                (words[i], results[i])
                for i in miss_indices
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
            )
            self._known.update(islice(new_entries, self._capacity - len(self._known)))
        return results


def broadcast_tokenizer(spark: SparkSession, tokenizer: object) -> Broadcast:
    """Broadcast a tokenizer. Each worker reuses its copy, and therefore its cache, across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(tokenizer),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
