"""Test that hash arrays return stored values using a bounded number of memory mappings, regardless of shard count."""

from pathlib import Path

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from rollbook.llm.mapped_arrays import (
    MOST_MAPPED_FILES,
    MOST_SHARDS_PER_FILE,
    ArrayFolder,
    HashArrays,
)
from rollbook.storage.task_files import TaskLocation


def populate_random_hashes(arrays, count):
    """Store `count` random hashes. Return them followed by `count` absent hashes, and the expected lookup values."""
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 2 * count, np.uint64)
    hashes[:2] = 0, (1 << 64) - 1
    values = np.array(
        [np.arange(2 * count) % 300 + 1, np.arange(2 * count) % 7 / 7]
    ) * (np.arange(2 * count) < count)
    shards_by_file = {}
    for shard, packed in arrays.packed_shards(hashes[:count], values[:, :count]):
        shards_by_file.setdefault(shard // arrays.per_file, {})[shard] = packed
    for shards in shards_by_file.values():
        arrays.write_file(shards)
    return hashes, values


def test_memory_mapping_count_is_bounded_with_over_20k_shards(tmp_path):
    folder = ArrayFolder(
        TaskLocation(tmp_path.as_uri(), LocalFileSystem(), str(tmp_path))
    )
    arrays = HashArrays(
        folder, "counts", shards=20_001, width=2, per_file=MOST_SHARDS_PER_FILE
    )
    hashes, values = populate_random_hashes(arrays, 60_000)
    assert arrays.can_be_mapped
    assert np.array_equal(arrays.lookup(hashes), values)
    assert (
        0
        < Path("/proc/self/maps").read_text().count(str(tmp_path))
        == 626
        <= MOST_MAPPED_FILES
    )


@pytest.mark.parametrize("shards, count", [(5, 50_000), (20_000_000, 30)])
def test_compact_array_lookup_on_filesystem_without_mmap_support(
    tmp_path, shards, count
):
    (tmp_path / "model").mkdir()
    folder = ArrayFolder(
        TaskLocation(
            "store:/model", SubTreeFileSystem(str(tmp_path), LocalFileSystem()), "model"
        )
    )
    arrays = HashArrays(folder, "counts", shards, width=2, compact=True, per_file=3)
    hashes, values = populate_random_hashes(arrays, count)
    assert arrays.can_be_mapped == (shards == 5)
    assert np.array_equal(arrays.lookup(hashes), values)
