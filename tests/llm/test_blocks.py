"""Tests for integer packing and temporary staging tables."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa

from playerpulse.llm import blocks
from playerpulse.workspace import stage, temporary_stage
from tests.support import collect_sorted_tuples


def test_pack_unpack_round_trips_boundary_integers():
    boundaries = [
        boundary + delta
        for boundary in (0, 0xE000, 2**16, 2**21 - 1, 2**32)
        for delta in (-1, 0, 1)
    ]
    values = np.array([*boundaries, -(2**63), 2**63 - 1])
    offsets = np.array([0, 5, 5, 11, 17])
    packed = pa.record_batch(blocks.pack(values, offsets))
    assert [part.tolist() for part in blocks.unpack(packed)] == [
        values.tolist(),
        offsets.tolist(),
    ]
    assert [part.tolist() for part in blocks.unpack(packed.slice(1, 2))] == [
        values[5:11].tolist(),
        [0, 0, 6],
    ]


def test_temporary_stage_removes_only_its_own_directory(spark):
    staged_df = stage(spark.range(1))
    with temporary_stage(staged_df, spark.range(1, 3)) as temp_df:
        assert collect_sorted_tuples(temp_df) == [(0,), (1,), (2,)]
        (temp_dir,) = {Path(urlparse(uri).path).parent for uri in temp_df.inputFiles()}
        assert temp_dir.exists()
    assert not temp_dir.exists() and collect_sorted_tuples(staged_df) == [(0,)]
