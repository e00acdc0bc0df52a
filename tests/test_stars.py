"""Star contraction uses bounded memory and preserves connectivity."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from linkloom.functions.stars import stars


@pytest.mark.parametrize("batch_rows", [7_001, 2_000_000])
def test_peak_memory_does_not_grow_with_edges_per_task(batch_rows):
    def measure_peak_bytes(num_edges: int) -> int:
        leaves = np.arange(10, num_edges + 10)
        batches = pa.table({"src": leaves, "dst": leaves % 10}).to_batches(batch_rows)
        centres = np.full(num_edges + 10, -1)
        tracemalloc.start()
        try:
            for batch in stars(iter(batches), mask=0):
                centres[batch["dst"].to_numpy()] = batch["src"].to_numpy()
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert np.array_equal(centres[leaves], leaves % 10)
        return peak_bytes

    assert measure_peak_bytes(450_000) * 1.2 > measure_peak_bytes(1_800_000)
