"""NumPy and Arrow array helpers shared by the computations that run on executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def factorize(values: pa.ChunkedArray | pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as 0-based integer codes, in order of first appearance."""
    array = (
        values.combine_chunks()
        if isinstance(values, pa.ChunkedArray)
        else pa.array(values)
    )
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def flatten_lists(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Flatten a list array into a one-dimensional NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def parent_indices(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Return the source row index of each element of ``flatten_lists(lists)``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths)


def to_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return flatten_lists(vectors).reshape(len(vectors), -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split the rows into consecutive slices with a total cost of about ``budget`` each."""
    starts = np.unique((np.cumsum(costs) - costs) // budget, return_index=True)[1]
    return map(slice, starts, [*starts[1:], len(costs)])


def top_k_indices_per_group(
    group_ids: np.ndarray, sort_keys: Sequence[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each group's first ``k`` rows by ``sort_keys``."""
    sorted_indices = np.lexsort((*reversed(sort_keys), group_ids))
    group_sizes = np.bincount(group_ids)
    ranks = concat_ranges(np.ones_like(group_sizes), group_sizes)
    return sorted_indices[ranks <= k], ranks[ranks <= k]
