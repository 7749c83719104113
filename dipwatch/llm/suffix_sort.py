"""Two-stage suffix sorting of one shard of bytes (Itoh and Tanaka 1999, with the suffix types of Ko and Aluru)."""

import numpy as np

from dipwatch.llm.arrays import run_start_mask, group_slices
from dipwatch.llm.text import sliding_uint64, keep_first_bytes


def build_suffix_array(
    data: np.ndarray, is_selected: np.ndarray, depth: int
) -> np.ndarray:
    """Return the positions in the mask ``is_selected``, sorted by the first ``depth`` bytes of their suffixes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. The L-type order is induced.
    """
    is_s_type = _s_type_mask(data)
    is_required = _with_successors(is_selected, is_s_type)
    s_suffixes = _radix_sort_suffixes(
        data, np.flatnonzero(is_required & is_s_type), depth
    )
    suffix_array = _induced_sort(data, s_suffixes, is_required & ~is_s_type)
    return suffix_array[is_selected[suffix_array]]


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous entry, capped at ``depth``."""
    words = _load_padded_uint64(data, depth)
    lcp = np.zeros(len(suffix_array), np.int64)
    active = np.arange(1, len(suffix_array))
    for offset in range(0, depth, 8):
        diff = (
            words[suffix_array[active] + offset]
            ^ words[suffix_array[active - 1] + offset]
        )
        trailing_zeros = np.bitwise_count(~diff & (diff - np.uint64(1)))
        lcp[active] += trailing_zeros >> 3
        active = active[diff == 0]
    remaining_bytes = len(data) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    return np.minimum(lcp, np.minimum(remaining_bytes, depth))


def _load_padded_uint64(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_uint64(np.concatenate([data, np.zeros(depth, np.uint8)]))


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes.

    All suffixes in a run of equal bytes have the type of the last one. The empty suffix sorts first.
    """
    is_s_type = np.zeros(len(data), bool)
    is_s_type[:-1] = data[:-1] < data[1:]
    ties = np.flatnonzero(data[:-1] == data[1:])
    run_starts = np.flatnonzero(run_start_mask(ties - np.arange(len(ties))))
    run_lengths = np.diff(run_starts, append=len(ties))
    is_s_type[ties] = np.repeat(is_s_type[ties[run_starts] + run_lengths], run_lengths)
    return is_s_type


def _with_successors(is_selected: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask with the successors needed to induce the selected suffixes, through the next S-type suffix."""
    is_required = is_selected.copy()
    frontier = np.flatnonzero(is_selected[:-1] & ~is_s_type[:-1] & ~is_selected[1:]) + 1
    while len(frontier):
        is_required[frontier] = True
        frontier = (
            frontier[~is_s_type[frontier] & (frontier + 1 < len(is_required))] + 1
        )
        frontier = frontier[~is_required[frontier]]
    return is_required


def _radix_sort_suffixes(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes with an MSD radix sort, eight bytes per pass, continuing only with those that are still tied."""
    words = _load_padded_uint64(data, depth)
    order = positions.copy()
    active = np.arange(len(positions))
    groups = np.zeros(len(positions), np.int64)
    for offset in range(0, depth, 8):
        keys = keep_first_bytes(
            words[order[active] + offset], depth - offset
        ).byteswap()
        by_key = np.argsort(keys)
        by_group = np.sort(groups[by_key] << 32 | np.arange(len(active))) & 0xFFFFFFFF
        permutation = by_key[by_group]
        order[active] = order[active[permutation]]
        is_group_start = run_start_mask(groups) | run_start_mask(keys[permutation])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        active = active[is_tied]
        groups = np.cumsum(is_group_start)[is_tied]
    return order


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes from the sorted S-type suffixes.

    Scans the first-byte buckets in order, enqueueing each scanned suffix's predecessor if it is L-type. Within a
    bucket, the induced suffixes come first, in the order they were enqueued.
    """
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]

    def enqueue_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[is_l_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for byte, bucket in zip(*group_slices(data[predecessors])):
            queues[byte].append(predecessors[bucket])

    enqueue_predecessors(np.array([len(data)]))
    s_buckets = dict(zip(*group_slices(data[s_suffixes])))
    sorted_chunks = [s_suffixes[:0]]
    for byte, queue in enumerate(queues):
        while queue:
            sorted_chunks.append(np.concatenate(queue))
            queue.clear()
            enqueue_predecessors(sorted_chunks[-1])
        if byte in s_buckets:
            sorted_chunks.append(s_suffixes[s_buckets[byte]])
            enqueue_predecessors(sorted_chunks[-1])
    return np.concatenate(sorted_chunks)
