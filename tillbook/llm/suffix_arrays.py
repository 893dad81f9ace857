"""NumPy suffix arrays for byte strings of up to a few megabytes."""

import numpy as np

from tillbook.llm.arrays import run_start_mask, run_offsets, sliding_word_view

_WORD_BYTES = 8
_STEPS_PER_LANE = 64


def build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's rank (Larsson and Sadakane, 2007).

    Uses prefix doubling: after an initial sort by the first eight bytes, each pass doubles the
    sorted depth by ordering each group by the ranks ``depth`` bytes ahead. Only groups that still
    have ties are sorted again.
    """
    size = len(text)
    suffix_array = np.arange(size, dtype=np.int32)
    unsorted_idx = np.arange(size, dtype=np.int32)
    rank = np.empty(size, np.int32)
    depth = _WORD_BYTES
    keys = sliding_word_view(np.pad(text, (0, _WORD_BYTES - 1)), ">u8").astype(
        np.uint64
    )
    while len(unsorted_idx):
        key_order = np.argsort(keys)
        suffixes = suffix_array[unsorted_idx] = suffix_array[unsorted_idx][key_order]
        is_group_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(unsorted_idx * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unsorted_idx = unsorted_idx[is_tied]
        suffixes = suffixes[is_tied]
        lookahead = suffixes + np.int64(depth)
        # Suffixes that end within the current depth sort before the rest, shortest first.
        keys = np.where(
            lookahead < size, rank.take(lookahead, mode="clip"), size - 1 - lookahead
        )
        keys += rank[suffixes].astype(np.int64) << 32
        depth *= 2
    return suffix_array, rank


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array, by rank and capped at ``limit`` (Kasai, 2001).

    Suffixes are visited in text order, where the LCP with the lexicographic predecessor drops by at
    most one byte per step. To vectorize this, the text is split into short lanes that advance in
    lockstep.
    """
    size = len(text)
    words = sliding_word_view(np.pad(text, (0, _WORD_BYTES)))
    lcp = np.zeros(size, np.int32)
    lane_lcp = np.zeros(-(-size // _STEPS_PER_LANE), np.int64)
    for step in range(min(_STEPS_PER_LANE, size)):
        suffix = np.arange(step, size, _STEPS_PER_LANE)
        suffix_rank = rank[step::_STEPS_PER_LANE]
        prev_suffix = suffix_array[suffix_rank - 1]
        max_lcp = np.minimum(size - np.maximum(suffix, prev_suffix), limit) * (
            suffix_rank > 0
        )
        lane_lcp = np.maximum(lane_lcp[: len(suffix)] - 1, 0)
        active_lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(active_lanes):
            match_len = lane_lcp[active_lanes]
            diff_bits = (
                words[suffix[active_lanes] + match_len]
                ^ words[prev_suffix[active_lanes] + match_len]
            )
            match_len += np.bitwise_count((diff_bits & -diff_bits) - np.uint64(1)) // 8
            lane_lcp[active_lanes] = match_len
            active_lanes = active_lanes[
                (diff_bits == 0) & (match_len < max_lcp[active_lanes])
            ]
        lane_lcp = lcp[suffix_rank] = np.minimum(lane_lcp, max_lcp)
    return lcp


def sort_windows(
    text: np.ndarray, mask: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the positions selected by ``mask`` by their next ``width`` bytes.

    Returns the sorted positions and the offsets that delimit groups of equal windows.
    """
    suffix_array, rank = build_suffix_array(text)
    group_ids = np.cumsum(
        build_lcp_array(text, suffix_array, rank, width) < width, dtype=np.int32
    )
    is_selected = mask[suffix_array]
    return suffix_array[is_selected], run_offsets(group_ids[is_selected])


class WindowIndex:
    """A sorted index of the distinct windows merged so far, each with its minimum owner."""

    def __init__(self, width: int):
        self._windows = np.zeros(0, f"S{width}")
        self._owners = np.zeros(0, np.int64)

    def merge(
        self, text: np.ndarray, starts: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Upsert distinct windows, given in ascending order, and return their minimum owners so far."""
        windows = sliding_word_view(text, self._windows.dtype)[starts]
        positions = np.searchsorted(self._windows, windows)
        exists = positions < len(self._windows)
        exists[exists] = self._windows[positions[exists]] == windows[exists]
        min_owners = owners.copy()
        min_owners[exists] = np.minimum(owners[exists], self._owners[positions[exists]])
        self._owners[positions[exists]] = min_owners[exists]
        self._windows = np.insert(self._windows, positions[~exists], windows[~exists])
        self._owners = np.insert(self._owners, positions[~exists], owners[~exists])
        return min_owners
