"""A run-length compressed Burrows-Wheeler transform (BWT) index of one shard of strings, and its matching statistics.

The index stores a few integers per BWT run, with suffix-array samples only at run boundaries (Gagie, Navarro and
Prezza, "Optimal-time text indexing in BWT-runs bounded space", 2018). Matching statistics are streamed from right
to left, and the text is accessed only at run boundaries (Boucher et al., "PHONI", 2021).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from coldframe.llm.arrays import sliding_uint64, lengths_to_offsets, run_offsets

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = (1 << _POSITION_BITS) - 1


class RunLengthIndex(NamedTuple):
    """A run-length BWT whose rows are the sorted suffixes of all copies of all strings.

    Duplicate strings only lengthen runs and take no extra space.
    """

    text: np.ndarray  # the distinct strings, each followed by a terminator
    ends: np.ndarray  # the text position of each string's terminator
    end_rows: np.ndarray  # the row of the terminator of each string's first copy
    run_rows: np.ndarray  # the first row of each run, followed by the total row count
    run_targets: np.ndarray  # the LF mapping of each run's first row
    run_symbols: np.ndarray
    first_samples: np.ndarray  # the text position of the symbol in each run's first row
    last_samples: np.ndarray  # the text position of the symbol in each run's last row


def build_index(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray
) -> RunLengthIndex:
    """Index the strings ``data[offsets[i]:offsets[i + 1]]``, where string ``i`` occurs ``copies[i]`` times.

    Symbols are bytes or unsigned 32-bit integers.
    """
    symbol_ids = (
        data.astype(np.uint16)
        if data.itemsize == 1
        else np.unique(data, return_inverse=True)[1]
    )
    symbols = np.insert(symbol_ids + 1, offsets[1:], 0)
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(
            f"a shard holds at most {MAX_SYMBOLS} symbols, not {len(symbols)}"
        )
    ends = offsets[1:] + np.arange(len(copies))
    suffix_array = _build_suffix_array(symbols)
    row_offsets = lengths_to_offsets(
        np.repeat(copies, np.diff(offsets) + 1)[suffix_array]
    )
    prev_positions = suffix_array - 1
    prev_positions[prev_positions < 0] = len(symbols) - 1
    bwt = symbols[prev_positions]

    run_boundaries = run_offsets(bwt)
    run_rows = row_offsets[run_boundaries]
    run_symbols = bwt[run_boundaries[:-1]]
    runs_by_symbol = np.argsort(run_symbols, kind="stable")
    run_targets = np.empty(len(runs_by_symbol), np.int64)
    run_targets[runs_by_symbol] = lengths_to_offsets(np.diff(run_rows)[runs_by_symbol])[
        :-1
    ]
    return RunLengthIndex(
        text=(symbols - 1).astype(data.dtype),
        ends=ends,
        end_rows=row_offsets[np.argsort(suffix_array[: len(ends)])],
        run_rows=run_rows,
        run_targets=run_targets,
        run_symbols=run_symbols,
        first_samples=prev_positions[run_boundaries[:-1]],
        last_samples=prev_positions[run_boundaries[1:] - 1],
    )


def matching_statistics(index: RunLengthIndex) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position of ``index.text``.

    This is the larger of the longest common prefix (LCP) lengths with the rows above and below. Adjacent rows within a
    run stay adjacent under the LF mapping, so their LCP grows by one; at a run boundary the suffix-array samples
    identify the new adjacent row.
    """
    boundary_lcp_above, boundary_lcp_below = _matches_across_runs(index)
    lengths = np.diff(index.ends, prepend=-1) - 1
    longest_first = np.argsort(-lengths)
    ends = index.ends[longest_first]
    row = index.end_rows[longest_first]
    lcp_above = lcp_below = np.zeros(len(ends), np.int32)
    match_lengths = np.zeros(len(index.text), np.int32)

    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    for step, n_active in enumerate(active_counts, start=1):
        row = row[:n_active]
        next_run = index.run_rows.searchsorted(row, "right")
        run = next_run - 1
        offset_in_run = row - index.run_rows[run]
        lcp_above = np.where(
            offset_in_run == 0, boundary_lcp_above[run], lcp_above[:n_active] + 1
        )
        lcp_below = np.where(
            row + 1 == index.run_rows[next_run],
            boundary_lcp_below[run],
            lcp_below[:n_active] + 1,
        )
        match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        row = index.run_targets[run] + offset_in_run
    return match_lengths


def _matches_across_runs(index: RunLengthIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP of each run's first row with the previous same-symbol run, and of its last row with the next."""
    runs_by_symbol = np.argsort(index.run_symbols, kind="stable")
    prev_runs = runs_by_symbol[:-1]
    next_runs = runs_by_symbol[1:]
    lcp_above, lcp_below = np.zeros((2, len(runs_by_symbol)), np.int32)
    lcp_above[next_runs] = lcp_below[prev_runs] = _common_prefix_length(
        index, index.last_samples[prev_runs], index.first_samples[next_runs]
    )
    return lcp_above, lcp_below


def _common_prefix_length(
    index: RunLengthIndex, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length in symbols for each pair of text positions, stopping at the end of either string."""
    width = index.text.itemsize
    string_ends = np.repeat(
        index.ends.astype(np.int32), np.diff(index.ends, prepend=-1)
    )
    remaining_bytes = width * (string_ends - np.arange(len(index.text), dtype=np.int32))
    limit = np.minimum(remaining_bytes[left], remaining_bytes[right])
    chunks = sliding_uint64(index.text.view(np.uint8))[::width].copy()

    length = _common_prefix_bytes(chunks[left], chunks[right]).astype(np.int32)
    byte_offset = 8
    active = np.flatnonzero((length == byte_offset) & (limit > byte_offset))
    while len(active):
        matched_bytes = _common_prefix_bytes(
            chunks[left[active] + byte_offset // width],
            chunks[right[active] + byte_offset // width],
        )
        length[active] += matched_bytes
        byte_offset += 8
        active = active[(matched_bytes == 8) & (limit[active] > byte_offset)]
    return np.minimum(length, limit) // width


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of 8-byte chunks."""
    diff_bits = left ^ right
    return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each round sorts only the suffixes that are still tied."""
    size = len(symbols)
    symbol_bits = int(symbols.max() + 1).bit_length()
    prefix_length = 2 * _POSITION_BITS // symbol_bits
    padded = np.append(symbols + 1, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    # A suffix's rank is the first row of its tie group plus one. The extra entry is a sentinel for positions past the end.
    ranks = np.zeros(size + 1, np.int32)
    rows = positions = np.arange(size)
    while len(rows):
        keys <<= _POSITION_BITS
        keys |= positions
        keys.sort()
        suffix_array[rows] = positions = keys & MAX_SYMBOLS
        keys >>= _POSITION_BITS
        is_group_start = np.ones(len(rows) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        ranks[positions] = new_ranks = (
            np.maximum.accumulate(rows * is_group_start[:-1]) + 1
        )

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, positions = rows[tied], positions[tied]
        keys = new_ranks[tied] << _POSITION_BITS
        keys |= ranks.take(positions + prefix_length, mode="clip")
        prefix_length *= 2
    return suffix_array
