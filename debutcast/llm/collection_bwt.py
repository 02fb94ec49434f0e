"""Column-wise construction of the Burrows-Wheeler transform (BWT), LCP array and suffix array of a string collection.

Strings are processed right to left, and each pass inserts one more suffix of every string.
A suffix's position is derived from that of the suffix it extends by counting earlier occurrences of
the same symbol (LF mapping), so suffixes are never compared. Each pass reads the previous state and
writes the next one sequentially, holding one block in memory.

See Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of string
collections" (2013), and Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very
large collections of strings" (2016).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from debutcast.llm.batches import is_first_of_run, sizes_to_offsets
from debutcast.llm.task_files import resolve_filesystem

# One entry per suffix: its start offset, the length of its longest common prefix (LCP) with the previous
# suffix in sorted order (``common``), and its preceding ``symbol``. The symbols form the BWT.
ENTRY_DTYPE = np.dtype(
    {
        "names": ["suffix", "common", "symbol"],
        "formats": ["<u4", "<i2", "u1"],
        "offsets": [0, 4, 7],
    }
)

ALPHABET_SIZE = 256
MAX_STRING_LENGTH = np.iinfo(np.int16).max - 1

# Blocks are grouped by symbol using 32-bit sort keys that pack the symbol, the entry's position and a "new" flag.
MAX_BLOCK_ENTRIES = 1 << 23
_SYMBOL_SHIFT = 24
_FIRST_KEYS = np.arange(ALPHABET_SIZE, dtype=np.uint32) << _SYMBOL_SHIFT


class SequentialStore:
    """Storage for entries that are read and rewritten sequentially, in blocks of ``block_entries``.

    Entries stay in memory while they fit in one block, and otherwise spill to a file under ``spill_dir``.
    """

    def __init__(self, spill_dir: str, block_entries: int):
        self._file_system, self._folder = resolve_filesystem(spill_dir)
        self.block_entries = min(block_entries, MAX_BLOCK_ENTRIES)
        self._buffer = np.empty(0, ENTRY_DTYPE)
        self._file: str | None = None

    def blocks(self) -> Iterator[np.ndarray]:
        """Yield the entries in order, one block at a time."""
        if self._file is None:
            yield self._buffer
            return
        with self._file_system.open_input_stream(self._file) as file:
            while block := file.read(self.block_entries * ENTRY_DTYPE.itemsize):
                yield np.frombuffer(block, ENTRY_DTYPE)

    def rewrite(self, blocks: Iterable[np.ndarray], num_entries: int) -> None:
        """Overwrite the store with ``num_entries`` entries. ``blocks`` may lazily read the current contents."""
        if num_entries <= self.block_entries:
            (self._buffer,) = blocks
            return
        new_path = f"{self._folder}/{uuid.uuid4().hex}.bwt"
        with self._file_system.open_output_stream(new_path) as file:
            for block in blocks:
                file.write(block.view(np.uint8))
        self.close()
        self._file = new_path

    def close(self) -> None:
        """Clear the buffer and delete this store's spill file, if any."""
        if self._file is not None:
            self._file_system.delete_file(self._file)
        self._buffer, self._file = np.empty(0, ENTRY_DTYPE), None


def build_index(data: np.ndarray, offsets: np.ndarray, store: SequentialStore) -> None:
    """Populate an empty store with the sorted suffixes of the strings ``data[offsets[i]:offsets[i + 1]]``.

    Empty suffixes come first, one per string. Common prefixes never extend past the end of a string.
    A suffix that spans a whole string has no preceding symbol, so its symbol is 0.
    """
    lengths = np.diff(offsets)
    if lengths.max() > MAX_STRING_LENGTH:
        raise ValueError(f"strings may have at most {MAX_STRING_LENGTH} bytes")
    # Strings are left-aligned and become active when the column reaches their end, which keeps the store small.
    ends = offsets[1:][np.argsort(-lengths, kind="stable")]
    active_by_column = np.cumsum(np.bincount(lengths)[::-1])[::-1]
    suffixes = positions = np.empty(0, np.int64)
    num_entries = 0
    position_bits = np.arange(
        0, 2 * min(len(data) + len(lengths), store.block_entries), 2, dtype=np.uint32
    )
    for column in range(lengths.max(), -1, -1):
        num_active = active_by_column[column]
        step = _extend_suffixes(store, positions, num_active, position_bits)
        newly_active = np.arange(len(positions), num_active)
        positions = np.concatenate([newly_active, step.places])
        suffixes = np.concatenate([ends[newly_active], step.suffixes])

        new_entries = np.zeros(num_active, ENTRY_DTYPE)
        new_entries["suffix"] = suffixes
        if column:
            new_entries["symbol"] = data[suffixes - 1]
        num_entries += num_active
        store.rewrite(
            _merge_insertions(store, new_entries, positions, step), num_entries
        )


class _InsertionStep(NamedTuple):
    """Ascending positions (``places``) of the new ``suffixes``, and LCP values (``common``) at the ``revised`` positions."""

    places: np.ndarray
    suffixes: np.ndarray
    revised: np.ndarray
    common: np.ndarray


def _extend_suffixes(
    store: SequentialStore,
    last_inserted: np.ndarray,
    num_empty_suffixes: int,
    position_bits: np.ndarray,
) -> _InsertionStep:
    """Extend the suffixes at ``last_inserted`` by their preceding symbol, computing positions and LCPs in one scan.

    Two suffixes that start with the same symbol are adjacent if no entry between the suffixes they
    extend has that symbol. Their LCP is then one more than the minimum LCP over that range.
    Only the new suffixes and their immediate successors need an LCP update.
    """
    if not len(last_inserted):
        return _InsertionStep(
            last_inserted, last_inserted, last_inserted, last_inserted
        )
    symbol_counts = np.zeros(ALPHABET_SIZE, np.int64)
    min_lcp = np.full(ALPHABET_SIZE, -1)
    block_results, start, prev_block = [], 0, None
    for block in store.blocks():
        if prev_block:
            min_lcp = _min_lcp_since_last_occurrence(min_lcp, *prev_block)
        lcp, keys = _extract_lcp_and_keys(block, position_bits)
        new_idx = (
            last_inserted[
                slice(*last_inserted.searchsorted([start, start + len(block)]))
            ]
            - start
        )
        keys[new_idx] = new_keys = keys[new_idx] | 1
        keys.sort()
        bucket_offsets = np.append(keys.searchsorted(_FIRST_KEYS), len(block))
        key_idx = keys.searchsorted(np.sort(new_keys))

        # A symbol's first entry may follow a new entry from an earlier block, so update it too.
        key_idx = np.sort(
            np.concatenate(
                [
                    key_idx,
                    key_idx + 1,
                    bucket_offsets if prev_block else bucket_offsets[-1:],
                ]
            )
        )
        key_idx = key_idx[is_first_of_run(key_idx)][:-1]

        update_keys = keys[key_idx]
        entry_idx = _decode_positions(update_keys)
        symbol = (update_keys >> _SYMBOL_SHIFT).astype(np.intp)
        rank = key_idx - bucket_offsets[symbol]
        new_lcp = _range_minima(
            lcp,
            np.where(rank > 0, _decode_positions(keys[key_idx - 1]) + 1, 0),
            entry_idx + 1,
        )
        new_lcp = np.where(rank > 0, new_lcp, np.minimum(new_lcp, min_lcp[symbol])) + 1
        block_results.append(
            (
                symbol,
                symbol_counts[symbol] + rank,
                new_lcp,
                (update_keys & 1) > 0,
                block["suffix"][entry_idx],
            )
        )
        symbol_counts += bucket_offsets[1:] - bucket_offsets[:-1]
        start = start + len(block)
        prev_block = (lcp, keys, bucket_offsets)

    symbol, rank, new_lcp, is_new, suffixes = (
        np.concatenate(parts) for parts in zip(*block_results)
    )
    positions = num_empty_suffixes + sizes_to_offsets(symbol_counts)[symbol] + rank
    sort_order = np.argsort(positions, kind="stable")
    new_idx = sort_order[is_new[sort_order]]
    return _InsertionStep(
        positions[new_idx],
        suffixes[new_idx].astype(np.int64) - 1,
        positions[sort_order],
        new_lcp[sort_order],
    )


def _extract_lcp_and_keys(
    block: np.ndarray, position_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's LCP values (plus a trailing maximum sentinel) and sort keys, reading the entries once."""
    upper_halves = np.append(block.view("<u4")[1::2], np.uint32(MAX_STRING_LENGTH))
    lcp = upper_halves.astype(np.int16)
    keys = upper_halves[:-1]
    keys &= _FIRST_KEYS[-1]
    keys |= position_bits[: len(block)]
    return lcp, keys


def _decode_positions(keys: np.ndarray) -> np.ndarray:
    return ((keys >> 1) & (MAX_BLOCK_ENTRIES - 1)).astype(np.intp)


def _min_lcp_since_last_occurrence(
    prev_min: np.ndarray, lcp: np.ndarray, keys: np.ndarray, bucket_offsets: np.ndarray
) -> np.ndarray:
    """Return each symbol's minimum LCP after its last occurrence, through the end of the block, or -1 if unseen."""
    min_to_end = np.minimum.accumulate(lcp[::-1])[::-1]
    return np.where(
        np.diff(bucket_offsets) > 0,
        min_to_end[_decode_positions(keys[bucket_offsets[1:] - 1]) + 1],
        np.minimum(prev_min, min_to_end[0]),
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    # ``reduceat`` also reduces the gaps between ranges. Sorting by descending start keeps those gaps empty.
    desc_order = np.argsort(-starts)
    bounds = np.empty(2 * len(starts), np.intp)
    minima = np.empty(len(starts), values.dtype)
    bounds[::2], bounds[1::2] = starts[desc_order], stops[desc_order]
    minima[desc_order] = np.minimum.reduceat(values, bounds)[::2]
    return minima


def _merge_insertions(
    store: SequentialStore,
    new_entries: np.ndarray,
    positions: np.ndarray,
    step: _InsertionStep,
) -> Iterator[np.ndarray]:
    """Yield the store's blocks with ``new_entries`` inserted at their final ``positions`` and LCP updates applied."""
    old_entries_before = positions - np.arange(len(positions))
    num_read = insert_start = 0
    for block in store.blocks():
        start = num_read + insert_start
        insert_stop = np.searchsorted(
            old_entries_before, num_read + len(block), side="right"
        )
        merged = np.empty(len(block) + insert_stop - insert_start, np.uint64)
        is_old = np.ones(len(merged), dtype=bool)
        is_old[positions[insert_start:insert_stop] - start] = False
        merged[is_old] = block.view(np.uint64)
        merged[positions[insert_start:insert_stop] - start] = new_entries[
            insert_start:insert_stop
        ].view(np.uint64)

        merged = merged.view(ENTRY_DTYPE)
        update_slice = slice(
            *np.searchsorted(step.revised, [start, start + len(merged)])
        )
        merged["common"][step.revised[update_slice] - start] = step.common[update_slice]
        yield merged
        num_read = num_read + len(block)
        insert_start = insert_stop
