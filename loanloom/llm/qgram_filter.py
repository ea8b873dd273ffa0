"""Approximate passage matching within an edit budget: a q-gram filter over diagonal bands, then banded alignment.

By the q-gram lemma, a match of an m-character passage with at most k edits shares at least m + 1 - q(k + 1) of its
q-grams. These lie on at most k + 1 adjacent diagonals, where a diagonal is the text position minus the passage
position. A band with fewer shared q-grams cannot contain a match, so the filter has no false negatives. See
Rasmussen et al., "Efficient q-Gram Filters for Finding All Epsilon-Matches over a Given Length" (2006).

Texts and passages are stored as flat arrays of code points, each with an accompanying array of lengths.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from loanloom.llm.arrays import (
    chunk_by_size,
    distinct,
    positions_in_row,
    parent_row_indices,
    row_starts,
)

# Limits on the number of q-gram hits and alignment cells held in memory at once.
MAX_HITS = 1 << 18
MAX_CELLS = 1 << 17

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SENTINEL_CHAR = np.uint32(0xFFFFFFFF)
_BIN_BITS = 36


@dataclass(frozen=True)
class PassageIndex:
    """Passages with their edit budgets, and a hash table of their q-grams.

    Attributes:
        occupied: Bitmap of indexed q-gram hash prefixes, used as a prefilter to reject most text positions.
        slot_starts: Start index of each hash table slot in `hashes`, `passages` and `offsets`.
        window: If set, any passage substring of this length may match, within the passage's edit budget.
    """

    q: int
    characters: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    occupied: np.ndarray
    slot_starts: np.ndarray
    hashes: np.ndarray
    passages: np.ndarray
    offsets: np.ndarray
    window: int | None

    @classmethod
    def build(
        cls,
        characters: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
        q: int,
        window: int | None = None,
    ) -> "PassageIndex":
        """Build the q-gram index.

        Each edit budget must leave its passage or window at least one shared q-gram. `window` must not exceed the
        length of the shortest passage.
        """
        qgram_counts = lengths - q + 1
        passages = parent_row_indices(qgram_counts)
        offsets = positions_in_row(qgram_counts)
        hashes = _hash_qgrams(characters, q)[row_starts(lengths)[passages] + offsets]
        order = np.argsort(hashes)
        n_slots = 2 << len(hashes).bit_length()
        occupied = np.zeros(8 * n_slots, bool)
        occupied[_bucket_indices(hashes, len(occupied))] = True
        slot_starts = np.append(
            0,
            np.cumsum(np.bincount(_bucket_indices(hashes, n_slots), minlength=n_slots)),
        )
        table = (
            slot_starts.astype(np.int32),
            hashes[order],
            passages[order].astype(np.int32),
        )
        return cls(
            q,
            characters,
            lengths,
            budgets,
            occupied,
            *table,
            offsets[order].astype(np.int32),
            window
        )

    def search(
        self,
        characters: np.ndarray,
        lengths: np.ndarray,
        should_skip: Callable | None = None,
    ) -> dict[str, np.ndarray]:
        """Return matches within budget as `text`, `passage`, `edits`, and `start` and `end` offsets in `characters`.

        The result includes the best match of each passage in each text; overlapping bands may report it twice.
        Pairs for which `should_skip(text, passage)` is true are excluded.
        """
        text, passage, diagonal = self.candidates(characters, lengths)
        pending = (
            np.flatnonzero(~should_skip(text, passage))
            if should_skip
            else np.arange(len(text))
        )
        band, offset = self._windows(characters, passage[pending], diagonal[pending])
        text, passage, diagonal = (
            values[pending[band]] for values in (text, passage, diagonal)
        )
        text_starts = row_starts(lengths)[text]
        bounds = np.stack([text_starts, text_starts + lengths[text]], axis=1)
        edits = np.zeros(len(text), np.int64)
        spans = np.zeros((len(text), 2), np.int64)
        for chunk in chunk_by_size(np.full(len(text), 4 * self._stride), MAX_CELLS):
            align_args = bounds[chunk], passage[chunk], diagonal[chunk], offset[chunk]
            edits[chunk], spans[chunk] = self._align(characters, *align_args)
        matches = {
            "text": text,
            "passage": passage,
            "edits": edits,
            "start": spans[:, 0],
            "end": spans[:, 1],
        }
        return {
            name: values[edits <= self.budgets[passage]]
            for name, values in matches.items()
        }

    def candidates(
        self, characters: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text, passage and first diagonal of every band that meets the q-gram lemma bound.

        Hits are counted in diagonal bins one stride wide, and a band is two adjacent bins. Each text's diagonals
        are shifted by a margin so that no band spans two texts.
        """
        margin = int(self.lengths.max()) + 3 * self._stride
        starts = row_starts(lengths)
        min_hits = self._match_lengths + 1 - self.q * (self.budgets + 1)
        bands = [np.zeros(0, np.int64)]
        for bins, counts in self._count_shared_grams(
            _hash_qgrams(characters, self.q), starts, margin
        ):
            counts[:-1] += np.where(np.diff(bins) == 1, counts[1:], 0)
            bands.append(bins[counts >= min_hits[bins >> _BIN_BITS]])
        passage, first_bin = np.divmod(distinct(np.concatenate(bands)), 1 << _BIN_BITS)
        shifted_diagonal = first_bin * self._stride
        text = (
            np.searchsorted(
                starts + margin * np.arange(len(starts)), shifted_diagonal, "right"
            )
            - 1
        )
        return text, passage, shifted_diagonal - margin * (text + 1)

    @property
    def _stride(self) -> int:
        return int(self.budgets.max()) + 1

    @property
    def _match_lengths(self) -> np.ndarray:
        return (
            self.lengths
            if self.window is None
            else np.full_like(self.lengths, self.window)
        )

    def _windows(
        self, characters: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> tuple:
        """Return the band index and passage offset of every window that meets the q-gram lemma bound on its own.

        The lemma holds for any q. Shorter q-grams would produce too many hits in the hash table, but give a much
        tighter bound within a band.
        """
        if self.window is None:
            return np.arange(len(passage)), np.zeros(len(passage), np.int64)
        q = (self.q + 1) // 2
        width = 4 * self._stride
        max_len = int(self.lengths.max())
        passage_starts = row_starts(self.lengths)
        n_qgrams = self.window - q + 1
        windows = [np.zeros((0, 2), np.int64)]
        for chunk in chunk_by_size(np.full(len(passage), max_len + width), MAX_CELLS):
            passage_ids = passage[chunk, None]
            pattern = self.characters.take(
                passage_starts[passage_ids] + np.arange(max_len), mode="clip"
            )
            text_chars = characters.take(
                diagonal[chunk, None] - self._stride + np.arange(max_len + width),
                mode="clip",
            )
            shared = np.zeros((len(passage_ids), max_len - q + 1), bool)
            for shift in range(width):
                equal = pattern == text_chars[:, shift : shift + max_len]
                shared |= np.logical_and.reduce(
                    [equal[:, i : i + shared.shape[1]] for i in range(q)]
                )
            cum_hits = np.pad(np.cumsum(shared, axis=1), ((0, 0), (1, 0)))
            meets_bound = (
                cum_hits[:, n_qgrams:] - cum_hits[:, :-n_qgrams]
                >= n_qgrams - q * self.budgets[passage_ids]
            )
            in_passage = (
                np.arange(self.window, max_len + 1) <= self.lengths[passage_ids]
            )
            windows.append(np.argwhere(meets_bound & in_passage) + [chunk.start, 0])
        return tuple(np.concatenate(windows).T)

    def _count_shared_grams(
        self, hashes: np.ndarray, text_starts: np.ndarray, margin: int
    ) -> Iterator[tuple]:
        """Yield sorted bins and hit counts for text chunks that overlap by more than the maximum match length."""
        positions = np.flatnonzero(
            self.occupied.take(_bucket_indices(hashes, len(self.occupied)))
        )
        hashes = hashes[positions]
        slots = _bucket_indices(hashes, len(self.slot_starts) - 1)
        starts = self.slot_starts.take(slots)
        sizes = self.slot_starts.take(slots + 1) - starts
        positions += margin * (
            1
            + parent_row_indices(
                np.diff(np.searchsorted(positions, text_starts), append=len(positions))
            )
        )
        for base_chunk in chunk_by_size(sizes, MAX_HITS):
            chunk = slice(
                base_chunk.start,
                np.searchsorted(positions, positions[base_chunk.stop - 1] + margin),
            )
            probe = parent_row_indices(sizes[chunk])
            entry = (starts[chunk] - row_starts(sizes[chunk]))[probe] + np.arange(
                len(probe)
            )
            diagonals = positions[chunk][probe] - self.offsets[entry]
            bins = (
                self.passages[entry].astype(np.int64) << _BIN_BITS
                | diagonals // self._stride
            )
            yield np.unique(
                bins[self.hashes[entry] == hashes[chunk][probe]], return_counts=True
            )

    def _align(
        self,
        characters: np.ndarray,
        bounds: np.ndarray,
        passage: np.ndarray,
        diagonal: np.ndarray,
        offset: np.ndarray,
    ) -> tuple:
        """Return the minimum edit distance and matching text span for each passage or window near its band.

        An alignment deviates from its shared q-grams by at most the edit budget, so the band is widened by one
        stride on each side. Each cell encodes `edits * width + start_diagonal`. A candidate is pruned as soon as
        all its cells exceed the budget, in which case its edit count is only guaranteed to be over budget.
        """
        width = 4 * self._stride
        lengths = self._match_lengths[passage]
        origin = diagonal + offset - self._stride
        pattern_starts = row_starts(self.lengths)[passage] + offset
        cost_cutoff = (self.budgets[passage] + 1) * width
        positions = origin[:, None] + np.arange(lengths.max() + width)
        in_bounds = (positions >= bounds[:, :1]) & (positions < bounds[:, 1:])
        text_chars = np.where(
            in_bounds, characters.take(positions, mode="clip"), _SENTINEL_CHAR
        )

        insertion_costs = np.arange(width, dtype=np.int32) * width
        last_rows = np.zeros((len(passage), width), np.int32)
        active = np.arange(len(passage))
        row = last_rows + np.arange(width, dtype=np.int32)
        for i in range(lengths.max()):
            pattern_chars = self.characters[pattern_starts[active] + i, None]
            costs = row + np.int32(width) * (
                text_chars[active, i : i + width] != pattern_chars
            )
            np.minimum(costs[:, :-1], row[:, 1:] + width, out=costs[:, :-1])
            row = (
                np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
            )
            done = (lengths[active] == i + 1) | (row.min(axis=1) >= cost_cutoff[active])
            last_rows[active[done]] = row[done]
            active, row = active[~done], row[~done]
        edits, start_diagonal = np.divmod(last_rows.min(axis=1), width)
        spans = np.stack(
            [origin + start_diagonal, origin + last_rows.argmin(axis=1) + lengths],
            axis=1,
        )
        return edits, spans.clip(bounds[:, :1], bounds[:, 1:])


def _hash_qgrams(characters: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram starting at each position. Collisions can only add candidates."""
    hashes = np.zeros(max(len(characters) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += characters[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _bucket_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes to bucket indices. The table `size` must be a power of two."""
    return hashes >> np.uint32(33 - size.bit_length())
