"""Token ids of whole text columns with a vocabulary file of the tokenizers library.

Vocabularies that split texts into words, numbers and symbols before merging
never build a token across certain places, such as a single space between two
visible characters. Texts are cut there, and each process encodes most
distinct units only once. The ids are those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from flotilla.llm.text_arrays import prefix_sums, row_blocks, span_hashes, utf8_rows

# Text bytes whose distinct units are sought together, and whose ids are laid out at once;
# a longer text is handled alone.
TEXT_BYTES, LAYOUT_BYTES = 1 << 21, 1 << 20
# Units whose ids a process remembers, about, and the bytes below which a unit is worth it.
KNOWN_UNITS, KNOWN_BYTES = 500_000, 40
# Distinct units looked up at once.
SOUGHT_UNITS = 100_000
# Distinct units encoded at once.
ENCODED_UNITS = 20_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


class UnitEncoder:
    """Encodes units of text and remembers the ids of short ones, by a 64-bit hash of their bytes.

    ``encode`` gets up to ``at_once`` strings and returns their ids in one
    array and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], at_once: int):
        self.encode, self.at_once = encode, at_once
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        # where the ids of each hash start, and how many there are
        self.first, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``units`` in one array, and how many each has."""
        data, offsets = utf8_rows(units)
        hashes = span_hashes(prefix_sums(data), offsets[:-1], offsets[1:])
        short = np.diff(offsets) < KNOWN_BYTES
        at = np.searchsorted(self.hashes, hashes)
        seen = short & (np.append(self.hashes, np.uint64(0))[at] == hashes) & (at < len(self.hashes))
        new = np.flatnonzero(~seen)
        found = [self.encode(units.take(pa.array(new[k:k + self.at_once])).to_pylist())
                 for k in range(0, len(new), self.at_once)]
        new_ids, new_counts = _joined([x for x, _ in found], np.uint32), _joined([x for _, x in found], np.int64)

        first, counts = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        first[seen], counts[seen] = self.first[at[seen]], self.counts[at[seen]]
        first[new], counts[new] = len(self.ids) + np.cumsum(new_counts) - new_counts, new_counts
        ends = np.cumsum(counts)
        source = np.repeat(first - (ends - counts), counts) + np.arange(counts.sum())
        ids = np.concatenate([self.ids, new_ids])[source]
        # frequent units come early, so the first ones are the ones to remember
        if len(self.hashes) < KNOWN_UNITS:
            self._remember(hashes[new], new_ids, new_counts, short[new])
        return ids, counts

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray, short: np.ndarray) -> None:
        ids, hashes, counts = ids[np.repeat(short, counts)], hashes[short], counts[short]
        every = np.concatenate([self.hashes, hashes])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(counts) - counts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])


@lru_cache(maxsize=1)
def _unit_encoder(path: str) -> UnitEncoder:
    tokenizer = load_tokenizer(path)

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.array([len(x) for x in ids], np.int64)

    return UnitEncoder(encode, ENCODED_UNITS)


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each text may be cut without changing its ids.

    These are row starts, a space or newline between two visible characters,
    the character after such a newline, and a full stop or comma after a
    Latin letter. Unicode white space starts with the bytes C2, E1, E2 or E3,
    so characters that may start so are left uncut.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        last, lead = np.roll(data, 1), np.roll(data, 2)
        two_byte = (last >= 0x80) & (last < 0xC0) & (lead >= 0xC3) & (lead < 0xE0)
        after_visible = ((last > 32) & (last < 127)) | two_byte
        after_letter = (((last | 32) >= 97) & ((last | 32) <= 122)) | (
            two_byte & (lead == 0xC3) & (last != 0x97) & (last != 0xB7))
        visible = ((data > 32) & (data < 127)) | ((data >= 0xC3) & ((data < 0xE1) | (data > 0xE3)))
        before_visible = np.append(visible[1:], False)
        newline = (data == 10) & after_visible & before_visible
        cut[:n] = (((data == 32) & after_visible & before_visible) | newline
                   | (((data == 44) | (data == 46)) & after_letter))
        cut[:2] = False
        cut[1:][newline] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:n])


def encode_rows(texts: pa.Array, path: str, end_id: int | None = None
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of each text, followed by ``end_id`` if given, in runs of rows.

    Yields the first row's number, all ids of the run (uint32) and the offset
    at which each row's ids start. Strings of special tokens inside a text are
    read as the vocabulary file says.
    """
    encode = _unit_encoder(path)
    data, offsets = utf8_rows(texts)
    for low, high in row_blocks(offsets, TEXT_BYTES):
        block, rows = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        for first, ids, ends in encode_units(block, rows, _unit_starts(block, rows), encode, end_id):
            yield low + first, ids, ends


def encode_units(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray,
                 encode: UnitEncoder, end_id: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of texts that are cut into units at ``starts``; yields runs as :func:`encode_rows`."""
    for low, high in row_blocks(offsets, TEXT_BYTES):
        a, b = np.searchsorted(starts, [offsets[low], offsets[high]])
        for first, ids, rows in _encode_block(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low],
                                              starts[a:b] - offsets[low], encode, end_id):
            yield low + first, ids, rows


def _encode_block(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, encode: UnitEncoder,
                  end_id: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    bounds = np.append(starts, len(data)).astype(np.int64)
    units = pa.Array.from_buffers(pa.large_string(), len(starts),
                                  [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    coded = units.dictionary_encode()
    unit_of = np.asarray(coded.indices)
    pieces, lengths = [np.zeros(0, np.uint32)], np.zeros(len(coded.dictionary), np.int64)
    for low in range(0, len(lengths), SOUGHT_UNITS):
        ids, counts = encode(coded.dictionary.slice(low, SOUGHT_UNITS))
        lengths[low:low + len(counts)] = counts
        pieces.append(ids)
    unit_ids = np.concatenate(pieces)
    unit_first = np.cumsum(lengths) - lengths
    for low, high in row_blocks(offsets, LAYOUT_BYTES):
        a, b = np.searchsorted(starts, [offsets[low], offsets[high]])
        own = unit_of[a:b]
        counts = lengths[own]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        source = np.repeat(unit_first[own] - (ends - counts), counts) + np.arange(total)
        ids = unit_ids[source]
        in_row = np.searchsorted(starts[a:b], offsets[low:high + 1])
        row_offsets = np.concatenate([[0], ends])[in_row]
        if end_id is not None:
            ids = np.insert(ids, row_offsets[1:], np.uint32(end_id))
            row_offsets = row_offsets + np.arange(len(row_offsets))
        yield low, ids, row_offsets
