"""SentencePiece ids of whole texts and the way back, by suffix-array matching.

The texts of a batch are cut before spaces, and a process encodes most distinct
units only once. All new units stand in one array whose suffixes are sorted; a binary search
for each piece of the model gives the range of its occurrences. These are the
edges from which a left-to-right pass chooses: of all pieces that end at a
place, exactly one can follow the last piece of what stands before it without
a merge across their border. The ids equal those of the model's own merges.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.llm.text_arrays import row_blocks, utf8_rows
from flotilla.llm.tokenizing import TEXT_BYTES, UnitEncoder, encode_units
from flotilla.sources.tables import read_table

SPACE = "▁"
# Stands after each unit; no character has this number.
END = 0x110000
# Characters compared at once while suffixes are sorted.
KEY_CHARS = 4
# Borders whose verdict is remembered in one process.
MAX_BORDERS = 250_000
# Distinct units matched at once.
UNITS = 15_000
# Edges turned into Python numbers at once.
EDGES = 1 << 16


class PieceModel:
    """The pieces of a byte-pair SentencePiece model, prepared for matching.

    The model must keep texts as they are, put a space before each, and write
    unknown characters as bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in every]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in every]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.ids = {names[i]: i for i in every if not special[i]}
        self.rank = {names[i]: -model.get_score(i) for i in every if not special[i]}
        self.names = names
        self.surface = [b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in every]
        for value, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([value])
        # runs of spaces merge after all else, so they are joined at the end
        usable = [i for name, i in self.ids.items()
                  if len(self.merged(name)) == 1 and (len(name) == 1 or name.strip(SPACE))]
        characters = sorted(set("".join(self.ids)))
        self.code = np.zeros(END + 1, np.uint64)
        self.code[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.matched = np.array(usable)
        self.lengths = np.array([len(x) for x in names])
        width = -(-int(self.lengths[self.matched].max()) // KEY_CHARS) * KEY_CHARS
        low = np.zeros((len(usable), width), np.uint64)
        high = np.full((len(usable), width), 0xFFFF, np.uint64)
        for row, i in enumerate(usable):
            own = self.code[[ord(c) for c in names[i]]]
            low[row, :len(own)] = high[row, :len(own)] = own
        self.low, self.high = _keys(low.reshape(-1), width)[::width], _keys(high.reshape(-1), width)[::width]
        self.borders: dict[int, bool] = {}
        self.unit_encoder = UnitEncoder(self.encode, UNITS)

    def merged(self, text: str) -> list[tuple]:
        """Merge trees of ``text``: the best pair first, of equal ones the leftmost."""
        parts: list[tuple] = [(c,) for c in text]
        while len(parts) > 1:
            ranks = [self.rank.get(a[0] + b[0], np.inf) for a, b in zip(parts, parts[1:])]
            best = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[best] == np.inf:
                break
            a, b = parts[best:best + 2]
            parts[best:best + 2] = [(a[0] + b[0], a, b)]
        return parts

    @lru_cache(maxsize=4096)
    def spine(self, piece: int, side: int) -> list[tuple]:
        """Parts at the left (1) or right (-1) border of a piece, each with its own rank and that of the next merge."""
        parts, node, until = [], self.merged(self.names[piece])[0], np.inf
        while True:
            born = self.rank[node[0]] if len(node) > 1 else -1.0
            parts.append((node[0], born, until))
            if len(node) == 1:
                return parts
            node, until = node[side], born

    def stays(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two neighbouring pieces."""
        for a, a_born, a_until in self.spine(left, -1):
            for b, b_born, b_until in self.spine(right, 1):
                rank = self.rank.get(a + b)
                if (rank is not None and rank < a_until and rank <= b_until
                        and max(a_born, b_born) < min(a_until, b_until)):
                    return False
        return True

    @lru_cache(maxsize=1024)
    def spaces(self, count: int) -> list[int]:
        """Ids of a run of spaces that stands alone."""
        longest = max(len(x) for x in self.ids if not x.strip(SPACE))
        full, rest = divmod(count, longest)
        return [self.ids[SPACE * longest]] * full + [self.ids[x[0]] for x in self.merged(SPACE * rest)]

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units, and how many each has."""
        text = np.frombuffer("".join(units).encode("utf-32-le"), "<u4")
        text = np.insert(text, np.cumsum([len(x) for x in units]), END)
        codes = self.code[text]
        codes[text == 0x20] = self.code[ord(SPACE)]
        keys = _keys(codes, self.low.shape[1] * KEY_CHARS)
        order = np.lexsort(keys.T[::-1])
        keys = keys[order]
        first, last = _lower_bound(keys, self.low), _lower_bound(keys, self.high)
        counts = last - first
        piece = np.repeat(self.matched, counts)
        start = order[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
        unknown = np.flatnonzero((codes == 0) & (text != END))
        start = np.concatenate([start, unknown])
        piece = np.concatenate([piece, np.full(len(unknown), -1)])
        by_place = np.argsort(start, kind="stable")
        start, piece = start[by_place], piece[by_place]
        end = start + np.where(piece < 0, 1, self.lengths[piece])

        # the last piece of what ends at each place; -1 takes any neighbour, -2 isn't reached
        last_piece = [-2] * (len(text) + 1)
        unit_starts = np.concatenate([[0], np.flatnonzero(text == END) + 1])
        for k in unit_starts.tolist():
            last_piece[k] = -1
        borders, size = self.borders, len(self.names)
        if len(borders) > MAX_BORDERS:
            borders.clear()
        for low in range(0, len(start), EDGES):
            own = slice(low, low + EDGES)
            for a, b, p in zip(start[own].tolist(), end[own].tolist(), piece[own].tolist()):
                before = last_piece[a]
                if before >= 0 and p >= 0:
                    key = before * size + p
                    stays = borders.get(key)
                    if stays is None:
                        stays = borders[key] = self.stays(before, p)
                    if stays:
                        last_piece[b] = p
                elif before != -2:
                    last_piece[b] = p
        chosen = np.array(last_piece)
        return self._read_back(text, chosen, unit_starts)

    def _read_back(self, text: np.ndarray, chosen: np.ndarray, unit_starts: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
        """Follow the chosen pieces from the end of every unit to its start."""
        at, stop = unit_starts[1:] - 1, unit_starts[:-1]
        ends = [np.zeros(0, np.int64)]
        while True:
            open_ = at > stop
            at, stop = at[open_], stop[open_]
            if not len(at):
                break
            ends.append(at)
            at = at - np.where(chosen[at] < 0, 1, self.lengths[chosen[at]])
        place = np.sort(np.concatenate(ends))
        ids = chosen[place]
        unit = np.searchsorted(unit_starts, place - 1, "right") - 1
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):  # each stands for the bytes of its character
            raw = [chr(c).encode() for c in text[place[unknown] - 1]]
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = [len(x) for x in raw]
            ids, unit = np.repeat(ids, sizes), np.repeat(unit, sizes)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return ids.astype(np.uint32), np.bincount(unit, minlength=len(unit_starts) - 1)

    def join_spaces(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace runs of single spaces within each row by the pieces that hold them."""
        single = np.append(ids == self.ids[SPACE], False)
        opens = single.copy()
        opens[1:] &= ~single[:-1]
        opens[offsets] |= single[offsets]
        first = np.flatnonzero(opens)
        if not len(first):
            return ids, offsets
        stops = np.union1d(np.flatnonzero(~single), offsets)
        length = stops[np.searchsorted(stops, first, "right")] - first
        first, length = first[length > 1], length[length > 1]
        if not len(first):
            return ids, offsets
        runs, kind = np.unique(length, return_inverse=True)
        table = [self.spaces(int(n)) for n in runs]
        new = np.array([len(x) for x in table])[kind]
        keep = np.ones(len(ids), bool)
        inside = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())
        keep[inside] = False
        kept = np.concatenate([[0], np.cumsum(keep)])
        ids = np.insert(ids[keep], np.repeat(kept[first], new),
                        np.concatenate([table[k] for k in kind]).astype(np.uint32))
        before = np.concatenate([[0], np.cumsum(new)])
        return ids, kept[offsets] + before[np.searchsorted(first, offsets)]


def _keys(codes: np.ndarray, width: int) -> np.ndarray:
    """For each place, the next ``width`` characters as integers of four characters each."""
    padded = np.concatenate([codes, np.zeros(width, np.uint64)])
    four = np.zeros(len(codes) + width - KEY_CHARS + 1, np.uint64)
    for k in range(KEY_CHARS):
        four = (four << np.uint64(16)) | padded[k:k + len(four)]
    return np.stack([four[k:k + len(codes)] for k in range(0, width, KEY_CHARS)], axis=1)


def _lower_bound(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search in rows that are sorted from the first column to the last."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(keys))
    for _ in range(len(keys).bit_length()):
        middle = (low + high) // 2
        row = keys[np.minimum(middle, len(keys) - 1)]
        less, same = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
        for k in range(keys.shape[1]):
            less |= same & (row[:, k] < wanted[:, k])
            same &= row[:, k] == wanted[:, k]
        less &= low < high
        low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
    return low


@lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the SentencePiece ids of each ``text``, little-endian unsigned 32-bit.

    Other columns are ignored. Null and empty texts have no ids; repeated rows
    are encoded once each. ``model_path`` is a byte-pair model file that every
    executor can read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(model_path)
        for batch in batches:
            for start, end in row_blocks(utf8_rows(batch.column(1))[1], TEXT_BYTES):
                texts = pc.fill_null(batch.column(1).slice(start, end - start).cast(pa.large_string()), "")
                texts = pc.replace_substring(texts, SPACE, " ")
                texts = pc.replace_substring_regex(texts, r"\A([\s\S])", r" \1")
                data, offsets = utf8_rows(texts)
                cut = np.append((data == 0x20) | (data == 0x0A), False)
                cut[1:] |= data == 0x0A
                cut[offsets] = True
                for low, ids, rows in encode_units(data, offsets, np.flatnonzero(cut[:-1]), model.unit_encoder):
                    ids, rows = model.join_spaces(ids, rows)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(start + low, len(rows) - 1),
                        pa.Array.from_buffers(pa.binary(), len(rows) - 1, [
                            None, pa.py_buffer((4 * rows).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
                    ], names=["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``, as :func:`encode_pieces` gives them.

    Null ids give an empty text. Control pieces have no text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surface = load_pieces(model_path).surface
        sizes = np.array([len(x) for x in surface])
        first, table = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(surface), np.uint8)
        for batch in batches:
            data, offsets = utf8_rows(batch.column(1))
            for low, high in row_blocks(offsets):
                ids = np.ascontiguousarray(data[offsets[low]:offsets[high]]).view("<u4")
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])
                text = table[np.repeat(first[ids] - ends[:-1], sizes[ids]) + np.arange(ends[-1])]
                rows = ends[(offsets[low:high + 1] - offsets[low]) // 4]
                full = np.flatnonzero(np.diff(rows))
                dummy = rows[:-1][full][text[rows[:-1][full]] == 0x20]
                text = np.delete(text, dummy)
                rows = rows - np.searchsorted(dummy, rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, high - low),
                    pa.Array.from_buffers(pa.large_string(), high - low, [
                        None, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(text)]).cast(pa.string()),
                ], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of pieces and checksum of ids, with a digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, tables_dir, "documents"), model)
    # the ids ride along as the key, so one pass encodes, decodes and digests
    keyed = encoded.select(F.struct("doc_id", (F.length("ids") / 4).cast("long").alias("n_pieces"),
                                    F.crc32("ids").alias("ids_crc32")).alias("doc_id"), "ids")
    return decode_pieces(keyed, model).select("doc_id.*", F.sha2("text", 256).alias("decoded_sha256"))
