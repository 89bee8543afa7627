"""Scores texts with a class-based bigram model that is learned from the corpus.

Words are grouped by exchange. The most frequent ones begin: each moves to the
class that makes the text likeliest. Then all words of the corpus take part: in
each round, words move to the class that fits the classes of their neighbours
best, and the counts of class pairs follow them. A word's probability is that of its class
after the class before, times the word's share of its class. Half a count of
every known word is kept for unknown ones.

Texts are held in chunks, each with a dictionary of its words, so that what is
learned about a word travels once per chunk instead of once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.llm.shuffle_files import shuffles_removed
from flotilla.llm.text_arrays import hashed_words, row_blocks, utf8_rows
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, read_table

# Words that the exchange begins with, and the classes that all words are in.
EXCHANGED_WORDS, CLASSES = 1024, 32
EXCHANGE_ROUNDS = 8
# Rounds over all words after each has a class; a word can move in every second one.
WORD_ROUNDS = 8
# The end of a text has a class of its own and counts as hash 0; UNKNOWN stands for words without a class.
END, UNKNOWN = CLASSES, CLASSES + 1
CHUNK_BYTES = 1 << 22
# Added to the counts of a class's successors, in proportion to the classes' sizes.
TRANSITION_PRIOR = 20.0

_LEARNED = np.dtype([("total", "<u8"), ("class", "u1")])
_NEIGHBOURS = ["slice", "chunk", "words", "classes", "before_cells", "before_classes", "before_counts",
               "after_cells", "after_classes", "after_counts"]


def _binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` between two bounds."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((values.itemsize * bounds).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts in chunks: sorted hashes of a chunk's words, and each token's place among them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_rows(batch.column(1))
            for low, high in row_blocks(offsets, CHUNK_BYTES):
                tokens, lengths = [], []
                for a, b in row_blocks(offsets[low:high + 1]):
                    a, b = low + a, low + b
                    words, first = hashed_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    tokens.append(np.insert(words, first[1:], np.uint64(0)))
                    lengths.append(np.diff(first) + 1)
                words, places = np.unique(np.concatenate(tokens), return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()), batch.column(k).slice(low, high - low))
                    for k in (0, 2)] + [pa.array([x.tobytes()]) for x in (
                        np.concatenate(lengths).astype("<i8"), words.astype("<u8"), places.astype("<i4"))],
                    names=["doc_ids", "learned", "lengths", "words", "tokens"])

    rows = docs.select("doc_id", "text", F.coalesce("learned", F.lit(False)).alias("learned")).mapInArrow(
        cut, "doc_ids array<long>, learned array<boolean>, lengths binary, words binary, tokens binary")
    return rows.withColumn("chunk", F.monotonically_increasing_id())


@contextmanager
def _bucketed(chunks: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Chunks stored by their number, so that what joins them travels to them, round after round."""
    spark = chunks.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"word_chunks_{uuid4().hex}"
    (chunks.repartition(buckets, "chunk").write.option("path", f"{folder}/buckets")
           .bucketBy(buckets, "chunk").sortBy("chunk").saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _read_chunk(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, tokens, and for each token whether it is learned from."""
    learned = np.repeat(np.array(row["learned"], bool), np.frombuffer(row["lengths"], "<i8"))
    return np.frombuffer(row["words"], "<u8"), np.frombuffer(row["tokens"], "<i4"), learned


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def _slices(words: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of equal ranges sorted hashes fall into, and where each of those begins and the last one ends.

    Empty ranges are left out, so chunks never send more rows than they have words.
    """
    found, first = np.unique(words // np.uint64((1 << 64) // slices + 1), return_index=True)
    return found.astype(np.int64), np.append(first, len(words))


def _frequent_words(chunks: DataFrame, slices: int) -> np.ndarray:
    """Sorted hashes of the words that occur most often in texts that are learned from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, tokens, learned = _read_chunk(row)
            counts = np.bincount(tokens[learned], minlength=len(words)).astype("<u8")
            own, bounds = _slices(words, slices)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), _binary_slices(words, bounds), _binary_slices(counts, bounds)],
                names=["slice", "words", "counts"])

    def add(table: pa.Table) -> pa.Table:
        words, place = np.unique(np.frombuffer(b"".join(table["words"].to_pylist()), "<u8"), return_inverse=True)
        counts = np.bincount(place, np.frombuffer(b"".join(table["counts"].to_pylist()), "<u8"), len(words))
        most = np.lexsort((words, -counts))[:EXCHANGED_WORDS + 1]
        most = most[(counts[most] > 0) & (words[most] > 0)]
        return pa.table({"word": words[most].view(np.int64), "n": counts[most].astype(np.int64)})

    found = (chunks.select("learned", "lengths", "words", "tokens")
                   .mapInArrow(count, "slice long, words binary, counts binary")
                   .groupBy("slice").applyInArrow(add, "word long, n long"))
    top = found.orderBy(F.desc("n"), "word").limit(EXCHANGED_WORDS).collect()
    return np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))


def _places(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Place of each word among the frequent ones; the end of a text stands after them, others get -1."""
    if not len(frequent):
        return np.where(words == 0, 0, -1)
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(words == 0, len(frequent), np.where(frequent[at] == words, at, -1))


def _successor_counts(chunks: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each frequent word follows each other one."""
    size = len(frequent) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for row in _rows(batches):
            words, tokens, learned = _read_chunk(row)
            own = _places(words, frequent)[tokens]
            before = np.append(size - 1, own[:-1])
            seen = learned & (own >= 0) & (before >= 0)
            counts += np.bincount(before[seen] * size + own[seen], minlength=size * size)
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts[pairs])], names=["pair", "n"])

    # at most one row per pair of frequent words
    rows = (chunks.select("learned", "lengths", "words", "tokens").mapInArrow(count, "pair long, n long")
                  .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size * size)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(follows: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """Class of each word, given how often column follows row; the last word keeps a class of its own.

    Words begin in turn by frequency. Each in turn leaves its class and joins
    the one with which the likelihood of the class bigrams is greatest.
    """
    size = len(follows)
    own = np.full(size, classes)
    own[np.argsort(-follows.sum(axis=0)[:-1], kind="stable")] = np.arange(size - 1) % classes
    member = np.eye(classes + 1)[own]
    pairs = member.T @ follows @ member
    for _ in range(rounds):
        moved = 0
        for w in range(size - 1):
            old, itself = own[w], follows[w, w]
            before = np.bincount(own, follows[:, w], classes + 1)
            after = np.bincount(own, follows[w], classes + 1)
            before[old] -= itself
            after[old] -= itself
            pairs[:, old] -= before
            pairs[old] -= after
            pairs[old, old] -= itself
            gain = (_xlogx(pairs + before[:, None]) - _xlogx(pairs)).sum(axis=0)
            gain += (_xlogx(pairs + after) - _xlogx(pairs)).sum(axis=1)
            inner = np.diagonal(pairs)
            gain += (_xlogx(inner + before + after + itself) - _xlogx(inner + before)
                     - _xlogx(inner + after) + _xlogx(inner))
            for axis, added in ((0, before.sum() + itself), (1, after.sum() + itself)):
                total = pairs.sum(axis=axis)
                gain -= _xlogx(total + added) - _xlogx(total)
            new = int(np.argmax(gain[:-1]))
            moved += new != old
            own[w] = new
            pairs[:, new] += before
            pairs[new] += after
            pairs[new, new] += itself
        if not moved:
            break
    return own


def _neighbours(row: dict, classes: np.ndarray, slices: int) -> pa.RecordBatch:
    """By slice, a chunk's words, their classes, and how often each class stands before and after them."""
    words, tokens, learned = _read_chunk(row)
    around = np.concatenate([[END], classes[tokens], [END]])
    own, bounds = _slices(words, slices)
    columns = [pa.array(own), pa.array(np.full(len(own), row["chunk"])),
               _binary_slices(words, bounds), _binary_slices(classes.astype(np.uint8), bounds)]
    # a chunk has fewer than 2**31 pairs of a word and a class
    places = tokens[learned] * np.int32(UNKNOWN + 1)
    for near in (around[:-2], around[2:]):
        cells, counts = np.unique(places + near[learned].astype(np.int32), return_counts=True)
        of, near_class = np.divmod(cells, UNKNOWN + 1)
        ends = np.searchsorted(of, bounds)
        columns += [_binary_slices(np.bincount(of, minlength=len(words)).astype(np.uint8), bounds),
                    _binary_slices(near_class.astype(np.uint8), ends), _binary_slices(counts.astype("<u4"), ends)]
    return pa.RecordBatch.from_arrays(columns, names=_NEIGHBOURS)


def best_classes(before: np.ndarray, after: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class that fits each word's neighbours best, given how often each class follows each other one.

    ``before`` and ``after`` count the classes next to each word; a word without
    classed neighbours gets the class with most tokens.
    """
    pairs = pairs + 0.1
    scores = before @ np.log(pairs / pairs.sum(axis=0))[:, :CLASSES]
    scores += after @ np.log(pairs / pairs.sum(axis=1, keepdims=True)).T[:, :CLASSES]
    alone = before.sum(axis=1) + after.sum(axis=1) == 0
    return np.where(alone, pairs.sum(axis=0)[:CLASSES].argmax(), scores.argmax(axis=1))


def _moved(near: DataFrame, pairs: np.ndarray, turn: int) -> DataFrame:
    """Total and new class of each chunk's words, by slice; chunk -1 has the sums of a slice's classes.

    Words without a class get one. Of the others every second one can move, in
    turns: if words that stand together all moved at once, they would miss each other.
    """
    size = UNKNOWN + 1

    def move(table: pa.Table) -> pa.Table:
        def read(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        words, first, at = np.unique(read("words", "<u8"), return_index=True, return_inverse=True)
        own = read("classes", "u1")[first]
        seen = []
        for side in ("before", "after"):
            cells = np.repeat(at, read(f"{side}_cells", "u1")) * size + read(f"{side}_classes", "u1")
            seen.append(np.bincount(cells, read(f"{side}_counts", "<u4"), len(words) * size).reshape(-1, size))
        free = (own == UNKNOWN) | ((own != END) & (words % np.uint64(2) == turn % 2))
        learned = np.zeros(len(words), _LEARNED)
        learned["total"] = seen[0].sum(axis=1)
        learned["class"] = np.where(free, best_classes(seen[0][:, :UNKNOWN], seen[1][:, :UNKNOWN], pairs), own)
        learned["class"][learned["total"] == 0] = UNKNOWN
        bounds = np.concatenate([[0], np.cumsum([len(x) // 8 for x in table["words"].to_pylist()])])
        sums = np.stack([np.bincount(learned["class"], x, size) for x in (
            learned["total"], np.ones(len(words)), *seen[0].T)]).astype("<u8")
        return pa.table({"chunk": pa.array([*table["chunk"].to_pylist(), -1]),
                         "slice": pa.array([*table["slice"].to_pylist(), -1]),
                         "classes": pa.array(_binary_slices(learned["class"][at], bounds).to_pylist() + [sums.tobytes()]),
                         "totals": pa.array(_binary_slices(learned["total"][at], bounds).to_pylist() + [b""])})

    return near.groupBy("slice").applyInArrow(move, "chunk long, slice long, classes binary, totals binary")


def _exchanged(chunks: DataFrame, slices: int, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Class and total of each chunk's words after all rounds, and the tokens and words of each class."""
    frequent = _frequent_words(chunks, slices)
    follows = _successor_counts(chunks, frequent)
    first = exchange_classes(follows)
    member = np.eye(CLASSES + 1)[first]
    pairs = member.T @ follows @ member
    kind = ", ".join(f"{c} {'long' if c in ('slice', 'chunk') else 'binary'}" for c in _NEIGHBOURS)
    rows = chunks.select("chunk", "learned", "lengths", "words", "tokens")

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            places = _places(np.frombuffer(row["words"], "<u8"), frequent)
            yield _neighbours(row, np.append(first, UNKNOWN)[places], slices)

    def again(left: pa.Table, right: pa.Table) -> pa.Table:
        classes = np.frombuffer(b"".join(right.sort_by("slice")["classes"].to_pylist()), np.uint8)
        return pa.Table.from_batches([_neighbours(left.to_pylist()[0], classes, slices)])

    near = rows.mapInArrow(begin, kind)
    for turn in range(WORD_ROUNDS + 1):
        found = _moved(near, pairs, turn)
        found = materialize_table(found if turn == WORD_ROUNDS else found.drop("totals"), f"{folder}/words-{turn}")
        sums = np.zeros((UNKNOWN + 3, UNKNOWN + 1))
        for r in found.where("chunk < 0").select("classes").mapInArrow(_summed, "classes binary").collect():
            sums += np.frombuffer(r.classes, "<u8").reshape(sums.shape)
        pairs = sums[2:2 + UNKNOWN, :UNKNOWN]
        near = rows.groupBy("chunk").cogroup(
            found.where("chunk >= 0").select("chunk", "slice", "classes").groupBy("chunk")).applyInArrow(again, kind)
    return found, sums[:2]


def _with_classes(chunks: DataFrame, found: DataFrame) -> DataFrame:
    """Chunks with what was learned about their words in place of the words."""
    def put(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("slice")
        classes, totals = (b"".join(right[c].to_pylist()) for c in ("classes", "totals"))
        learned = np.zeros(len(classes), _LEARNED)
        learned["class"], learned["total"] = np.frombuffer(classes, np.uint8), np.frombuffer(totals, "<u8")
        return left.select(["doc_ids", "learned", "lengths", "tokens"]).append_column("found", pa.array([learned.tobytes()]))

    return chunks.select("chunk", "doc_ids", "learned", "lengths", "tokens").groupBy("chunk").cogroup(
        found.where("chunk >= 0").groupBy("chunk")).applyInArrow(
            put, "doc_ids array<long>, learned array<boolean>, lengths binary, tokens binary, found binary")


def _transitions(texts: DataFrame) -> np.ndarray:
    """How often each class follows each other one in texts that are learned from."""
    size = UNKNOWN + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for row in _rows(batches):
            classes = np.frombuffer(row["found"], _LEARNED)["class"][np.frombuffer(row["tokens"], "<i4")].astype(np.int64)
            learned = np.repeat(np.array(row["learned"], bool), np.frombuffer(row["lengths"], "<i8"))
            pair = np.append(END, classes[:-1]) * size + classes
            counts += np.bincount(pair[learned], minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(counts)], names=["pair", "n"])

    out = np.zeros(size * size)
    for r in (texts.select("learned", "lengths", "tokens", "found").mapInArrow(count, "pair long, n long")
                   .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        out[r.pair] = r.n
    return out.reshape(size, size)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of those marked ``learned``.

    ``docs`` needs an integer ``doc_id``, ``text`` and ``learned``, a boolean
    (null: false); other columns are ignored. Words are compared with A to Z in
    lower case. A null text counts as empty; every text ends with a token for
    its end. Repeated rows are scored, and learned from, once each. If nothing
    is learned from, each score is 0.

    Columns: ``doc_id``; ``n_tokens``; ``n_known``, tokens that were learned;
    ``train_tokens``, all tokens learned from; ``base_score``, from the
    frequency of each token alone; ``score``, that of the class model.
    """
    folder = new_run_dir(docs.sparkSession, "word-classes")
    with shuffles_removed(docs.sparkSession), _bucketed(_chunks(docs), folder) as chunks:
        slices = max(64, chunks.count() // 8)
        found, sums = _exchanged(chunks, slices, folder)
        texts = materialize_table(_with_classes(chunks, found), f"{folder}/texts")
    transitions = _transitions(texts)[:END + 1, :END + 1]

    totals, words = sums[:, :END + 1]
    tokens, vocabulary = totals.sum(), words.sum()
    share = (totals + 1e-9) / (totals + 1e-9).sum()
    chance = (transitions + TRANSITION_PRIOR * share) / (transitions.sum(axis=1, keepdims=True) + TRANSITION_PRIOR)
    chance = np.concatenate([chance, [share]])  # after an unknown word
    kept = np.where(np.arange(END + 1) == END, 0.0, 0.5)
    unknown = chance @ (kept * words / np.maximum(totals, 1)) + 1e-12
    log_chance = np.log10(np.concatenate([chance, unknown[:, None]], axis=1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            learned = np.frombuffer(row["found"], _LEARNED)
            place, lengths = np.frombuffer(row["tokens"], "<i4"), np.frombuffer(row["lengths"], "<i8")
            first = np.cumsum(lengths) - lengths
            base = np.log10((learned["total"] + 0.5) / (tokens + 0.5 * (vocabulary + 1)))
            own = learned["class"].astype(np.int64)
            known = learned["total"] > 0
            part = np.zeros(len(own))
            inside = own[known]
            part[known] = np.log10((learned["total"][known] - kept[inside]) / totals[inside])
            classes = own[place]
            model = log_chance[np.append(END, classes[:-1]), classes] + part[place]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(lengths),
                pa.array(np.add.reduceat(known[place].astype(np.int64), first)),
                pa.array(np.full(len(first), int(tokens))), pa.array(np.add.reduceat(base[place], first)),
                pa.array(np.add.reduceat(model, first) if tokens else np.zeros(len(first)))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return texts.select("doc_ids", "lengths", "tokens", "found").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all rows of a task, so that the driver gets one from each."""
    total = np.zeros((UNKNOWN + 3) * (UNKNOWN + 1), "<u8")
    for row in _rows(batches):
        total += np.frombuffer(row["classes"], "<u8")
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["classes"])


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("learned"))
    return score_texts(docs).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
