"""Language of texts, looked up in filters of letter n-grams.

A filter keeps one mask of languages in each place, so the masks in the few
places of an n-gram, taken together, name every language that uses it. A text
counts its n-grams for each language, less those that a filter of that density
would name by chance, and the greatest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.llm.text_arrays import mix, row_blocks, utf8_rows
from flotilla.sources.tables import read_table

# Bytes of an n-gram; a space before or after a word is part of it.
GRAM_BYTES = (3, 4, 5)
# Places of a filter (a power of two) and how many of them an n-gram takes.
PLACE_BITS, PROBES = 20, 2
# A language is learned from at most this many texts, chosen by a hash of their ids.
MAX_TRAINING_TEXTS = 2_000
# A language uses an n-gram if this share of its texts has it,
LEAST_SHARE = 0.01
# and if that is at least this part of the greatest share of any language: quotations don't count.
LEAST_PART = 0.2
MASK_BITS = 63

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def letter_grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, hashes of all n-grams inside words, and where those of each row start.

    Letters are a to z and all bytes beyond ASCII.
    """
    # a space before each row and after the last keeps rows apart
    text = np.insert(_LETTER[data], offsets, 32)
    first = offsets + np.arange(len(offsets))
    space = text == 32
    n = len(text)
    value, inner = text.astype(np.uint64), np.zeros(n, bool)
    for size in range(2, max(GRAM_BYTES) + 1):
        if n < size:
            return
        value = value[:n - size + 1] | (text[size - 1:].astype(np.uint64) << np.uint64(8 * (size - 1)))
        inner = inner[:n - size + 1]
        if size > 2:
            inner = inner | space[size - 2:n - 1]
        if size in GRAM_BYTES:
            at = np.flatnonzero(~inner)
            yield mix(value[at]), np.searchsorted(at, first)


def gram_places(grams: np.ndarray) -> list[np.ndarray]:
    """The places that each n-gram takes."""
    mask = np.uint64((1 << PLACE_BITS) - 1)
    return [((grams >> np.uint64(k * PLACE_BITS)) & mask).astype(np.int64) for k in range(PROBES)]


@dataclass(frozen=True)
class LanguageFilters:
    """Masks of all places, one column for every 63 languages, the most frequent language first."""
    languages: tuple[str, ...]
    masks: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language of each row, and the share of n-grams that speak for it."""
        rows = len(offsets) - 1
        found, total = np.zeros((len(self.languages), rows)), np.zeros(rows)
        for grams, first in letter_grams(data, offsets):
            total += np.diff(first)
            named = self.masks[gram_places(grams)[0]]
            for places in gram_places(grams)[1:]:
                named = named & self.masks[places]
            for k in range(len(self.languages)):
                bits = (named[:, k // MASK_BITS] >> (k % MASK_BITS)) & 1
                found[k] += np.diff(np.append(0, np.cumsum(bits))[first])
        chance = self.chance()[:, None]
        shares = np.clip((found - chance * total) / ((1 - chance) * np.maximum(1, total)), 0, 1)
        best = np.argmax(shares, axis=0)
        return best, shares[best, np.arange(rows)]

    def chance(self) -> np.ndarray:
        """How likely each language is named for an n-gram that it doesn't use."""
        filled = [np.mean((self.masks[:, k // MASK_BITS] >> (k % MASK_BITS)) & 1) for k in range(len(self.languages))]
        return np.minimum(np.array(filled) ** PROBES, 0.99)


def _chosen_texts(texts: DataFrame, max_texts: int) -> tuple[list[str], DataFrame]:
    """All languages, and at most ``max_texts`` texts of each with the language's number.

    The choice is made from ids alone; whole texts are read afterwards, with one
    bound per language sent to every task.
    """
    rows = texts.where("lang is not null").select("lang", F.xxhash64("doc_id").alias("place"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    # the hashes are even, so the share of the hash range below a bound is that of the texts
    bounds = [(lang, k, min(2**63 - 1, int((max_texts / counts[lang] - 0.5) * 2.0**64)))
              for k, lang in enumerate(languages)]
    bounds = texts.sparkSession.createDataFrame(bounds, "lang string, language int, bound long")
    chosen = (texts.join(F.broadcast(bounds), "lang").where(F.xxhash64("doc_id") <= F.col("bound"))
                   .select("language", F.lower("text").alias("text")))
    return languages, chosen


def _texts_with_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each language every n-gram occurs, for each block of texts."""
    for batch in batches:
        language = batch.column(0).to_numpy()
        data, offsets = utf8_rows(batch.column(1))
        for low, high in row_blocks(offsets, 1 << 20):
            own = language[low:high]
            for grams, first in letter_grams(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]):
                row = np.repeat(np.arange(high - low), np.diff(first))
                # sorted by n-gram and row, each text's first occurrence counts
                order = np.lexsort((row, grams))
                grams, row = grams[order], row[order]
                once = np.append(True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1]))[:len(grams)]
                table = pa.table({"language": own[row[once]], "gram": grams[once].view(np.int64)})
                yield from table.group_by(["language", "gram"]).aggregate([([], "count_all")]).rename_columns(
                    ["language", "gram", "texts"]).to_batches()


def learn_languages(texts: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageFilters:
    """Learn filters from ``doc_id``, ``text`` and ``lang``; rows with a null language are left out.

    Of a language with more than ``max_texts`` texts, about so many are used,
    chosen by a hash of their ids; equal ids are chosen together. The filters
    have a fixed size, whatever the input.
    """
    languages, chosen = _chosen_texts(texts, max_texts)
    sizes = chosen.groupBy("language").agg(F.count("*").alias("size"))
    shares = (chosen.mapInArrow(_texts_with_gram, "language int, gram long, texts long")
              .groupBy("language", "gram").agg(F.sum("texts").alias("texts"))
              .join(F.broadcast(sizes), "language")
              .select("gram", "language", (F.col("texts") / F.col("size")).alias("share"))
              .where(F.col("share") >= LEAST_SHARE))
    used = (shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("language", "share")).alias("by"))
            .select("gram", "most", F.inline("by")).where(F.col("share") >= LEAST_PART * F.col("most"))
            .select("gram", F.expr(f"language div {MASK_BITS}").alias("part"),
                    F.expr(f"shiftleft(1L, language % {MASK_BITS})").alias("mask")))
    places = F.array(*[F.shiftrightunsigned("gram", k * PLACE_BITS).bitwiseAND((1 << PLACE_BITS) - 1)
                       for k in range(PROBES)])
    filled = (used.select("part", "mask", F.explode(places).alias("place"))
                  .groupBy("place", "part").agg(F.bit_or("mask").alias("mask")).toArrow())
    masks = np.zeros((1 << PLACE_BITS, -(-len(languages) // MASK_BITS)), np.int64)
    masks[filled["place"].to_numpy(), filled["part"].to_numpy()] = filled["mask"].to_numpy()
    kinds = [k for k in (np.uint8, np.uint16, np.uint32) if len(languages) <= 8 * np.dtype(k).itemsize]
    return LanguageFilters(tuple(languages), masks.astype(kinds[0] if kinds else np.int64))


def identify_language(filters: LanguageFilters, text: str | Column = "text") -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) of each text.

    Null texts and texts without any letter are ``und`` with score 0, and so is
    every text if no language was learned. A text whose n-grams no filter names
    gets the most frequent language with score 0; ties go to the more frequent one.
    """
    text = F.col(text) if isinstance(text, str) else text

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        data, offsets = utf8_rows(pa.Array.from_pandas(texts, type=pa.large_string()))
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for low, high in row_blocks(offsets):
            best[low:high], score[low:high] = filters.predict(
                data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        return pd.DataFrame({"language": np.array(filters.languages, object)[best], "score": score})

    unknown = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    if not filters.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(F.lower(text))).otherwise(unknown)


def held_out() -> Column:
    """One third of the documents, by their ids; nothing is learned from them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    filters = learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify_language(filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
