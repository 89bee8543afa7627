"""Language filters on held-out documents, against plain sets, and on odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from flotilla.llm.languages import (
    GRAM_BYTES, document_languages, identify_language, learn_languages, letter_grams)
from flotilla.llm.text_arrays import mix, utf8_rows


def test_held_out_documents_are_recognised(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(lang, "doc_id").collect()
    assert len(rows) > 300
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


def test_grams_stay_inside_words_and_rows():
    texts = ["the cat's", "", None, "a", "né, x"]
    found = {k: set() for k in range(len(texts))}
    for grams, first in letter_grams(*utf8_rows(pa.array(texts, pa.string()))):
        for k in range(len(texts)):
            found[k] |= set(grams[first[k]:first[k + 1]].tolist())
    for k, text in enumerate(texts):
        words = [f" {w} ".encode() for w in (text or "").replace("'", " ").replace(",", " ").split()]
        plain = {w[i:i + n] for w in words for n in GRAM_BYTES for i in range(len(w) - n + 1)}
        assert found[k] == {int(mix(np.array([int.from_bytes(g, "little")], np.uint64))[0]) for g in plain}


def test_many_languages_share_one_filter(spark):
    # Made up for the test: seventy invented languages, each with its own letters; one has a third of all rows.
    def word(k):
        return "".join(chr(0x4E00 + 40 * k + j) for j in range(6))

    rows = [(i, f"{word(i % 70)} {word(i % 70)[::-1]}", f"l{i % 70:02}") for i in range(1400)]
    rows += [(2000 + i, f"{word(0)} {word(0)[::-1]}", "l00") for i in range(700)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = learn_languages(table, max_texts=15)
    assert filters.languages[0] == "l00" and len(filters.languages) == 70 and filters.masks.shape[1] == 2
    found = table.select("lang", identify_language(filters).alias("found")).collect()
    assert all(r.found.language == r.lang for r in found)


def test_odd_texts_have_a_defined_language(spark):
    rows = [(i, "some plain words of this language", "en") for i in range(20)]
    rows += [(30 + i, "ganz andere Wörter stehen hier", "de") for i in range(10)]
    rows += [(None, None, "de"), (50, "", None), (50, "", None), (51, "no language given", None)]
    filters = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert filters.languages == ("en", "de")
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "123 !? \n"), (4, "日本語"), (5, "WÖRTER"), (6, "plain words " * 200_000)],
        "id int, text string").select("id", identify_language(filters).alias("found")).orderBy("id").collect()
    assert [r.found.language for r in odd] == ["und", "und", "und", "en", "de", "en"]
    assert [r.found.score for r in odd[:4]] == [0, 0, 0, 0]


def test_nothing_learned_leaves_every_language_open(spark):
    filters = learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([("words",)], "text string")
    assert docs.select(identify_language(filters).alias("found")).first().found.language == "und"
    assert docs.where("false").select(identify_language(filters)).count() == 0
