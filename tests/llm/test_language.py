"""Language identification: held-out accuracy, and the filter against plain sets of n-grams."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trajlens.llm import language

# Made-up sentences from a few common words of each language.
WORDS = {"en": "the of and house water which there people would about", "de": "der und nicht haus wasser welche leute würde über sich",
         "fr": "les des maison eau dans qui gens serait avec être"}


def made_up(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang].split(), k=n)).capitalize() + "."


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, lang, rng.randrange(4, 60)), lang, "x") for i, lang in enumerate([*WORDS] * 60)]
    rows += [(900, None, "en", "x"), (901, "", "de", "x"), (902, " 12 - 3 ", None, "x"), (903, "日本語", None, "x"), (904, "a", "en", "x"),
             (905, made_up(rng, "fr", 900_000), None, "x"), (906, "The house", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    model = language.train(docs.where("doc_id % 5 <> 0"))
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language.predict_language(F.col("text"), model).alias("p")).collect()}
    assert all(got[i]["lang"] == lang for i, _, lang, _ in rows[:180])
    assert [got[i]["lang"] for i in range(900, 906)] == ["und", "und", "und", "en", "en", "fr"]
    assert all(0 <= p["score"] <= 1 for p in got.values())
    nothing = language.train(docs.where("false"))
    assert {r[0] for r in docs.select(language.predict_language(F.col("text"), nothing)["lang"]).collect()} == {"und"}


def test_filter_finds_all_languages_of_an_ngram_and_corrects_for_chance():
    rng = np.random.default_rng(0)
    grams = rng.integers(0, 1 << 32, 6000, dtype=np.uint64)
    owner = rng.integers(0, 70, 6000)                   # more languages than a word has bits
    names = [f"l{i}" for i in range(70)]
    found = language.LanguageFilter.build(names, np.append(grams, grams[:50]), np.append(owner, (owner[:50] + 1) % 70))
    masks = found.contains(grams)
    bit = lambda l: found._bits(masks, l).astype(bool)
    assert all(bit(l)[owner == l].all() for l in range(70))
    assert all(bit((owner[i] + 1) % 70)[i] for i in range(50))
    assert np.mean([bit(l)[owner != l].mean() for l in range(70)]) < 0.02
    unknown = pa.array(["".join(map(chr, rng.integers(97, 123, 30_000)))])
    assert found.shares(unknown).max() < 0.02


def test_ngrams_stay_within_their_text():
    texts = pa.array(["Ab", None, "abcde", "x1 2y", "", "été"])
    got = [(row, int(g).to_bytes(4, "big")) for grams, rows in language.ngrams(texts) for g, row in zip(grams, rows)]
    assert got == [(2, b"abcd"), (2, b"bcde"), (5, "ét".encode() + b"\xc3"), (5, b"\xa9t\xc3\xa9")]
