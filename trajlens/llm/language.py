"""Tell the language of texts from which languages know their character n-grams.

The n-grams of all languages are kept in one Bloom filter whose slots hold a
bit per language instead of a single bit.  Looking up an n-gram reads a few
slots and combines them by AND: what remains are the languages that contain
it, all found at once.  Each language's bits are counted over a text, what the
filter finds by chance is taken off, and the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajlens.llm.tables import read
from trajlens.llm.words import mix, text_bytes

_N = 4                                  # bytes of an n-gram
_PROBES = 3
_CHUNK = 1 << 21
_FOLD = np.arange(256, dtype=np.uint8)  # capitals become small letters; blanks, digits and signs become a space
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of a batch of texts and the row of each, some megabytes at a time.

    N-grams with two spaces in a row are left out, so signs and digits count
    as the end of a word only.
    """
    data, bounds = text_bytes(texts)
    for at in range(int(bounds[0]), int(bounds[-1]), _CHUNK):
        part = _FOLD[data[at:min(at + _CHUNK + _N - 1, int(bounds[-1]))]]
        n = len(part) - _N + 1
        if n <= 0:
            continue
        grams = np.zeros(n, np.uint64)
        usable = np.ones(n, bool)
        for i in range(_N):
            grams = grams << np.uint64(8) | part[i:n + i]
            if i:
                usable &= (part[i - 1:n + i - 1] != 32) | (part[i:n + i] != 32)
        rows = np.searchsorted(bounds, np.arange(at, at + n), "right") - 1
        usable &= bounds[rows + 1] >= np.arange(at, at + n) + _N
        yield grams[usable], rows[usable]


def _slots(grams: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """The slots of each n-gram, one array for each probe; ``n_slots`` is a power of two."""
    h = mix(grams + np.uint64(1))
    for i in range(_PROBES):
        yield (h >> np.uint64(20 * i) & np.uint64(n_slots - 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots[s, l // 64]`` has bit ``l % 64`` set if an n-gram of language ``l`` falls on slot ``s``.

    Languages are sorted by their number of texts, the most frequent one first.
    """

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, language: np.ndarray) -> LanguageFilter:
        """``grams[i]`` belongs to language number ``language[i]``."""
        most = int(np.bincount(language, minlength=1).max())
        n_slots = 1 << min(max(10, (8 * most).bit_length()), 20)
        slots = np.zeros((n_slots, -(-len(languages) // 64)), np.uint64)
        for at in _slots(grams, n_slots):
            np.bitwise_or.at(slots, (at, language // 64), np.uint64(1) << (language % 64).astype(np.uint64))
        return cls(languages, slots)

    def contains(self, grams: np.ndarray) -> np.ndarray:
        """The languages of each n-gram, as bits."""
        found = np.full((len(grams), self.slots.shape[1]), ~np.uint64(0))
        for at in _slots(grams, len(self.slots)):
            found &= self.slots[at]
        return found

    def _bits(self, masks: np.ndarray, language: int) -> np.ndarray:
        return (masks[:, language // 64] >> np.uint64(language % 64) & np.uint64(1)).astype(float)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Per text and language the share of its n-grams that the language contains, without chance finds."""
        found, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for grams, rows in ngrams(texts):
            masks = self.contains(grams)
            n += np.bincount(rows, minlength=len(texts))
            for l in range(len(self.languages)):
                found[:, l] += np.bincount(rows, self._bits(masks, l), len(texts))
        chance = np.array([self._bits(self.slots, l).mean() ** _PROBES for l in range(len(self.languages))])
        return np.maximum((found / np.maximum(n, 1)[:, None] - chance) / (1 - np.minimum(chance, 0.99)), 0)


def train(texts: DataFrame, max_texts: int = 20_000, min_share: float = 1e-5) -> LanguageFilter:
    """Learn the n-grams of each language from the columns ``text`` and ``lang``.

    About ``max_texts`` texts of each language are used, chosen by a hash of
    the text.  A language contains an n-gram that makes up at least
    ``min_share`` of its text and is at most four times as frequent in another
    language.  So there are at most ``1 / min_share`` n-grams for each
    language, however large the corpus is.  Null texts and languages are skipped.
    """
    known = texts.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda l: (-sizes[l], l))
    if not languages:
        return LanguageFilter([], np.zeros((1, 1), np.uint64))
    number = F.array_position(F.lit(languages), F.col("lang")) - 1
    rate = F.element_at(F.lit([min(1.0, max_texts / sizes[l]) for l in languages]), (number + 1).cast("int"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rate * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch["language"].to_numpy().astype(np.uint64)
            for grams, rows in ngrams(batch["text"]):
                keys, n = np.unique(language[rows] << np.uint64(8 * _N) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["key", "n"])
    counts = (known.where(drawn).select(number.alias("language"), "text").mapInArrow(count, "key long, n long")
              .groupBy("key").agg(F.sum("n").alias("n")))
    language, gram = F.shiftright("key", 8 * _N).alias("language"), F.col("key").bitwiseAND((1 << 8 * _N) - 1).alias("gram")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("language"))
    # An n-gram has one row for each language.
    highest = F.max("share").over(Window.partitionBy("gram"))
    typical = (counts.select(language, gram, "n").withColumn("share", share).where(F.col("share") >= min_share)
               .withColumn("highest", highest).where("4 * share >= highest").select("language", "gram").toArrow())
    return LanguageFilter.build(languages, typical["gram"].to_numpy().astype(np.uint64), typical["language"].to_numpy())


def predict_language(text: Column, model: LanguageFilter) -> Column:
    """A struct of ``lang`` and ``score``, the language's part of all languages' shares.

    A null text and one without a letter have the language ``und`` and score 0.
    Where no n-gram tells, the most frequent language is the answer, with score 0.
    The first of equals is the one with more texts.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        shares = model.shares(texts)
        best = shares.argmax(1)
        score = shares[np.arange(len(best)), best] / np.maximum(shares.sum(1), 1e-12)
        return pa.StructArray.from_arrays([pa.array([model.languages[i] for i in best], pa.string()), pa.array(score)],
                                          ["lang", "score"])
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.rlike(text, F.lit(r"\p{L}")), predict(text)).otherwise(unknown) if model.languages else unknown


def _held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id, is kept from training to measure the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from the documents that have one and are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
