"""Score texts for toxicity by how well two dictionaries compress them.

Two zstandard dictionaries are trained on labelled text: an ordinary one, and
one that adds strings typical of toxic text.  Each window of a text is
compressed with both.  Where the toxic dictionary saves bytes, the window
reads like toxic text; a calibrated curve turns the savings into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajlens.llm.tables import read
from trajlens.llm.words import text_bytes

_WINDOW = 256
# A window that hardly shrinks is stored as it is, which would hide small savings.  Every window therefore
# begins with these bytes, which both dictionaries hold.
_OPENING = bytes(range(128, 160))
_SIZES = (8, 12, 16, 24, 32, 64, 128, 256)     # strings that the toxic dictionary may start from


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Matches of five bytes and more count, everything else is stored as it is: lengths have little noise."""
    how = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=6, hash_log=15, search_log=1, min_match=5, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=0, write_checksum=0, write_dict_id=0)
    words = zstandard.ZstdCompressionDict(content + _OPENING, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=words)


def _lengths(compressor: zstandard.ZstdCompressor, data: bytes, windows: np.ndarray) -> np.ndarray:
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, windows.tobytes()), threads=1)
    return np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed))


def savings(texts: pa.Array, ordinary: bytes, toxic: Sequence[bytes]) -> list[np.ndarray]:
    """Per text and toxic dictionary: bytes saved per kilobyte, share of windows with savings, most saved in a window."""
    data, bounds = text_bytes(texts)
    size = np.diff(bounds)
    n = -(-size // _WINDOW)
    row = np.repeat(np.arange(len(size)), n)
    start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * _WINDOW
    length = np.minimum(_WINDOW, size[row] - start)
    if not len(row):
        return [np.zeros((len(size), 3)) for _ in toxic]
    begin, whole = (start + bounds[row]).tolist(), data.tobytes()
    opened = b"".join([_OPENING + whole[a:a + n] for a, n in zip(begin, length.tolist())])
    length = length + len(_OPENING)
    windows = np.stack([np.cumsum(length) - length, length], 1).astype(np.uint64)
    plain, out = _lengths(_compressor(ordinary), opened, windows), []
    for extra in toxic:
        saved = np.maximum(0, plain - _lengths(_compressor(ordinary + extra), opened, windows))
        most = np.zeros(len(size))
        np.maximum.at(most, row, saved)
        out.append(np.stack([1000 * np.bincount(row, saved, len(size)) / np.maximum(size, _WINDOW),
                             np.bincount(row, saved > 0, len(size)) / np.maximum(n, 1), most], 1))
    return out


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method with a light penalty; the last weight is the intercept."""
    x = np.column_stack([np.log1p(x), np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(np.log1p(x) @ w[:-1] + w[-1])))


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the calibrated curve."""

    ordinary: bytes
    toxic: bytes
    curve: np.ndarray


def _dictionary(strings: Sequence[bytes]) -> bytes:
    """Strings as they begin a word, best last; the zero byte keeps matches from running over two of them."""
    return b"".join(b"\0 " + s for s in strings[::-1])


def _word_table(sample: DataFrame) -> DataFrame:
    """In how many toxic and in how many ordinary texts each word occurs: ``word``, ``t``, ``p``."""
    words = F.explode(F.array_distinct(F.split("text", r"[ \t\n\x0B\f\r]+"))).alias("word")
    return (sample.select("toxic", words).where("word <> ''").groupBy("word")
            .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("p")))


def _typical_beginnings(words: DataFrame, n_toxic: int, n_plain: int) -> list[str]:
    """Word beginnings that toxic texts hold far more often than ordinary ones, most telling first."""
    begin = F.transform(F.sequence(F.lit(3), F.least(F.length("word") + 1, F.lit(12))),
                        lambda k: F.left(F.concat("word", F.lit(" ")), k))
    share = (F.col("t") + F.col("p")) / (n_toxic + n_plain)
    surprise = lambda seen, n: F.when(seen > 0, seen * F.log(seen / (share * n))).otherwise(0.0)
    told = (words.select(F.explode(begin).alias("text"), "t", "p").groupBy("text")
            .agg(F.sum("t").alias("t"), F.sum("p").alias("p"))
            .where((F.col("t") >= 5) & (F.col("t") / n_toxic > 4 * F.col("p") / n_plain))
            .withColumn("gain", surprise(F.col("t"), n_toxic) + surprise(F.col("p"), n_plain))
            .orderBy(F.desc("gain"), "text").limit(20 * _SIZES[-1]).collect())
    seen = {r["text"]: r["t"] for r in told}
    chosen: list[str] = []
    for text in seen:
        # The longest continuation that is hardly rarer: a longer match saves more bytes.
        while longer := max((c for c in seen if len(c) == len(text) + 1 and c.startswith(text)), key=seen.get, default=""):
            if seen[longer] < 0.9 * seen[text]:
                break
            text = longer
        if not any(text.startswith(c) or c.startswith(text) for c in chosen):
            chosen.append(text)
    return chosen[:_SIZES[-1]]


def _savings_of(sample: DataFrame, ordinary: bytes, toxic: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Savings of each sampled text with each toxic dictionary, its label, and the half it belongs to."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.stack(savings(batch.column(1), ordinary, toxic), 1).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.tolist(), pa.list_(pa.float64())),
                                              batch.column(2)], ["toxic", "saved", "half"])
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int").alias("half")
    rows = sample.select(F.col("toxic").cast("int").alias("toxic"), "text", half).mapInArrow(
        measure, "toxic int, saved array<double>, half int").toPandas()
    return (np.stack(rows["saved"]).reshape(len(rows), len(toxic), 3), rows["toxic"].to_numpy(float),
            rows["half"].to_numpy())


def _loss(x: np.ndarray, y: np.ndarray, half: np.ndarray) -> float:
    """Log loss on one half of the texts of a curve fitted on the other."""
    p = np.clip(_probability(x[half == 1], _fit_curve(x[half == 0], y[half == 0])), 1e-6, 1 - 1e-6)
    t = y[half == 1]
    return float(-np.mean(t * np.log(p) + (1 - t) * np.log(1 - p))) if len(t) else 0.0


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 4000) -> ToxicityModel:
    """Train on the texts of ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_texts`` documents of each label are used, chosen by a hash of
    ``doc_id``; so few ids are broadcast, and the documents are not shuffled.
    Null texts and labels are skipped.  How many typical
    strings the toxic dictionary starts from is decided on the half of the
    texts that a trial curve was not fitted on.  It then also gets the common
    words that begin with them, and the ordinary dictionary gets the ordinary
    words that share pieces with them, so that shared pieces save nothing.
    Without examples of both labels every text gets a low score.
    """
    pick = lambda label: (labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct()
                          .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    chosen = F.broadcast(pick(0).unionByName(pick(1)))
    sample = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").persist()
    words = _word_table(sample).persist()
    try:
        n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        plain = F.col("p") * n.get(1, 1) > F.col("t") * n.get(0, 1)
        common = words.where(plain & (F.length("word") > 5)).orderBy(F.desc("p"), "word").limit(400)
        ordinary = b" " + b" ".join(r["word"].encode() for r in common.collect()[::-1])
        strings = _typical_beginnings(words, n[1], n[0]) if len(n) == 2 else []
        if not strings:
            return ToxicityModel(ordinary, b" ", np.array([0.0, 0.0, 0.0, -3.0]))
        sizes = [k for k in _SIZES if k <= len(strings)] or [len(strings)]
        x, y, half = _savings_of(sample, ordinary, [_dictionary([s.encode() for s in strings[:k]]) for k in sizes])
        strings = strings[:min(zip(sizes, range(len(sizes))), key=lambda k: _loss(x[:, k[1]], y, half))[0]]

        ended = F.concat("word", F.lit(" "))
        begins = F.array_position(F.transform(F.array(*map(F.lit, strings)), lambda s: F.startswith(ended, s)), True)
        nth = F.row_number().over(Window.partitionBy("_of").orderBy(F.desc("t"), "word"))
        longer = (words.where("t >= 2").withColumn("_of", begins).where("_of > 0").withColumn("_nth", nth)
                  .where(F.col("_nth") <= 10).orderBy("_of", "_nth").collect())
        toxic = list(dict.fromkeys(strings + [r["word"] + " " for r in longer]))
        pieces = {f" {s}"[i:i + 5] for s in toxic for i in range(len(s) - 3)}
        alike = (words.where(plain)
                 .where(F.concat(F.lit(" "), ended).rlike("|".join(re.escape(p) for p in sorted(pieces))))
                 .orderBy(F.desc("p"), "word").limit(1500).collect())
        ordinary += _dictionary([(r["word"] + " ").encode() for r in alike])
        extra = _dictionary([s.encode() for s in toxic])
        x, y, _ = _savings_of(sample, ordinary, [extra])
        return ToxicityModel(ordinary, extra, _fit_curve(x[:, 0], y))
    finally:
        words.unpersist()
        sample.unpersist()


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability from 0 to 1 that a text is toxic; a null text counts as empty."""
    ordinary, toxic, curve = model.ordinary, model.toxic, model.curve

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        saved, = savings(texts, ordinary, [toxic])
        return pa.array(_probability(saved, curve))
    return score(text)


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum of the id, is kept from training to measure the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    scored = docs.withColumn("score", toxicity(F.col("text"), train(docs, labels)))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
