"""Toxicity of texts by class-conditional Kneser-Ney models of their words.

One model describes the words of toxic texts, the other those of ordinary ones.  As in the lower order of a
Kneser-Ney model, a word counts once for each different word that it follows, so one much repeated phrase says
little.  Absolute discounting frees a share of each class's counts, and the counts of both classes together fill
it: a word that is rare in both classes is nearly as likely in one as in the other.

Even a toxic text is mostly ordinary language.  So a word enters with the likelihood of a mix, in which
``TOXIC_SHARE`` of a toxic text's words come from the toxic model and the rest from the ordinary one.  The sum of
log(mix / ordinary) over a text's words, divided by their number and ``EVEN_WORDS`` more, is its length-normalised
log likelihood ratio.  A logistic curve, fitted on labelled texts that the models have not seen, turns that into a
score from 0 to 1.

Every word of the labelled texts has its weight in a table, under a 64-bit hash.  Tasks hold the weights of the
most frequent words; only if the table has more, the other words of each text are joined to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paxcast.llm.plain_words import text_words
from paxcast.storage import new_run_dir, write_and_reload

DISCOUNT = 0.75
TOXIC_SHARE = 0.003
EVEN_WORDS = 30
CALIBRATION_PARTS = 3
CALIBRATION_ROWS = 50_000
SAMPLE_STEPS = 1_000_000_000
COMMON_WORDS = 1 << 21
BROADCAST_LABELS = 4_000_000
SLICE = 256
TEXT_KEY, PARTS, RATIO = "_text_key", "_parts", "_ratio"


@dataclass
class ToxicityModel:
    """Log likelihood ratios of words, and the curve that makes a score of their mean.

    ``weights`` has ``(word, weight, n)`` for each word of the labelled texts, ``word`` being its hash.
    ``common`` repeats the most frequent words, sorted, with their weights; ``complete`` says that it has them all.
    """

    weights: DataFrame
    common: tuple[np.ndarray, np.ndarray]
    complete: bool
    unseen: float
    slope: float = 0.0
    intercept: float = 0.0

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """The scores of a few texts, in their order."""
        rows = [(k, None if text is None else text.decode("utf-8", "replace")) for k, text in enumerate(texts)]
        docs = self.weights.sparkSession.createDataFrame(rows, "k long, text string")
        return np.array([row.score for row in score_toxicity(docs, self).orderBy("k").collect()])


def word_key(word: bytes) -> int:
    """The signed 64-bit hash that stands for a word."""
    return int(np.uint64(xxh64_intdigest(word)).astype(np.int64))


def _hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every few texts the first one's place, the number of words of each, and the hashes of all these words."""
    for start in range(0, len(texts), SLICE):
        found = [text_words(text) for text in texts.slice(start, SLICE).cast(pa.binary()).to_pylist()]
        words = pa.array(list(chain.from_iterable(found)), pa.binary()).dictionary_encode()
        keys = np.array([xxh64_intdigest(word) for word in words.dictionary.to_pylist()], np.uint64).view(np.int64)
        yield start, np.array([len(words) for words in found], np.int64), keys[np.asarray(words.indices)]


def _followed_words(labelled: DataFrame) -> DataFrame:
    """``(word, before, toxic)``: which words follow which in the texts of each class, with repeats.

    32 bits of its hash are enough to tell the words before a word apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1)) == 1
            for start, sizes, words in _hashed_words(batch.column(0)):
                before = np.roll(words, 1)
                before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0  # a text's first word follows nothing
                label = np.repeat(toxic[start : start + len(sizes)], sizes)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(before.astype(np.int32)), pa.array(label)], ["word", "before", "toxic"])

    return labelled.select("text", "toxic").mapInArrow(run, "word long, before int, toxic boolean")


def _weights(counts: DataFrame) -> tuple[DataFrame, float]:
    """``(word, weight, n)`` of each word of ``counts``, and the weight of a word that it lacks."""
    classes = ("toxic", "ordinary")
    sums = counts.agg(*(F.sum(c).alias(c) for c in classes), *(F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in classes)).first()
    both = F.col("toxic") + F.col("ordinary")
    if not (sums["toxic"] and sums["ordinary"]):
        return counts.select("word", F.lit(0.0).alias("weight"), both.alias("n")), 0.0
    freed = {c: DISCOUNT * sums[f"{c}_words"] / sums[c] for c in classes}
    shared = (both + 0.5) / (sums["toxic"] + sums["ordinary"] + 0.5)

    def likelihood(c: str) -> Column:
        return F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / sums[c] + freed[c] * shared

    weight = F.log(1 - TOXIC_SHARE + TOXIC_SHARE * likelihood("toxic") / likelihood("ordinary"))
    unseen = float(np.log(1 - TOXIC_SHARE + TOXIC_SHARE * freed["toxic"] / freed["ordinary"]))
    return counts.select("word", weight.alias("weight"), both.alias("n")), unseen


def _common_words(weights: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], bool]:
    """The most frequent words, ``COMMON_WORDS`` at most, and whether these are all."""
    size = F.floor(F.log2("n")).alias("size")
    sizes = sorted(((r["size"], r["count"]) for r in weights.groupBy(size).count().collect()), reverse=True)
    fitting = np.cumsum([count for _, count in sizes]) <= COMMON_WORDS
    least = min((size for (size, _), fits in zip(sizes, fitting, strict=True) if fits), default=64)
    table = weights.where(size >= least).select("word", "weight").toArrow()
    words, values = np.asarray(table["word"]), np.asarray(table["weight"])
    order = np.argsort(words)
    return (words[order], values[order]), bool(fitting.all())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``id_col``, ``toxic`` 0 or 1) marks.

    All labelled texts count, but for one in ``CALIBRATION_PARTS`` by a hash of the text: from those
    about ``CALIBRATION_ROWS`` at most, picked by a hash of id and text, set the curve.
    Up to ``BROADCAST_LABELS`` labels go to the texts; with more, both are shuffled by id.
    Without texts of both classes every score is the share of toxic texts.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).select(F.col(id_col).alias("id"), F.col("toxic").cast("int"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    base = new_run_dir(docs.sparkSession, "toxicity")
    labelled = texts.join(F.broadcast(marks) if marks.count() <= BROADCAST_LABELS else marks, "id")
    held = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_PARTS)) == 0
    followed = _followed_words(labelled.where(~held)).distinct().groupBy("word")
    counts = followed.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("ordinary"))
    weights, unseen = _weights(write_and_reload(counts, f"{base}/counts"))
    model = ToxicityModel(weights, *_common_words(weights), unseen)

    share = min(1.0, CALIBRATION_ROWS / max(labelled.where(held).count(), 1))
    spread = F.pmod(F.xxhash64("id", "text"), F.lit(SAMPLE_STEPS)) < int(np.ceil(share * SAMPLE_STEPS))
    sample = write_and_reload(labelled.where(held & spread).select("text", "toxic"), f"{base}/sample")
    rated = _with_ratios(sample, model, "text").select(RATIO, "toxic").toPandas()
    model.slope, model.intercept = _logistic(rated[RATIO].to_numpy(float), rated["toxic"].to_numpy(float))
    return model


def _text_parts(model: ToxicityModel) -> Callable[[Column], Column]:
    """A function of a text: its number of words, the sum of their weights, and the words that ``common`` lacks.

    These enter the sum as unseen words; they are left out if ``common`` is complete.
    """
    (known, weights), complete, unseen = model.common, model.complete, model.unseen

    @F.pandas_udf("size long, amount double, others array<long>")
    def parts(texts: pd.Series) -> pd.DataFrame:
        found = []
        for _, sizes, words in _hashed_words(pa.array(texts, pa.string())):
            place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            seen = known[place] == words if len(known) else np.zeros(len(words), bool)
            values = np.full(len(words), unseen)
            values[seen] = weights[place[seen]]
            ends = np.cumsum(sizes)
            sums = np.diff(np.concatenate([[0.0], np.cumsum(values)])[np.concatenate([[0], ends])])
            others = [None] * len(sizes) if complete else [w[~s] for w, s in zip(np.split(words, ends[:-1]), np.split(seen, ends[:-1]), strict=True)]
            found.append(pd.DataFrame({"size": sizes, "amount": sums, "others": others}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"size": [], "amount": [], "others": []})

    return parts


def _with_ratios(docs: DataFrame, model: ToxicityModel, text_col: str) -> DataFrame:
    """``docs`` with ``RATIO``, the length-normalised log likelihood ratio; 0 for a text without words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = _text_parts(model)(text)
    if model.complete:
        ratio = F.col(f"{PARTS}.amount") / (F.col(f"{PARTS}.size") + EVEN_WORDS)
        return docs.withColumn(PARTS, parts).withColumn(RATIO, ratio).drop(PARTS)
    keyed = docs.withColumn(TEXT_KEY, F.unhex(F.md5(text)))
    found = keyed.select(F.col(TEXT_KEY).alias("text_key"), parts.alias("p")).select("text_key", "p.*")
    found = write_and_reload(found, f"{new_run_dir(docs.sparkSession, 'toxicity')}/parts")
    others = found.select("text_key", F.explode("others").alias("word")).join(model.weights, "word")
    mended = others.select("text_key", (F.col("weight") - model.unseen).alias("amount"), F.lit(0).alias("size"), F.lit(0).alias("copies"))
    sums = found.select("text_key", "amount", "size", F.lit(1).alias("copies")).union(mended).groupBy("text_key")
    ratios = sums.agg((F.sum("amount") / (F.sum("size") + EVEN_WORDS * F.sum("copies"))).alias(RATIO))
    return keyed.join(ratios.withColumnRenamed("text_key", f"{TEXT_KEY}_2"), F.col(TEXT_KEY) == F.col(f"{TEXT_KEY}_2")).drop(TEXT_KEY, f"{TEXT_KEY}_2")


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull towards a gently rising curve."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    scale = x.std() if len(x) else 0.0
    flat = 0.0, float(np.log(share / (1 - share)))
    if not scale or y.min() == y.max():
        return flat
    design = np.stack([(x - x.mean()) / scale, np.ones(len(x))], axis=1)
    usual = np.array([1.0, flat[1]])
    beta, pull = usual, np.diag([0.5, 0.01])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + pull
        step = np.linalg.solve(hessian, design.T @ (y - p) - pull @ (beta - usual))
        beta = beta + step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
    rise = max(float(beta[0]), 0.01) / scale
    return rise, float(beta[1] - rise * x.mean())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) beside its own columns.

    Only the text counts.  A null text, an empty one and one without letters or digits get the score
    of a log likelihood ratio of 0.  Every row is scored, repeated ones alike.  An empty table gives
    an empty result.  Columns of ``docs`` named ``score`` or ``predicted`` are replaced.
    """
    rated = _with_ratios(docs.drop("score", "predicted"), model, text_col)
    place = F.greatest(F.least(F.col(RATIO) * model.slope + model.intercept, F.lit(50.0)), F.lit(-50.0))
    scored = rated.withColumn("score", 1 / (1 + F.exp(-place))).drop(RATIO)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
