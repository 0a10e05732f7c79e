"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram counts as present or absent in a text. Its naive Bayes log-count
ratio (how much likelier it is in toxic than in other labelled texts) scales
the feature, and a logistic regression is fitted on the scaled features. All
n-grams that occur in at least ``LEAST_TEXTS`` texts are learned from. A ratio
counts the more the further it stands clear of chance, without a cut, so that
rare toxic words get their weight and noise gets little.

The regression is fitted in a few rounds. In each, every task goes over its share
of the texts several times, correcting the weights text by text, and the weights
of all tasks are averaged.

Training reads at most ``MOST_PER_CLASS`` labelled texts of each class, chosen
by a hash of their id, and the intercept is set back to the classes' true shares;
scoring reads every text whole. Upper-case ASCII letters count as lower case.
Null and empty texts have no features and get the score of the intercept alone.
Labels that are null, or whose id is null, are not learned from; where an id is
labelled twice, the higher label counts. Without labelled texts of both classes
nothing can be learned, and every text scores as harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.textkernel import Texts, text_slices
from viewtally.sources.storage import Workspace
from viewtally.sources.tables import read_table

#: Bound of the training sample: labelled texts of each class.
MOST_PER_CLASS = 20_000
SIZES = (4, 5, 6)
#: Bytes of text worked on at a time.
SLICE = 1 << 19
#: N-grams are hashed into 2**BUCKET_BITS features.
BUCKET_BITS = 20
#: An n-gram of a single text says nothing about others.
LEAST_TEXTS = 2
#: At so many standard errors from 0, a log-count ratio counts half.
CLEAR = 3.0
#: Rounds of the fit, how often each task goes over its texts in one, and how many corrections few texts get at least.
ROUNDS, PASSES, CORRECTIONS = 3, 2, 4_000
#: How far a correction moves a text's log-odds for an error of 1, in the first round.
STRIDE = 5.0
#: Most tasks of the fit, each of which sends a weight for every feature, and the fewest texts worth one.
FIT_TASKS, TASK_TEXTS = 8, 2_000
#: The log-odds of a text when nothing is known to be toxic.
HARMLESS = -30.0
_FACTOR, _SPREAD = np.uint32(0x01000193), np.uint32(0x9E3779B1)


def _features(texts: Texts) -> Iterator[np.ndarray]:
    """The distinct features of each text: its n-grams of all sizes, hashed."""
    data = texts.data.astype(np.uint32)
    data[(data >= ord("A")) & (data <= ord("Z"))] += 32
    begins = np.flatnonzero((texts.data & 0xC0) != 0x80)
    bounds = np.searchsorted(begins, texts.bounds)
    characters = (data[begins] + np.uint32(1)) * _SPREAD
    if len(begins) < len(data):
        ends = np.append(begins[1:], len(data))
        for further in (1, 2, 3):
            wide = np.flatnonzero(begins + further < ends)
            characters[wide] = (characters[wide] ^ data[begins[wide] + further]) * _SPREAD
    grams, hashed = [], characters
    for size in range(2, max(SIZES) + 1):
        hashed = hashed[:-1] * _FACTOR + characters[size - 1 :]
        if size in SIZES:
            spread = (hashed ^ (hashed >> np.uint32(15))) * _SPREAD
            grams.append((size, (spread >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)))
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        found = np.concatenate([gram[first : max(first, last - size + 1)] for size, gram in grams])
        found.sort()
        new = np.ones(len(found), dtype=bool)
        np.not_equal(found[1:], found[:-1], out=new[1:])
        yield found.compress(new)


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """A text's probability of being toxic, between 0 and 1."""
        weights, intercept = self

        def scores(texts: pa.Array) -> pa.Array:
            logit = [weights.take(found).sum(dtype=float) + intercept for part in text_slices(texts, SLICE) for found in _features(part)]
            return pa.array(_chance(np.array(logit, dtype=float)), pa.float64())

        return F.arrow_udf(scores, "double")(text)


def _sample(labels: DataFrame, per_class: int) -> tuple[DataFrame, float]:
    """``doc_id, toxic``: a bounded number of labelled ids of each class, the same on every run.

    Also by how much the sample raises the log-odds of being toxic.
    """
    known = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .withColumn("turn", F.xxhash64("doc_id"))
    )
    toxic, other = (known.where(F.col("toxic") == c).orderBy("turn", "doc_id").limit(per_class) for c in (1, 0))
    size = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rates = [min(1.0, per_class / size.get(c, 1)) for c in (1, 0)]
    return toxic.unionAll(other).select("doc_id", "toxic"), float(np.log(rates[0] / rates[1]))


def train(documents: DataFrame, labels: DataFrame, per_class: int = MOST_PER_CLASS) -> ToxicityModel:
    """Fit the classifier to the labelled documents."""
    # At most 2 * per_class ids and labels.
    sample, raised = _sample(labels, per_class)
    with Workspace(documents.sparkSession, "toxicity-sample") as work:
        rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        tasks = min(FIT_TASKS, sample.count() // TASK_TEXTS + 1)
        texts = work.table(rows.repartition(tasks, "doc_id").select("text", "toxic"), "texts")
        # However many files were written: every task sends its weights to the driver.
        model = _fit(texts.coalesce(tasks), work)
    return model._replace(intercept=model.intercept - raised)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int]]:
    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        for texts in text_slices(batch.column("text"), SLICE):
            yield from zip(_features(texts), toxic[texts.rows], strict=True)


def _log_count_ratios(rows: DataFrame, toxic_texts: int, other_texts: int) -> np.ndarray:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
        for found, toxic in _labelled(batches):
            seen[toxic, found] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_pydict({"feature": used.astype(np.int32), "other": seen[0][used], "toxic": seen[1][used]})

    by_feature = rows.mapInArrow(counts, "feature int, other int, toxic int").groupBy("feature")
    seen = by_feature.agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where(F.col("other") + F.col("toxic") >= LEAST_TEXTS)
    # One text more, shared by the classes as all texts are: what is not seen has a ratio of 0.
    share = toxic_texts / (toxic_texts + other_texts)
    toxic, other = F.col("toxic") + share, F.col("other") + 1 - share
    odds = F.log(toxic / other) - float(np.log(toxic_texts / other_texts))
    clear = (odds * odds / (1 / toxic + 1 / other)) ** 2
    ratio = (odds * clear / (clear + CLEAR**4)).cast("float")
    # One row for each feature at most, whatever the number of texts.
    told = seen.select("feature", ratio.alias("ratio")).where("ratio != 0").toArrow()
    ratios = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    ratios[told.column("feature").to_numpy()] = told.column("ratio").to_numpy()
    return ratios


def _fit(rows: DataFrame, work: Workspace) -> ToxicityModel:
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    if not (size.get(0) and size.get(1)):
        return ToxicityModel(weights, HARMLESS)
    power = _log_count_ratios(rows, size[1], size[0]) ** 2
    intercept = float(np.log(size[1] / size[0]))
    for turn in range(ROUNDS):
        sent = work.spark.sparkContext.broadcast((weights, power))

        def improve(batches: Iterator[pa.RecordBatch], sent=sent, intercept=intercept, turn=turn) -> Iterator[pa.RecordBatch]:
            (weights, power), number = (sent.value[0].copy(), sent.value[1]), 0
            held = list(batches)
            for _ in range(max(PASSES, CORRECTIONS // max(1, sum(map(len, held))))):
                for found, toxic in _labelled(held):
                    number += 1
                    own = power.take(found)
                    # A text without telling n-grams says nothing about the weights, nor the intercept.
                    if total := own.sum(dtype=float):
                        step = STRIDE / (1 + turn) * (toxic - _chance(weights.take(found).sum(dtype=float) + intercept)) / (1 + total)
                        weights[found] += np.float32(step) * own
                        intercept += step
            if number:
                yield pa.RecordBatch.from_pydict({"number": [number], "weights": [weights.tobytes()], "intercept": [intercept]})

        parts = rows.mapInArrow(improve, "number bigint, weights binary, intercept double").toArrow()
        # Weights of past rounds would pile up on disk.
        sent.destroy()
        share = parts.column("number").to_numpy() / sum(parts.column("number").to_pylist())
        weights = sum(np.frombuffer(own.as_buffer(), np.float32) * np.float32(s) for own, s in zip(parts.column("weights"), share, strict=True))
        intercept = float(share @ parts.column("intercept").to_numpy())
    return ToxicityModel(weights, intercept)


def held_out() -> Column:
    """Whether a document is kept for testing: one in five, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are likelier harmless than toxic, with all their columns."""
    return documents.where(train(documents, labels).score(F.col("text")) < 0.5)
