"""Toxicity from the words that toxic and ordinary texts use, with shared backoff counts.

One unigram model is fitted on toxic and one on ordinary texts. Words are modelled at
three grains, by their first bytes and whole, so that rare inflections of an
expression count together. Each grain's counts are discounted, and what the
discount frees goes to one shared distribution: in how many texts of the whole
corpus the expression occurs. So a rare expression says little unless one class
really uses it. A text's likelihood ratios are averaged over its expressions,
which normalises for length, with more weight on strong ones; a logistic curve
turns the logarithm of that average into a probability.

Expressions are told apart by their full hashes and counted over all documents;
the classes' own counts come from all labels. One that neither class has more often than the discount says the
same whatever its counts, as both classes take it from the shared distribution;
all others are sent to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.components import written
from tidepool.llm.line_quality import fit_curve, held_out, sigmoid
from tidepool.llm.words import ALPHANUMERIC_LOWER, annotate, field, find_words, mix, pieces
from tidepool.workspace import read_table

#: First bytes of a word that make an expression; the last grain is the whole word.
GRAINS = (5, 8, 1 << 30)
DISCOUNT = 1.5
#: Power of the likelihood ratios that are averaged; above 1, few strong expressions outweigh many weak ones.
POWER = 1.5
#: Labels up to which all of them are sent to the documents.
SENT_LABELS = 2_000_000
#: Steps of evidence, for each unit, in which labelled texts are counted for the curve.
STEPS = 1024
TOXIC_FROM = 0.7


@dataclass
class Expressions:
    """Distinct expressions of each text at one grain: the text and the hash of each."""

    text: np.ndarray
    hash: np.ndarray


def find_expressions(texts: pa.Array) -> list[Expressions]:
    words = find_words(texts, ALPHANUMERIC_LOWER)
    of, out = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.first)), []
    apart = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))[of]
    for grain in GRAINS:
        hashes = words.span_hashes(words.starts, np.minimum(words.ends, words.starts + grain))
        once = np.unique(mix(hashes ^ apart), return_index=True)[1]
        out.append(Expressions(of[once], hashes[once]))
    return out


@dataclass
class Grain:
    """Both classes' models at one grain.

    ``counts`` has a column for each known expression and a last one for all
    others: in how many documents, toxic and ordinary texts it occurs. ``total``
    has the sums of these over all expressions, ``freed`` what the discount takes from each class.
    """

    known: np.ndarray
    counts: np.ndarray
    total: np.ndarray
    freed: np.ndarray

    def places(self, found: Expressions) -> np.ndarray:
        """The column of each expression."""
        place = np.searchsorted(self.known, found.hash)
        return np.where(np.append(self.known, np.uint64(0))[place] == found.hash, place, len(self.known))

    def ratios(self, counts: np.ndarray) -> np.ndarray:
        """Toxic less ordinary log-likelihood of expressions with the given counts."""
        shared = counts[0] / self.total[0]
        toxic, ordinary = (np.log((np.maximum(own - DISCOUNT, 0) + freed * shared) / total)
                           for own, freed, total in zip(counts[1:], self.freed, self.total[1:]))
        return toxic - ordinary


def with_labels(docs: DataFrame, known: DataFrame, key: str, text: str, how: str) -> DataFrame:
    """``text`` and ``label`` of documents joined with all labels (key, label).

    Labels are sent to the documents, which spares shuffling their texts, unless there are too many for one task's memory.
    """
    sent = F.broadcast(known) if known.count() <= SENT_LABELS else known
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.join(sent, "key", how).select("text", F.col("label").cast("int"))


def count_expressions(docs: DataFrame, known: DataFrame, key: str, text: str) -> DataFrame:
    """Each ``grain`` and ``hash`` with the number of documents (n), toxic (t) and ordinary (o) texts that have it.

    ``known`` has the columns key and label.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                label = piece.column(1).fill_null(-1).to_numpy()
                for grain, found in enumerate(find_expressions(piece.column(0))):
                    hashes, at = np.unique(found.hash, return_inverse=True)
                    sums = [np.bincount(at[chosen[found.text]], minlength=len(hashes))
                            for chosen in (label > -2, label == 1, label == 0)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(hashes), grain, np.int32)), pa.array(hashes.view(np.int64)),
                         *map(pa.array, sums)], names=["grain", "hash", "n", "t", "o"])

    counted = with_labels(docs, known, key, text, "left").mapInArrow(
        count, "grain int, hash long, n long, t long, o long")
    return counted.groupBy("grain", "hash").agg(*(F.sum(c).alias(c) for c in "nto"))


def fit_models(counted: DataFrame) -> list[Grain]:
    """The models of all grains; none if a class has no words."""
    freed = [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"freed_{c}") for c in "to"]
    totals = counted.groupBy("grain").agg(*(F.sum(c).alias(c) for c in "nto"), *freed).orderBy("grain").collect()
    if not totals or not all(r.t and r.o for r in totals):
        return []
    told = counted.where((F.col("t") > DISCOUNT) | (F.col("o") > DISCOUNT)).toArrow()
    grain, hashes = told.column("grain").to_numpy(), told.column("hash").to_numpy().view(np.uint64)
    counts, out = np.stack([told.column(c).to_numpy() for c in "nto"]).astype(np.int32), []
    for r in totals:
        own = np.flatnonzero(grain == r.grain)
        own = own[np.argsort(hashes[own])]
        others = np.array([[1], [0], [0]], np.int32)
        out.append(Grain(hashes[own], np.concatenate((counts[:, own], others), axis=1),
                         np.array([r.n, r.t, r.o], float), np.array([r.freed_t, r.freed_o])))
    return out


def evidence(ratios: list[np.ndarray], found: list[Expressions], n_texts: int) -> np.ndarray:
    """Logarithm of the mean likelihood ratio of each text's expressions; 0 for texts without words."""
    mean = np.zeros(n_texts)
    for ratio, x in zip(ratios, found):
        n = np.bincount(x.text, minlength=n_texts)
        mean += np.where(n, np.bincount(x.text, np.exp(POWER * ratio), minlength=n_texts) / np.maximum(n, 1), 1.0)
    return np.log(mean / len(GRAINS))


def evidence_of_others(models: list[Grain], found: list[Expressions], toxic: np.ndarray) -> np.ndarray:
    """The evidence on labelled texts, each without its own share in the counts."""
    own = np.stack((np.zeros(len(toxic), np.int32), toxic, ~toxic)).astype(np.int32)
    return evidence([m.ratios(m.counts[:, m.places(x)] - own[:, x.text]) for m, x in zip(models, found)], found, len(toxic))


def count_evidence(texts: DataFrame, models: list[Grain]) -> pa.Table:
    """How many (n) of the labelled texts (text, label) are toxic or not at each step of evidence, and its mean there."""
    def evidences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                toxic = piece.column(1).to_numpy() == 1
                found = evidence_of_others(models, find_expressions(piece.column(0)), toxic)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(toxic)], names=["evidence", "toxic"])

    return texts.mapInArrow(evidences, "evidence double, toxic boolean").groupBy(
        F.round(F.col("evidence") * STEPS).alias("step"), "toxic").agg(
        F.avg("evidence").alias("evidence"), F.count("*").alias("n")).toArrow()


def score_documents(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text",
                    label: str = "toxic", keep: list[str] | None = None) -> DataFrame:
    """Documents with ``score``: the probability, from 0 to 1, that the text is toxic.

    ``usable`` selects the labels to learn from. Texts without words, null ones
    included, score as their lack of evidence says; if either class has no
    label all scores are 0. The curve is fitted on texts as if the models had
    not seen them.
    """
    known = written(labels.where(F.col(label).isNotNull() & usable).select(
        F.col(key).alias("key"), F.col(label).alias("label")), "labels")
    counted = count_expressions(docs, known, key, text)
    models = fit_models(written(counted, "expressions"))
    ratios, slope, offset = [m.ratios(m.counts) for m in models], 0.0, 0.0
    if models:
        table = count_evidence(with_labels(docs, known, key, text, "inner"), models)
        slope, offset = fit_curve(*(table.column(c).to_numpy() for c in ("evidence", "toxic", "n")))

    def scores(texts: pa.Array) -> list:
        if not models:
            return [pa.array(np.zeros(len(texts)))]
        found = find_expressions(texts)
        own = [r[m.places(x)] for r, m, x in zip(ratios, models, found)]
        return [pa.array(sigmoid(slope * evidence(own, found, len(texts)) + offset))]

    return annotate(docs, text, [field("score", T.DoubleType())], scores, keep=keep)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    test = F.coalesce(held_out("doc_id", 3, 1), F.lit(False))
    scored = score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~test,
                             keep=["doc_id"])
    return scored.select("doc_id", test.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
