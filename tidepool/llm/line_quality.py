"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of its neighbours speak
for one or the other, and a transition weight for each pair of states lets
lines lean on the lines around them. The forward-backward marginals, weighted
by line length, are the share of good text in a document; a logistic curve
fitted on labelled documents turns that share into a score.

Labels exist for documents only. A first field learns from lines that take
their document's label; lines of bad documents that it finds good are then
relabelled, and the final field learns from the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.text_rules import (
    IS_DIGIT, IS_MARK, IS_SPACE, IS_SYMBOL, IS_UPPER, STARTS_CHARACTER, Lines, find_lines, repeated_words, running)
from tidepool.llm.words import SPACED, annotate, field, find_words, pieces, where_computed
from tidepool.workspace import read_table

#: Labelled documents, by the order of their hashed key, that the field is fitted on.
LABELLED_SAMPLE = 6_000
STEPS = 150
ACCEPTED = 0.7


def line_features(texts: pa.Array) -> tuple[Lines, np.ndarray, np.ndarray]:
    """Lines of each text, their features with their neighbours', and their length in characters."""
    words = find_words(texts, SPACED)
    lines = find_lines(words)
    data = words.data
    starts_character = STARTS_CHARACTER[data]

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = running(flags)
        return (sums[lines.ends] - sums[lines.starts]) / of

    letters = running(starts_character & ~IS_SPACE[data])
    length = letters[lines.ends] - letters[lines.starts]
    characters, n = np.maximum(length, 1), np.maximum(lines.n_words, 1)
    by_word = {"echo": np.append(words.hashes[1:] == words.hashes[:-1], False)[:len(words.hashes)],
               "again": repeated_words(words)}
    word_end = lines.first_word + lines.n_words
    of_words = [(running(f)[word_end] - running(f)[lines.first_word]) / n for f in by_word.values()]
    own = np.stack([
        np.minimum(share(IS_SYMBOL[data], n), 1), np.minimum(share(IS_MARK[data], n), 1),
        share(IS_UPPER[data], characters), share(IS_DIGIT[data], characters), *of_words,
        lines.repeated, np.minimum(characters / n, 20) / 10, np.log1p(lines.n_words) / 5],
        axis=1, dtype=np.float32, casting="unsafe")
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = lines.text[1:] == lines.text[:-1]
    before[1:][inner], after[:-1][inner] = own[:-1][inner], own[1:][inner]
    return lines, np.concatenate((own, before, after, np.ones((len(own), 1), np.float32)), axis=1), length


def features_in_pieces(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line of each text, features and lengths for a whole table, without large intermediate arrays."""
    sizes, features, lengths = [], [], []
    for batch in table.to_batches():
        for piece in pieces(batch, "text"):
            lines, own, length = line_features(piece.column("text"))
            sizes.append(np.diff(lines.first))
            features.append(own)
            lengths.append(length)
    return np.concatenate(([0], np.cumsum(np.concatenate(sizes)))), np.concatenate(features), np.concatenate(lengths)


@dataclass
class LineField:
    """Emission weights for the good state, and transition weights from bad (0) or good (1) to bad or good."""

    emission: np.ndarray
    transition: np.ndarray

    def messages(self, first: np.ndarray, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log odds of the good state of every line, without its own evidence."""
        (bb, bg), (gb, gg) = self.transition
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        start, end = first[:-1][order], first[1:][order] - 1
        alive = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), side="right")
        forward, backward = np.zeros(len(evidence)), np.zeros(len(evidence))
        for step, n in enumerate(alive[1:], 1):
            at = start[:n] + step
            odds = forward[at - 1] + evidence[at - 1]
            forward[at] = np.logaddexp(odds + gg, bg) - np.logaddexp(odds + gb, bb)
            at = end[:n] - step
            odds = backward[at + 1] + evidence[at + 1]
            backward[at] = np.logaddexp(odds + gg, gb) - np.logaddexp(odds + bg, bb)
        return forward, backward

    def marginals(self, first: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Probability that each line is good, given all lines of its text."""
        evidence = features @ self.emission
        forward, backward = self.messages(first, evidence)
        return sigmoid(forward + backward + evidence)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_field(first: np.ndarray, features: np.ndarray, good: np.ndarray, steps: int = STEPS) -> LineField:
    """Maximum likelihood of the line labels, with a little weight decay, by Adam steps on the whole sample."""
    found = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    follows = np.ones(len(good), bool)
    follows[first[:-1]] = False
    at = np.flatnonzero(follows)
    label = good.astype(int)
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[at - 1], label[at]), 1)
    moment = speed = np.zeros(features.shape[1] + 4)
    for step in range(1, steps + 1):
        evidence = features @ found.emission
        forward, backward = found.messages(first, evidence)
        share = sigmoid(forward + backward + evidence)
        left, right = forward[at - 1] + evidence[at - 1], backward[at] + evidence[at]
        pair = np.stack([found.transition[i, j] + i * left + j * right for i in (0, 1) for j in (0, 1)])
        pair = np.exp(pair - pair.max(axis=0, initial=-1e9))
        expected = (pair / pair.sum(axis=0)).sum(axis=1).reshape(2, 2)
        slope = np.concatenate((features.T @ (label - share), (seen - expected).ravel())) / len(label)
        slope -= 1e-4 * np.concatenate((found.emission, found.transition.ravel()))
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope ** 2
        move = 0.2 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        found = LineField(found.emission + move[:-4], found.transition + move[-4:].reshape(2, 2))
    return found


def good_share(first: np.ndarray, length: np.ndarray, marginal: np.ndarray) -> np.ndarray:
    """Log odds of the length-weighted mean marginal of each text; 0 for texts without a character."""
    weight = np.add.reduceat(length, first[:-1]) if len(length) else np.zeros(0)
    share = np.add.reduceat(length * marginal, first[:-1]) / np.maximum(weight, 1) if len(length) else weight
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.where(weight > 0, np.log(share / (1 - share)), 0.0)


def fit_curve(x: np.ndarray, label: np.ndarray, times: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Slope and offset of the logistic curve for one value, by Newton steps with a weak prior.

    ``times`` tells how often each row counts.
    """
    rows, weights = np.stack((x, np.ones_like(x)), axis=1), np.zeros(2)
    for _ in range(30):
        p = sigmoid(rows @ weights)
        slope = rows.T @ (times * (label - p)) - 1e-2 * weights
        curve = (rows * (times * p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(weights[0]), float(weights[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, usable: Column,
                    limit: int) -> pa.Table:
    """Texts and labels of at most ``limit`` labelled documents: those whose hashed keys come first."""
    known = labels.where(F.col(label).isNotNull() & usable).select(F.col(key).alias("key"), F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("key"), "key").limit(limit)
    # the sample is bounded, so sending it to the documents spares shuffling their texts
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "key").select("text", "label").toArrow()


def score_documents(docs: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text",
                    label: str = "quality", keep: list[str] | None = None,
                    sample: int = LABELLED_SAMPLE) -> DataFrame:
    """Documents with ``score``: the probability, from 0 to 1, that the text is good.

    ``usable`` selects the labels to learn from. Empty and null texts have no
    line to judge and get the curve's middle value; without labels all scores are 0.5.
    """
    table = labelled_sample(docs, labels, key, text, label, usable, sample)
    found, slope, offset = None, 0.0, 0.0
    if table.num_rows:
        good = table.column("label").to_numpy() == 1
        first_line, features, length = features_in_pieces(table)
        line_good = np.repeat(good, np.diff(first_line))
        first = fit_field(first_line, features, line_good, STEPS // 2)
        alone = sigmoid(features @ first.emission)
        found = fit_field(first_line, features, line_good | (alone > 0.8))
        slope, offset = fit_curve(good_share(first_line, length, found.marginals(first_line, features)), good)

    def scores(texts: pa.Array) -> list:
        if found is None:
            return [pa.array(np.full(len(texts), 0.5))]
        lines, features, length = line_features(texts)
        share = good_share(lines.first, length, found.marginals(lines.first, features))
        return [pa.array(sigmoid(slope * share + offset))]

    return annotate(docs, text, [field("score", T.DoubleType())], scores, keep=keep)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row's checksum puts it in the part kept for testing."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts)) == part


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    test = F.coalesce(held_out("doc_id", 4, 2), F.lit(False))
    scored = score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~test,
                             keep=["doc_id"])
    return scored.select("doc_id", test.alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that the classifier accepts, with their own columns. The labels held out stay so."""
    def judge(numbered: DataFrame, body: str) -> DataFrame:
        number = numbered.columns[docs.columns.index(key)]
        usable = ~F.coalesce(held_out(number, 4, 2), F.lit(False))
        return score_documents(numbered, labels.withColumnRenamed(key, number), usable, number, body)

    return where_computed(docs, text, judge, f"score >= {ACCEPTED}")
