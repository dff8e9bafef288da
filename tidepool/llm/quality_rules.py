"""Isolation forest on rule statistics: keep documents whose statistics are not anomalous.

Random splits isolate unusual rows after few steps. Each tree of the forest is
grown on a few documents drawn from all labelled ones, as isolation needs; the
shorter a document's mean path through the trees, the less it resembles the bulk
of them. The threshold is the one that separates all labelled good and bad
documents best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.components import written
from tidepool.llm.text_rules import text_statistics
from tidepool.llm.words import annotate, field
from tidepool.workspace import read_table

TREES = 200
SAMPLE_PER_TREE = 256
#: Steps between the lowest and highest anomaly in which labelled documents are counted for the threshold.
STEPS = 1 << 16
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks",
          "n_lines", "n_echoes")


def rates(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The statistics that the forest splits on, as shares that don't depend on a text's length."""
    c = {name: np.asarray(values, float) for name, values in counts.items()}
    words, characters = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([
        c["n_symbols"] / words, c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_upper"] / characters,
        c["n_marks"] / words, c["n_echoes"] / words], axis=1)


def expected_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Trees as heaps: node i has its children at 2i + 1 and 2i + 2; a leaf has no feature and a path length."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE_PER_TREE, seed: int = 11) -> None:
        draw = np.random.default_rng(seed)
        self.depth = max(1, int(np.ceil(np.log2(max(2, min(sample, len(rows)))))))
        nodes = (1 << (self.depth + 1)) - 1
        self.feature = np.full((trees, nodes), -1)
        self.split, self.path = np.zeros((trees, nodes)), np.zeros((trees, nodes))
        self.usual = float(expected_path(np.array(min(sample, len(rows)))))
        for tree in range(trees):
            own = rows[draw.permutation(len(rows))[:sample]]
            self._grow(tree, 0, 0, own, draw)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, draw: np.random.Generator) -> None:
        spread = np.flatnonzero(rows.max(axis=0) > rows.min(axis=0)) if len(rows) > 1 else []
        if depth == self.depth or not len(spread):
            self.path[tree, node] = depth + float(expected_path(np.array(len(rows))))
            return
        column = draw.choice(spread)
        split = draw.uniform(rows[:, column].min(), rows[:, column].max())
        self.feature[tree, node], self.split[tree, node] = column, split
        above = rows[:, column] > split
        self._grow(tree, 2 * node + 1, depth + 1, rows[~above], draw)
        self._grow(tree, 2 * node + 2, depth + 1, rows[above], draw)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """From 0 (ordinary) to 1 (isolated at once)."""
        length = np.zeros(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                column = feature[node]
                child = 2 * node + 1 + (rows[np.arange(len(rows)), column] > split[node])
                node = np.where(column >= 0, child, node)
            length += path[node]
        return 2 ** (-length / len(self.feature) / max(self.usual, 1e-9))


def best_threshold(score: np.ndarray, bad: np.ndarray, good: np.ndarray) -> float:
    """The score above which rows are rejected, with the highest mean of both classes' accuracies.

    ``score`` has distinct values; ``bad`` and ``good`` tell how many rows of each class have them.
    """
    if not bad.sum() or not good.sum():
        return float(np.max(score, initial=1.0))
    order = np.argsort(-score)
    best = np.argmax(np.cumsum(bad[order]) / bad.sum() - np.cumsum(good[order]) / good.sum())
    ranked = score[order]
    return float((ranked[best] + ranked[min(best + 1, len(ranked) - 1)]) / 2)


def document_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the rule counts of each whole text; null counts as empty."""
    def counts(texts: pa.Array) -> list:
        found = text_statistics(texts)
        return [pa.array(found[name], pa.int64()) for name in COUNTS]
    return annotate(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                    [field(name, T.LongType()) for name in COUNTS], counts, keep=["key"])


def judge_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality") -> DataFrame:
    """Rule counts of each document with ``base_failed``, ``anomaly`` and ``kept``.

    A text with fewer than ten words, or of which more than a fifth of the words
    repeat, fails at once. Without labels, or with one class only, nothing
    else is rejected. ``label`` is 1 for good documents.
    """
    stats = written(document_statistics(docs, key, text), "statistics")
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    # enough that each tree could have rows of its own
    rows = (stats.join(known, "key").where("n_words > 0").orderBy(F.xxhash64("key"), "key")
            .limit(TREES * SAMPLE_PER_TREE).select(*COUNTS).toPandas())
    features = rates({name: rows[name].to_numpy() for name in COUNTS})
    forest = IsolationForest(features) if len(features) else None

    def anomaly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rates({name: batch.column(name).to_numpy(zero_copy_only=False) for name in COUNTS})
            score = forest.anomaly(found) if forest else np.zeros(len(found))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())],
                                             names=[*batch.schema.names, "anomaly"])

    scored = written(stats.mapInArrow(anomaly, T.StructType([*stats.schema.fields, field("anomaly", T.DoubleType())])),
                     "anomalies")
    good = F.col("label") == 1
    steps = scored.join(known, "key").where("n_words > 0").groupBy(F.floor(F.col("anomaly") * STEPS).alias("step")).agg(
        F.count_if(~good).alias("bad"), F.count_if(good).alias("good")).toPandas()
    limit = best_threshold((steps["step"].to_numpy() + 0.5) / STEPS, steps["bad"].to_numpy(), steps["good"].to_numpy())
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    judged = judge_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return judged.select(F.col("key").alias("doc_id"), *COUNTS[:5], "base_failed", "kept", "anomaly")
