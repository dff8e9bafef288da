"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes inserts documents (+), deletes them (-), or revises them
(- the old count, + the new one). Totals are sums of all changes, so a batch
costs what it changes, not what the corpus holds. A batch is committed under
its id once: committing it again, also after a failure midway, changes nothing.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.words import annotate, field
from tidepool.workspace import glob_paths, read_table, run_folder

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VERSIONS = ("byte_bpe_50k", "byte_bpe_multi_50k")
GROUP = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
_encodings: dict[bytes, tiktoken.Encoding] = {}


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once in each worker."""
    if ranks not in _encodings:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[ranks] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    return _encodings[ranks]


def count_tokens(docs: DataFrame, rank_files: dict[str, str], text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Documents with a column for each tokenizer version: the length of the whole text under it; null counts as empty.

    ``rank_files`` maps versions to files, which are read by the driver and whose content is sent to the tasks.
    """
    ranks = []
    for path in rank_files.values():
        with open(path, "rb") as file:
            ranks.append(file.read())

    def count(texts: pa.Array) -> list:
        texts = texts.to_pylist()
        encoders = [encoding(content).encode_ordinary for content in ranks]
        return [pa.array([len(encode(t)) if t else 0 for t in texts], pa.int64()) for encode in encoders]

    return annotate(docs, text, [field(version, T.LongType()) for version in rank_files], count, keep=keep)


def by_tokenizer(counted: DataFrame, versions: Sequence[str]) -> DataFrame:
    """One row per document and tokenizer version, with ``tokenizer`` and ``tokens`` in place of the versions' columns."""
    pairs = F.array(*(F.struct(F.lit(v).alias("tokenizer"), F.col(f"`{v}`").alias("tokens")) for v in versions))
    own = [f"`{c}`" for c in counted.columns if c not in versions]
    return counted.select(*own, F.inline(pairs))


def signed_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns one table of counted documents into another, as groups with signed sums.

    Both have ``key``, the group columns and ``tokens``. Documents that stay as
    they are cancel out. No rows on either side are inserts or deletes alone.
    """
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(key, *GROUP, F.lit(sign).cast("long").alias("documents"),
                         (sign * F.col("tokens")).alias("tokens"))

    changed = signed(old, -1).union(signed(new, 1)).groupBy(key, *GROUP).agg(*(F.sum(c).alias(c) for c in SUMS))
    return changed.where("documents != 0 or tokens != 0").drop(key)


class Rollup:
    """Totals below a shared folder: one folder of summed changes for each committed batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def batches(self) -> dict[str, str]:
        """The folder that counts for each committed batch: the first complete one."""
        complete = sorted(path.rsplit("/", 1)[0] for path in glob_paths(self.spark, f"{self.root}/*/*/_SUCCESS"))
        return {path.split("/")[-2]: path for path in reversed(complete)}

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; false if this batch was committed before."""
        if batch in self.batches():
            return False
        summed = changes.groupBy(*GROUP).agg(*(F.sum(c).cast("long").alias(c) for c in SUMS))
        summed.write.parquet(f"{self.root}/{batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that has any left."""
        folders = list(self.batches().values())
        changes = self.spark.read.schema(TOTALS).parquet(*folders) if folders else self.spark.createDataFrame([], TOTALS)
        return (changes.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS))
                .where("documents != 0 or tokens != 0"))


def document_token_totals(spark: SparkSession, tables: str, tokenizers: str | None = None,
                          versions: Sequence[str] = VERSIONS) -> DataFrame:
    """Token totals of all documents under each tokenizer version, committed as the first batch of a new rollup.

    ``tokenizers`` is the folder of rank files (default: TOKENIZER_DIR).
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = {version: f"{folder}/{version}.tiktoken" for version in versions}
    docs = by_tokenizer(count_tokens(read_table(spark, tables, "documents"), files, keep=["source", "lang"]), versions)
    rollup = Rollup(spark, run_folder(spark, "tokens"))
    rollup.commit("load", docs.select("source", "lang", "tokenizer", F.lit(1).alias("documents"), "tokens"))
    return rollup.totals()
