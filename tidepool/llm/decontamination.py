"""Removal of benchmark passages from training text by suffix array search.

Texts are cut into shards small enough for one array. Each shard's suffix
array holds, in order of their first words, the positions where a benchmark
passage could begin (their first words occur so in the benchmark). Every
benchmark suffix is looked up in it by binary search, which finds all verbatim
occurrences at once; occurrences that continue one another are joined into the
longest match. Documents never move between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.words import ALPHANUMERIC_LOWER, annotate, field, find_words, where_computed, window_hashes
from tidepool.workspace import read_table

WINDOW_WORDS = 13
HEAD_WORDS = 3
BLOCK_WORDS = 2_000_000

MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType(), False),
    T.StructField("words", T.IntegerType(), False)]), False)


def suffix_keys(hashes: np.ndarray, at: np.ndarray, end: np.ndarray, words: int) -> np.ndarray:
    """Byte strings that sort suffixes by their first words; words beyond a text's end are zero."""
    index = at[:, None] + np.arange(words)
    inside = index < end[:, None]
    keys = np.where(inside, hashes[np.minimum(index, len(hashes) - 1)] | np.uint64(1), np.uint64(0))
    return np.ascontiguousarray(keys.astype(">u8")).view(f"S{8 * words}")[:, 0]


class TestSuffixes:
    """The suffixes of a block of benchmark items that start a full window, ready to be searched for."""

    __test__ = False

    def __init__(self, ids: list[str | None], texts: list[str], window: int) -> None:
        self.window, self.ids = window, ids
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC_LOWER)
        first, size = words.first[:-1], np.diff(words.first)
        length = np.minimum(size, window)
        count = np.where(size > 0, size - length + 1, 0)
        self.item = np.repeat(np.arange(len(ids)), count)
        self.offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = first[self.item] + self.offset
        self.length = length[self.item]
        self.keys = suffix_keys(words.hashes, at, at + self.length, window) if len(at) else np.zeros(0, "S8")
        order = np.lexsort((self.offset, self.keys, self.item))
        again = np.zeros(len(order), bool)
        again[1:] = (self.keys[order][1:] == self.keys[order][:-1]) & (np.diff(self.item[order]) == 0)
        order = order[~again]  # a window repeated inside one item is searched once
        self.item, self.offset, self.length, self.keys = (
            x[order] for x in (self.item, self.offset, self.length, self.keys))
        at = at[order]
        bits = max(20, int(len(order) * 64).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.heads: dict[int, np.ndarray] = {}
        self.head = np.zeros(len(order), np.uint64)
        for n in np.unique(np.minimum(self.length, HEAD_WORDS)).tolist():
            own = np.minimum(self.length, HEAD_WORDS) == n
            self.head[own] = window_hashes(words.hashes, n)[at[own]]
            self.heads[n] = np.zeros(1 << bits, bool)
            self.heads[n][self.head[own] & self.mask] = True

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first word and length of each longest match in a shard of texts."""
        none = (np.zeros(0, np.int64),) * 3
        possible, seen = np.zeros(len(hashes), bool), np.zeros(len(self.mask_table()), bool)
        for n, table in self.heads.items():
            at = (window_hashes(hashes, n) & self.mask).astype(np.int64)
            found = table[at]
            possible[:len(at)] |= found
            seen[at[found]] = True
        at = np.flatnonzero(possible)
        wanted = np.flatnonzero(seen[(self.head & self.mask).astype(np.int64)])
        if not len(at) or not len(wanted):
            return none
        end = first[np.searchsorted(first, at, side="right")]
        keys = suffix_keys(hashes, at, end, self.window)
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        test = self.keys[wanted]
        low = np.searchsorted(keys, test)
        tail = np.frombuffer(b"".join(
            k[:8 * n].ljust(8 * n, b"\0") + b"\xff" * (8 * (self.window - n))
            for k, n in zip(test.tolist(), self.length[wanted].tolist())), f"S{8 * self.window}")
        count = np.searchsorted(keys, tail, side="right") - low
        which = np.repeat(wanted, count)
        if not len(which):
            return none
        position = at[np.arange(len(which)) + np.repeat(low - (np.cumsum(count) - count), count)]
        item, diagonal = self.item[which], position - self.offset[which]
        order = np.lexsort((position, diagonal, item))
        item, diagonal, position, length = item[order], diagonal[order], position[order], self.length[which][order]
        begins = np.ones(len(order), bool)
        begins[1:] = (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(position) != 1)
        runs = np.flatnonzero(begins)
        last = np.append(runs[1:], len(order)) - 1
        return item[runs], position[runs], position[last] + length[last] - position[runs]

    def mask_table(self) -> np.ndarray:
        return next(iter(self.heads.values()), np.zeros(1, bool))


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, window: int,
                     block_words: int) -> Iterator[TestSuffixes]:
    """The benchmark in blocks of bounded size, each small enough to be sent to every executor."""
    ids: list[str | None] = []
    texts: list[str] = []
    size = 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).where(F.col(text).isNotNull())
    for name, body in rows.toLocalIterator():
        ids.append(name)
        texts.append(body)
        size += len(body) // 4 + 1
        if size >= block_words:
            yield TestSuffixes(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield TestSuffixes(ids, texts, window)


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS,
                 keep: list[str] | None = None) -> DataFrame:
    """Documents with ``n_words`` and ``matches``: item, first word and length of each longest verbatim match.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased. A match has ``window`` words or more; an item with fewer
    words must occur whole. Null and empty texts have no words and no matches;
    an item without an id still matches, under a null name.
    """
    def count(texts: pa.Array) -> list:
        n = np.diff(find_words(texts, ALPHANUMERIC_LOWER).first)
        return [pa.array(n, pa.int64()), pa.array([[]] * len(n), pa.list_(pa.struct(
            [("item_id", pa.string()), ("start", pa.int32()), ("words", pa.int32())])))]

    def search(tests: TestSuffixes) -> DataFrame:
        names = pa.array(tests.ids, pa.string())

        def matches(texts: pa.Array) -> list:
            words = find_words(texts, ALPHANUMERIC_LOWER)
            item, start, length = tests.search(words.hashes, words.first)
            order = np.argsort(start, kind="stable")
            item, start, length = item[order], start[order], length[order]
            doc = np.searchsorted(words.first, start, side="right") - 1
            rows = pa.StructArray.from_arrays(
                [names.take(pa.array(item)), pa.array((start - words.first[doc]).astype(np.int32)),
                 pa.array(length.astype(np.int32))], names=["item_id", "start", "words"])
            offsets = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
            return [pa.array(np.diff(words.first), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), rows)]
        return matches

    fields = [field("n_words", T.LongType()), field("matches", MATCHES)]
    columns = [c for c in (docs.columns if keep is None else keep)]
    wanted = list(dict.fromkeys([*columns, text]))
    out, earlier = docs.select(*(f"`{c}`" for c in wanted)), None
    for tests in benchmark_blocks(benchmark, item_id, item_text, window, block_words):
        if earlier is not None:
            out = out.withColumn("__earlier", earlier)
        out = annotate(out, text, fields, search(tests))
        if earlier is not None:
            out = out.withColumn("matches", F.concat("__earlier", "matches")).drop("__earlier")
        earlier = F.col("matches")
    if earlier is None:
        out = annotate(out, text, fields, count)
    return out.select(*(f"`{c}`" for c in columns if c.lower() not in ("n_words", "matches")), "n_words", "matches")


def words_matched(matches: Column) -> Column:
    """Number of words inside any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"),
                                                                 (m["start"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def step(s: Column, m: Column) -> Column:
        new = F.greatest(F.lit(0), m["b"] - F.greatest(s["end"], m["a"]))
        return F.struct(F.greatest(s["end"], m["b"]).alias("end"), (s["n"] + new).cast("long").alias("n"))

    return F.aggregate(spans, start, step, lambda s: s["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Documents with their words, words in benchmark passages, items concerned, and the verdict.

    A document is contaminated when matches cover at least one in twenty of its words.
    """
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return (find_matches(docs, benchmark, text, keep=keep)
            .withColumn("n_hit", words_matched(F.col("matches")))
            .withColumn("n_items", F.size(items).cast("long"))
            .withColumn("items_sha256", F.sha2(F.array_join(items, ","), 256))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return where_computed(docs, text, lambda d, t: contamination(d, benchmark, t), "not contaminated")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Contamination of every document by the benchmark, with its longest verbatim matches."""
    return contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"),
                         keep=["doc_id"]).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                                                 "contaminated", "matches")
