"""Corpus operators against brute force on small texts made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tidepool.llm import curriculum, decontamination, quality_rules, sharding
from tidepool.llm.components import connected_components, written
from tidepool.llm.text_rules import text_statistics

LOWER = {i: i + 32 for i in range(65, 91)}


def made_up_texts(n, seed=1):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 2, 5, 14, 40, 120]))) for _ in range(n)]
    for i in range(n // 2):  # near copies of one text and of others, so that groups and chains arise
        base = texts[0 if i % 2 else draw.randrange(n)].split()
        for _ in range(draw.randrange(4)):
            base[draw.randrange(len(base))] = draw.choice(words)
        texts.append(" ".join(base))
    return [*texts, "", None, "   ", "ÀB c d e", "a\tb\x1cc  D\n\ne", "x y", "X Y", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", i % 3) for i, t in enumerate(made_up_texts(120))]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n int").repartition(5)


def test_contamination_matches_brute_force(spark, docs):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = {r.doc_id: pattern.findall((r.text or "").translate(LOWER)) for r in docs.collect()}
    long = sorted(texts, key=lambda i: -len(texts[i]))
    items = [("a", " ".join(texts[long[5]][3:30])), ("b", "W1"), ("c", "x, Y!"), ("d", ""), ("e", None),
             (None, " ".join(texts[long[9]][:13])), ("b", "word word"), ("f", "never seen anywhere")]
    windows = {}
    for name, text in items:
        words = pattern.findall((text or "").translate(LOWER))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (decontamination.BLOCK_WORDS, 1):
        matched = decontamination.find_matches(docs, benchmark, block_words=block, keep=["doc_id"])
        found = {r.doc_id: r for r in matched.withColumn("hit", decontamination.words_matched(F.col("matches"))).collect()}
        for i, words in texts.items():
            hit, names = set(), set()
            for n in {len(w) for w in windows}:
                for p in range(len(words) - n + 1):
                    if of := windows.get(tuple(words[p:p + n])):
                        hit.update(range(p, p + n))
                        names |= of
            assert (found[i].n_words, found[i].hit) == (len(words), len(hit))
            assert {m.item_id for m in found[i].matches} == names
    assert decontamination.remove_contaminated(docs, benchmark).columns == docs.columns


def test_rule_counts_match_brute_force():
    texts = [*made_up_texts(40), "a b\na b\n\na b \n", "one two three four five one two three four five", "#x* | <y>"]
    found = text_statistics(pa.array(texts))
    for i, text in enumerate(t or "" for t in texts):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        runs = Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        repeated = {k for j in range(len(words) - 4) if runs[tuple(words[j:j + 5])] > 1 for k in range(j, j + 5)}
        filled = [line for line in lines if re.search(r"[^\x20\x09-\x0D]", line)]
        assert [found[k][i] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)),
            len(repeated), len(lines)]


def test_documents_without_labels_are_judged_by_the_base_rules(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge_documents(docs, labels).collect()
    assert len(judged) == docs.count() and all(r.kept != r.base_failed for r in judged)


def test_the_threshold_counts_every_labelled_document():
    score, bad, good = np.array([0.2, 0.4, 0.6, 0.8]), np.array([0, 1, 30_000, 5]), np.array([40_000, 9, 2, 0])
    assert quality_rules.best_threshold(score, bad, good) == 0.5
    assert quality_rules.best_threshold(score, bad, 0 * good) == 1.0


def test_shards_are_equally_full_and_gapless(docs):
    repeated = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 3")).withColumn("shard", F.lit("old"))
    rows = sharding.assign_shards(repeated, ["doc_id"], shards=7).collect()
    by_shard = {}
    for row in rows:
        by_shard.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == repeated.count() and set(by_shard) == set(range(7))
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.assign_shards(docs.limit(0), ["doc_id"]).count() == 0


def test_with_slack_one_more_shard_moves_few_rows(spark):
    df = spark.range(8000)
    old, new = ({r.id: r.shard for r in sharding.assign_shards(df, ["id"], n, slack=0.25).collect()} for n in (10, 11))
    assert sum(old[i] != new[i] for i in old) < 8000 * 0.3


def test_sources_get_their_share_and_repeats_are_limited(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 4)] * 10 + [("b", 9)] * 200 + [("c", 5)] * 300 + [(None, 7)] * 90)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = curriculum.schedule(df, "source", ["doc_id"]).collect()
    by_source = {}
    for r in out:
        one = by_source.setdefault(r.source, [r.target, 0, r.source_size])
        one[1] += r.copies * r["size"]
        assert r.copies <= 3 and all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
    assert by_source["a"][0] == 120  # three times its size, less than its weight asks for
    assert sum(t for t, _, _ in by_source.values()) == pytest.approx(sum(n for _, _, n in rows))
    assert all(abs(target - taken) <= 9 for target, taken, _ in by_source.values())


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(5, i) for i in range(6, 60)] + [(7, 7), (8, 5), (200, 201), (300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 131)} | {i: 5 for i in range(5, 60)} | {200: 200, 201: 200}
    assert found == expected


def test_numbering_and_placing_of_the_mix_share_a_shuffle(spark, docs):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = curriculum.mixed(docs.withColumnRenamed("score", "source"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rows = plan[:plan.index("MapInArrow")]  # the branch that carries the texts comes first
    assert rows.count("- Exchange") == 2


@pytest.mark.parametrize("files", [1, 7])
def test_slots_follow_the_order_of_a_sorted_table(spark, files):
    rows = [(i, None if i % 5 == 0 else i % 90, i / 7) for i in range(4000)]
    df = spark.createDataFrame(rows, "at long, key long, slot double").repartitionByRange(files, "at").sortWithinPartitions("at")
    table = written(df, "sorted")
    plain = {(r.at, r.shard) for r in sharding.assign_shards(table, ["key"], 9).collect()}
    found = sharding.assign_shards(table, ["key"], 9, order=sharding.file_order(table)).collect()
    assert len(found) == len(plain) == 4000 and {r.shard for r in found} == set(range(9))
    for shard in range(9):
        own = sorted((r for r in found if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own))) and len(own) in (444, 445)
        assert [r.at for r in own] == sorted(r.at for r in own)
    empty = written(df.limit(0), "sorted")
    assert sharding.assign_shards(empty, ["key"], 9, order=sharding.file_order(empty)).count() == 0


def test_schedule_replaces_columns_of_its_own_names(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2], 5, "x", "y") for i in range(20)],
                               "id int, source string, size long, target string, Copies string")
    out = curriculum.schedule(df, "source", ["id"])
    assert out.columns == ["id", "source", "size", "source_size", "target", "copies", "positions"] and out.count() == 20
