"""Archives, manifests and vector codes against brute force, on small rows made up for these tests."""

import base64
import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.llm import merkle_manifest, vector_codes, web_archive
from tidepool.workspace import run_folder


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def embedded(text):
    """A payload that holds a complete record, as a page about archives might."""
    return f"<pre>WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\nWARC/1.0</pre>"


@pytest.fixture()
def pages(spark):
    payloads = ["<p>one</p>", None, "", "é" * 40, "a\r\n\r\n\r\n\r\nb", embedded("x" * 50), "WARC/1.", "\r\n\r\nWARC/1.1\r\n",
                embedded(embedded("inner")), "z" * 3000, "ends with\r\n\r\n"]
    rows = [(i * 7 % 400, f"http://h/{i} x" if i % 5 else None, payloads[i % len(payloads)] if i % 3 else f"page {i} " * (i % 90),
             "old") for i in range(400)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, type string").repartition(3)


@pytest.mark.parametrize("region", [web_archive.REGION, 5000, 300])
def test_archives_round_trip_through_small_splits(spark, pages, region):
    path = run_folder(spark, "archives")
    web_archive.write_archives(pages, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = web_archive.read_archives(spark, path, region).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = {r.page_id: r for r in pages.collect()}
    first = {}
    for i in sorted(rows):
        first.setdefault(rows[i].html or "", i)
    assert len(found) == len(rows)
    for r in found:
        i = int(r.record.removeprefix("<urn:record:").removesuffix(">"))
        text = rows.pop(i).html or ""
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), sha1(text))
        assert r.type == ("response" if first[text] == i else "revisit")
        assert r.refers_to == (None if first[text] == i else f"<urn:record:{first[text]}>")


def test_spans_of_an_archive_tile_it(spark, pages):
    path = run_folder(spark, "archives")
    web_archive.write_archives(pages.coalesce(1), path)
    content = "".join(r.value for r in spark.read.text(path, wholetext=True).collect()).encode()
    at = 0
    for r in web_archive.read_archives(spark, path, 4000).orderBy("start").collect():
        assert r.start == at and content[at:at + 10] == b"WARC/1.1\r\n"
        at += r.span
    assert at == len(content)


def test_damaged_archives_are_refused_and_empty_ones_are_empty(spark, pages):
    path = run_folder(spark, "archives")
    web_archive.write_archives(pages.limit(0), path)
    assert web_archive.read_archives(spark, path).count() == 0
    path = run_folder(spark, "archives")
    spark.createDataFrame([("WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 90\r\n\r\ncut off",)], "value string").write.text(path)
    with pytest.raises(ValueError, match="damaged"):
        web_archive.read_archives(spark, path)


def leaf_of(row, lower=False):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    if lower and row.text is not None:
        values[-1] = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text)
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def whole_tree(nodes):
    """All levels of a tree, and each leaf's siblings."""
    levels, proofs = [nodes], [[] for _ in nodes]
    while len(levels[-1]) > 1:
        for i, proof in enumerate(proofs):
            own = i // 8 ** (len(levels) - 1)
            run = range(own - own % 8, min(own - own % 8 + 8, len(levels[-1])))
            proof.extend(levels[-1][j] for j in run if j != own)
        levels.append([hashlib.sha256("".join(levels[-1][i:i + 8]).encode()).hexdigest() for i in range(0, len(levels[-1]), 8)])
    return levels[-1][0], proofs


def test_manifest_matches_whole_trees(spark, tmp_path):
    sizes = {None: 1, "": 2, "de": 8, "en": 1300, "fr": 9, "zh": 512, "ß": 513, **{f"x{i}": 1 for i in range(5)}}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    random.Random(2).shuffle(langs)
    rows = [(i * 3, random.Random(i).choice(["Some TEXT", "plain", "ÀB", "", None]), lang, None if i % 9 == 0 else "S",
             i, "more") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, leaf string")
    docs.repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row.lang].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: whole_tree([leaf_of(r) for r in sorted(groups[g], key=lambda r: r.doc_id)]) for g in order}
    root, above = whole_tree([trees[g][0] for g in order])
    found = {r.doc_id: r for r in merkle_manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for g, upper in zip(order, above):
        for row, proof in zip(sorted(groups[g], key=lambda r: r.doc_id), trees[g][1]):
            r = found[row.doc_id]
            assert (r.leaf, r.subroot, r.root) == (leaf_of(row), trees[g][0], root)
            assert r.proof_sha256 == hashlib.sha256("".join(proof + upper).encode()).hexdigest()
            tampered = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and leaf_of(row, lower=True) != leaf_of(row)
            assert r.verified == (not tampered) == (r.folded_root == root)
    assert merkle_manifest.document_manifest(spark, str(tmp_path / "none")).count() == 0


def brute_force_codes(vectors, parts, entries, rounds):
    keys = sorted(vectors)
    width = len(vectors[keys[0]]) // parts
    cut = {k: [tuple(math.floor(4096 * x) for x in vectors[k][p * width:(p + 1) * width]) for p in range(parts)] for k in keys}
    books = [[cut[k][p] for k in keys[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for k in keys:
                members[nearest(cut[k][p], book)[1]].append(cut[k][p])
            books[p] = [tuple(sum(c) // len(members[i]) for c in zip(*members[i])) if i in members else e for i, e in enumerate(book)]
    final = {k: [nearest(cut[k][p], books[p]) for p in range(parts)] for k in keys}
    return {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in final.items()}, books


@pytest.mark.parametrize("n", [300, 5])
def test_vector_codes_match_brute_force(spark, tmp_path, n):
    draw = random.Random(n)
    rows = [(i, [float(round(draw.gauss(i % 7 / 9, 0.1), 4)) for _ in range(24)], i % 4 or None, "x") for i in range(n)]
    rows += [(1000 + i, rows[i % 3][1], 9, "copy") for i in range(40)]
    odd = [(-1, None, 1, "x"), (-2, [None] * 24, 1, "x"), (-3, [math.nan] * 24, 1, "x"), (-4, [math.inf] * 24, 1, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string").repartition(4)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    vectors = {r.vec_id: r.embedding for r in df.where("vec_id >= 0").collect()}
    expected, books = brute_force_codes(vectors, 8, 16, 6)
    out = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in out} == expected
    by_label = Counter()
    for i, _, label, _ in rows:
        by_label[label] += expected[i][1]
    label = {i: label for i, _, label, _ in rows}
    assert all(r.label_error == by_label[label[r.vec_id]] for r in out)
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    assert {r.codebooks_sha256 for r in out} == {hashlib.sha256(text.encode()).hexdigest()}


def test_vectors_of_other_lengths_and_sizes(spark):
    rows = [(1, [1.0, 2.0]), (2, [3e38] * 9), (3, []), (4, [0.5] * 17)]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    coded, books = vector_codes.compress(df, "id", "v", ["id"], entries=2)
    assert coded.count() == 4 and books.shape == (8, 2, 3)
    assert vector_codes.compress(df.limit(0), "id", "v", ["id"])[0].count() == 0
    assert coded.where(F.length("code") != 16).count() == 0
