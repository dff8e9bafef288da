"""Web archives (WARC files) written and read by Spark tasks that each see a part of a file.

Archives are text to Spark, with the blank lines that end a record as line
separator, so any file system that Spark writes to can hold them.

To read them, files are cut at every place where a record may begin. The magic
word also occurs inside payloads, and so may whole records. A place says where
its successor must begin, if it is a record; only places on the chain that
starts at a file's first byte are records. Chains are followed within regions
of a file by one task each; pointer jumping over the regions then finds where
each is entered, in a number of rounds that grows with the logarithm of a file's
regions. A chain that doesn't end at the last byte means a damaged file.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.components import written
from tidepool.workspace import read_table, run_folder

MAGIC = "WARC/1."
BLANK = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of a file whose places one task follows.
REGION = 64 << 20


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in base 32."""
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_name(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.url_encode(key.cast("string")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record for each row, in as many archives as the table has partitions.

    Of rows with equal payloads the one with the smallest key is written as a
    response, the others as revisits of it, with its HTTP headers alone. Null
    payloads are empty ones; without a url the record names none. Rows that
    share key and payload are alike: responses, if the key is the smallest.
    """
    text = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), text.alias("payload"),
                        base32(F.sha1(text.cast("binary"))).alias("digest"))
    known = written(rows.select("key", "digest"), "digests")
    first = written(known.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                    .where("first != last").drop("last"), "first")
    later = written(known.join(first, "digest").where("key > first").distinct(), "revisits")
    later = later.select(F.col("key").alias("later"), F.col("digest").alias("of"), "first")
    linked = rows.join(later, (F.col("key") == F.col("later")) & (F.col("digest") == F.col("of")), "left")

    def line(name: str, value: Column | str) -> Column:
        value = F.lit(value) if isinstance(value, str) else value.cast("string")
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    again = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"),
                    line("Content-Length", F.octet_length("payload")), F.lit(BLANK))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MAGIC + "1"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_name(F.col("key"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", record_name(F.col("first"))), line("WARC-Profile", F.when(again, REVISIT)),
        line("Content-Type", "application/http; msgtype=response"), line("Content-Length", F.octet_length(block)),
        F.lit(BLANK), block)
    linked.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def cut(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The archives in pieces from one magic word to the next, in the order of ``turn`` within each ``block`` of a file."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("turn"), F.octet_length("value").cast("long").alias("bytes"), "value")


def place(pieces: DataFrame) -> DataFrame:
    """Pieces with ``start``, the place of the magic word before them in their file. They cover a file without gaps."""
    step = F.col("bytes") + len(MAGIC)
    blocks = pieces.groupBy("file", "block").agg(F.sum(step).alias("n"))
    begin = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")
    blocks = blocks.select(F.col("file").alias("of"), F.col("block").alias("at"), begin.alias("begin"))
    inside = F.sum(step).over(Window.partitionBy("file", "block").orderBy("turn")) - step
    return pieces.withColumn("inside", inside).join(
        blocks, (F.col("file") == F.col("of")) & (F.col("block") == F.col("at"))).withColumn(
        "start", F.col("begin") + F.col("inside") - len(MAGIC)).drop("of", "at", "begin", "inside", "block", "turn")


def header_field(head: Column, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def payload_of(value: Column, head: Column) -> Column:
    """The payload of a complete record, given its text after the magic word."""
    is_http = F.coalesce(header_field(head, "Content-Type"), F.lit("")).startswith("application/http")
    skipped = F.octet_length(F.when(is_http, F.substring_index(value, BLANK, 2)).otherwise(head)) + len(BLANK)
    size = F.octet_length(value) - len(BLANK) - skipped
    return F.substring(value.cast("binary"), skipped + 1, F.greatest(size, F.lit(0)))


def described(value: Column) -> list[Column]:
    """What the text after a magic word says about the record that it may begin."""
    head = F.substring_index(value, BLANK, 1)
    declared = header_field(head, "Content-Length").try_cast("long")
    span = len(MAGIC) + F.octet_length(head) + declared + 2 * len(BLANK)
    whole = F.octet_length(value) + len(MAGIC) == span
    kind = header_field(head, "WARC-Type")
    http = F.substring_index(F.substring_index(value, BLANK, 2), BLANK, -1)
    body = F.when(whole & (kind != "revisit"), payload_of(value, head))
    return [span.alias("span"), whole.alias("whole"), kind.alias("type"),
            header_field(head, "WARC-Record-ID").alias("record"), header_field(head, "WARC-Refers-To").alias("refers_to"),
            header_field(head, "WARC-Target-URI").alias("url"),
            F.coalesce(F.octet_length(body), F.when(kind == "revisit", header_field(F.concat(F.lit("\n"), http), "Content-Length")
                                                    .try_cast("int"))).cast("long").alias("payload_bytes"),
            F.coalesce(base32(F.sha1(body)), F.regexp_extract(header_field(head, "WARC-Payload-Digest"), "sha1:(.*)", 1)
                       ).alias("payload_digest")]


def follow(places: pd.DataFrame) -> list[int]:
    """Where the chain from each place of a region leaves it, for places in ascending order."""
    leave: dict[int, int] = {}
    for start, after in zip(reversed(places.start.tolist()), reversed(places.after.tolist())):
        leave[start] = leave.get(after, after)
    return [leave[start] for start in places.start]


def reached(jumps: DataFrame) -> DataFrame:
    """All places (file, at) on the chain of pointers (file, at, to) that starts at each file's first byte."""
    found = written(jumps.where("at = 0").select("file", "at"), "reached")
    known = -1
    while known != (known := found.count()):
        found = written(found.union(found.join(jumps, ["file", "at"]).select("file", "to")).distinct(), "reached")
        second = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = written(jumps.join(second, ["file", "to"], "left").select(
            "file", "at", F.coalesce("further", "to").alias("to")), "jumps")
    return found


def records_of(places: DataFrame, region: int) -> tuple[DataFrame, DataFrame]:
    """The places that are records, and every place (file, at) at which a region is entered or a file ends."""
    places = places.withColumn("after", F.col("start") + F.col("span")).withColumn(
        "region", F.floor(F.col("start") / region))

    def leave(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("start")
        return pd.DataFrame({"file": rows.file, "at": rows.start, "to": follow(rows)})

    def on_chain(rows: pd.DataFrame) -> pd.DataFrame:
        rows, at, chosen = rows.sort_values("start"), int(rows.entered.iloc[0]), []
        for start, after in zip(rows.start, rows.after):
            chosen.append(start == at)
            at = after if start == at else at
        return rows.loc[chosen, ["file", "start"]]

    pointers = written(places.select("file", "region", "start", "after").groupBy("file", "region").applyInPandas(
        leave, "file string, at long, to long"), "pointers")
    ends = pointers.select("file", F.col("to").alias("at")).distinct()
    entries = reached(written(pointers.join(ends, ["file", "at"], "left_semi").union(pointers.where("at = 0")), "jumps"))
    entered = entries.select("file", F.floor(F.col("at") / region).alias("region"), F.col("at").alias("entered"))
    # where a file ends in the middle of a region, that place is no entry
    entered = entered.groupBy("file", "region").agg(F.min("entered").alias("entered"))
    chain = places.select("file", "region", "start", "after").join(entered, ["file", "region"]).groupBy(
        "file", "region").applyInPandas(on_chain, "file string, start long")
    return places.join(written(chain, "chain"), ["file", "start"]).drop("region", "after"), entries


def joined_payloads(spark: SparkSession, records: DataFrame, region: int) -> DataFrame:
    """Size and digest of payloads that hold the magic word, put together from their pieces."""
    files = [r.file for r in records.select("file").distinct().collect()]
    pieces = written(cut(spark, files), "pieces")
    inner = records.select(F.col("file").alias("of"), F.col("start").alias("first"), "span", F.explode(F.sequence(
        F.floor(F.col("start") / region), F.floor((F.col("start") + F.col("span")) / region))).alias("region"))
    own = place(pieces).join(inner, (F.col("file") == F.col("of")) & (F.floor(F.col("start") / region) == F.col("region"))
                             & (F.col("start") >= F.col("first")) & (F.col("start") < F.col("first") + F.col("span")))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "value"))), lambda p: p["value"]), MAGIC)
    whole = own.groupBy("file", "first").agg(text.alias("value"))
    body = payload_of(F.col("value"), F.substring_index("value", BLANK, 1))
    return whole.select("file", F.col("first").alias("start"), F.octet_length(body).cast("long").alias("joined_bytes"),
                        base32(F.sha1(body)).alias("joined_digest"))


def read_archives(spark: SparkSession, path: str, region: int = REGION) -> DataFrame:
    """An index of all records: ``file``, ``start`` and ``span`` in it, type, names, and the payload's size and digest.

    Size and digest are computed from the payload; a revisit, which has none, repeats those of its response.
    """
    pieces = cut(spark, path)
    pieces = written(pieces.select("file", "block", "turn", "bytes", *described(F.col("value"))), "places")
    places = written(place(pieces), "placed")
    records, entries = records_of(places.where("span is not null"), region)
    records = written(records, "records")
    sizes = places.groupBy("file").agg(F.max(F.col("start") + F.col("bytes") + len(MAGIC)).alias("at"))
    damaged = sizes.where("at > 0").join(entries, ["file", "at"], "left_anti").limit(1).collect()
    if damaged:
        raise ValueError(f"damaged archive: the records of {damaged[0].file} do not lead to its end")
    parted = records.where("not whole and type != 'revisit'")
    if not parted.isEmpty():
        records = records.join(joined_payloads(spark, parted, region), ["file", "start"], "left").withColumns({
            "payload_bytes": F.coalesce("joined_bytes", "payload_bytes"),
            "payload_digest": F.coalesce("joined_digest", "payload_digest")})
    return records.select("file", "start", "span", "type", "record", "refers_to", "url", "payload_bytes", "payload_digest")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to archives, as their records read back tell."""
    path = run_folder(spark, "archives")
    write_archives(read_table(spark, tables, "pages"), path)

    def key(name: str) -> Column:
        return F.url_decode(F.regexp_extract(name, "^<urn:record:(.*)>$", 1)).cast("long")

    return read_archives(spark, path).select(
        key("record").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        key("refers_to").alias("refers_to"))
