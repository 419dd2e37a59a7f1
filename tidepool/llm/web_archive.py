"""Web archives: WARC files written and read by Spark, and an index of their captures.

Records are text, so Spark's text writer makes the files: its line separator is
the blank lines that end a record.  They are compressed whole, and each file is
read by one task from start to end, so that a record whose payload looks like
another record is put together again by its Content-Length.

The index is merged externally.  Every read task sorts its captures into a run.
Runs are cut at common range borders, and each range is merged from all runs by
a loser tree, in the order of url key, capture time and page.  It names the file
of each capture and the byte of the unpacked file at which its record starts.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import work_path
from tidepool.sources.tables import read_table

VERSION, END = "WARC/1.1\r\n", "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
#: Captures that one range of the merged index should hold, and captures in a run.
RANGE, RUN = 50_000, 50_000
#: A capture as the index holds it.
CAPTURE = "url_key string, captured string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, record_start long"
COLUMNS = [field.split()[0] for field in CAPTURE.split(", ")]


def base32_sha1(text: Column) -> Column:
    """The SHA-1 digest of a text's UTF-8 bytes in upper-case base 32."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured: str, least_bytes: int = 0) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) into gzipped WARC files under ``path``.

    Of equal payloads of at least ``least_bytes`` the one with the largest page_id
    is stored as a response; the others become revisit records that name it.  Rows
    without a page_id are always responses.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    size = F.octet_length("html")
    # Equal payloads meet by digest alone; whole pages then move by page, so a payload of many pages fills no task.
    stored = rows.where((size >= least_bytes) & F.col("page_id").isNotNull()).select("digest", "page_id")
    repeated = (stored.groupBy("digest").agg(F.max("page_id").alias("last"), F.min("page_id").alias("first"))
                .where("first < last").select("digest", "last"))
    revisits = stored.join(repeated, "digest").where("page_id < last").distinct()
    revisit = F.col("last").isNotNull()
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP), "html"))
    target = F.regexp_replace("url", r"[\r\n]", "")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    header = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(captured)), F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("last").cast("string"), F.lit(">")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("Payload-Length", size),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END))
    (rows.join(revisits, ["page_id", "digest"], "left").select(F.concat(header, block).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def url_key(url: str | None) -> str:
    """The url with its host reversed, so that the pages of a domain sort together."""
    try:
        parts = urlsplit(url or "")
    except ValueError:
        return url or ""
    return ",".join(reversed(parts.netloc.lower().split("."))) + ")" + parts.path + ("?" + parts.query if parts.query else "")


def records(lines: Iterable[str]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(first byte, headers, block) of each record in an archive that was split at the end of records."""
    end, held, start = END.encode(), b"", 0
    for line in lines:
        held += line.encode("utf-8", "surrogatepass") + end
        head, found, rest = held.partition(end)
        headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        # A payload may hold or end in what also ends records; then the next lines belong to it.
        if found and len(rest) >= size + len(end):
            yield start, headers, rest[:size]
            start += len(head) + size + 2 * len(end)
            held = rest[size + len(end):]


def place(capture: tuple) -> tuple:
    """What captures are sorted by: url key, time and page, those without a page first."""
    key, captured, page, *_ = capture
    return key, captured, page is not None, page or 0


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures under ``path`` and the sorted ``run`` that each is in; digests are taken anew from payloads."""
    def page(name: str | None) -> int | None:
        found = re.search(r"-?\d+", name or "")
        return int(found[0]) if found else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, run = [], TaskContext.get().partitionId() << 32
        lines = groupby((line for batch in batches for line in zip(batch["file"], batch["value"])), itemgetter(0))
        for file, start, headers, block in ((file, *record) for file, part in lines for record in records(line for _, line in part)):
            payload = block.partition(END.encode())[2]
            revisit = headers["WARC-Type"] == "revisit"
            digest = headers["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
            rows.append((url_key(headers.get("WARC-Target-URI")), headers["WARC-Date"], page(headers["WARC-Record-ID"]),
                         int(headers["Payload-Length"]) if revisit else len(payload), digest, headers["WARC-Type"], page(headers.get("WARC-Refers-To")),
                         file, start))
            if len(rows) == RUN:
                yield in_order(rows).assign(run=run)
                rows, run = [], run + 1
        yield in_order(rows).assign(run=run)

    def in_order(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(sorted(rows, key=place), columns=COLUMNS, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

    lines = spark.read.option("lineSep", END).text(path).select("value", F.col("_metadata.file_name").alias("file"))
    return lines.mapInPandas(run, f"{CAPTURE}, run long")


def merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All items of sorted runs in order, by a loser tree: one comparison per level for each item."""
    runs = [iter(r) for r in runs]
    n = max(len(runs), 1)
    heads = [next(r, None) for r in runs] + [None] * (n - len(runs))

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + n) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_history(entries: DataFrame, range_size: int = RANGE) -> DataFrame:
    """The captures of ``read_archives`` in global order: by ``part``, then by ``position`` in it."""
    spark, path = entries.sparkSession, work_path(entries.sparkSession, "capture-runs")
    entries.write.parquet(path)
    runs = spark.read.parquet(path)
    ranges = max(1, -(-runs.count() // range_size))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple]] = {}
        for batch in batches:
            for *capture, run in zip(*(column.to_pylist() for column in batch.columns)):
                parts.setdefault(run, []).append(tuple(capture))
        # The shuffle hands on a run's rows as they were; sorting rows in order takes one comparison each and makes sure.
        ordered = merge([[(place(r), run, i, r) for i, r in enumerate(sorted(part, key=place))] for run, part in parts.items()])
        part = TaskContext.get().partitionId()
        rows = [(*r, part, position) for position, (*_, r) in enumerate(ordered)]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    fields = f"{CAPTURE}, part int, position long"
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, fields.split(", "))])
    # Spark samples the borders; page ids tell captures of one url apart, so a busy url spans many ranges.
    dealt = runs.repartitionByRange(ranges, "url_key", "captured", "page_id")
    return dealt.mapInArrow(merged, fields)


def archived_pages(spark: SparkSession, root: str, captured: str = "2026-03-02T00:00:00Z") -> DataFrame:
    """Every row of ``pages`` as its WARC record, read back from the written archives, in capture order."""
    path = work_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path, captured)
    return capture_history(read_archives(spark, path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "file", "record_start", "part", "position")
