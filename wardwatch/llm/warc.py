"""Web archives: write captures as WARC files, read them back, and merge their indexes into capture histories.

Spark's text writer ends every line with a chosen separator. With the one that ends a WARC record, each line is a record
and each file an archive. A payload that occurs more than once is stored once; the other captures are revisit records.
Each archive gives an index run sorted by URL key and time. A loser tree merges the runs of each range of keys.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import stored
from wardwatch.session import fresh_dir

END = "\r\n\r\n"
#: Payloads of fewer bytes are stored with every capture.
LEAST_REVISIT_BYTES = 0
_INDEX = (
    "run long, url_key string, captured_at string, capture_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, archive string, record_start long"
)


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's bytes in upper-case base32: five hexadecimal digits make four of base32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(text), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write ``capture_id``, ``url``, ``captured_at`` (a timestamp) and ``payload`` (text) to gzip-compressed archives.

    Of captures with equal payloads, the one with the largest id keeps it and the others refer to it. A null payload is
    empty, and a null URL or time leaves its header out. Ids must not be null.
    """
    payload = F.coalesce("payload", F.lit(""))
    rows = captures.select("capture_id", "url", "captured_at", payload.alias("payload")).where("capture_id IS NOT NULL")
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload")), "size": F.octet_length("payload")})
    holders = rows.groupBy("digest").agg(F.max("capture_id").alias("holder"))
    revisit = (F.col("holder") != F.col("capture_id")) & (F.col("size") >= LEAST_REVISIT_BYTES)
    name = lambda c: F.concat(F.lit("<urn:capture:"), c.cast("string"), F.lit(">"))
    header = lambda title, value: F.concat(F.lit(title + ": "), value, F.lit("\r\n"))
    record = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name(F.col("capture_id"))),
        header("WARC-Target-URI", F.regexp_replace(F.trim("url"), r"[\x00-\x20]+", "%20")),
        header("WARC-Date", F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), header("Payload-Bytes", F.col("size").cast("string")),
        F.when(revisit, header("WARC-Refers-To", name(F.col("holder")))), F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        header("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")), F.lit("\r\n"),
        F.when(~revisit, F.col("payload")),
    )
    rows.join(holders, "digest").select(record).write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", 50_000).text(folder)


def url_key(url: str | None) -> str:
    """A URL's sort key: the host's labels from right to left, then path and query, in lower case; empty for null."""
    try:
        parts = urlsplit((url or "").lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:  # not a URL
        return (url or "").lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else (url or "").lower()


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Headers, payload and start of each record of a gzip-compressed archive."""
    file, at = io.BytesIO(zlib.decompress(content, 47)), 0
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {at}")
        headers = {}
        while (line := file.readline().rstrip(b"\r\n")):
            title, _, value = line.decode().partition(": ")
            headers[title] = value
        payload = file.read(int(headers["Content-Length"]))
        if file.read(len(END)) != END.encode():
            raise ValueError(f"the record at {at} has another length than it says")
        yield headers, payload, at
        at = file.tell()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda name: int(re.sub(r"\D", "", name)) if name else None
    for batch in batches:
        for run, path, content in zip(*(batch[c] for c in ("run", "path", "content")), strict=True):
            rows = []
            for h, payload, at in _records(content.as_py()):
                digest = h["WARC-Payload-Digest"].removeprefix("sha1:")
                if h["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{path}: the payload at {at} does not have its digest")
                url = h.get("WARC-Target-URI")
                rows.append((run.as_py(), url_key(url), h.get("WARC-Date"), number(h["WARC-Record-ID"]), url, h["WARC-Type"], number(h.get("WARC-Refers-To")),
                             digest, int(h["Payload-Bytes"]), path.as_py(), at))
            if not rows:
                continue
            rows.sort(key=_order)
            kinds = {"long": pa.int64(), "string": pa.string()}
            fields = [f.split() for f in _INDEX.split(", ")]
            yield pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields, strict=True)], names=[f[0] for f in fields])


def _order(row: tuple) -> tuple:
    return row[1], row[2] or "", row[3]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The index runs of all archives in a folder: a row per record, each archive's sorted by URL key, time and id.

    Payloads are checked against their digests. An archive has to fit into a task's memory.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    return files.select(F.xxhash64("path").alias("run"), "path", "content").mapInArrow(_read, _INDEX)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so a new row from a run plays
    only on its way to the root."""
    sources = [iter(r) for r in runs]
    n = len(sources)
    heads = [next(s, None) for s in sources]
    keys = [(h is None, _order(h) if h else (), i) for i, h in enumerate(heads)]
    losers, winner = [0] * n, list(range(n))

    def play(node: int) -> int:
        if node >= n:
            return winner[node - n]
        a, b = play(2 * node), play(2 * node + 1)
        losers[node], best = (b, a) if keys[a] <= keys[b] else (a, b)
        return best

    top = play(1) if n > 1 else 0
    while n and heads[top] is not None:
        yield heads[top]
        heads[top] = next(sources[top], None)
        keys[top] = (heads[top] is None, _order(heads[top]) if heads[top] else (), top)
        node = (top + n) // 2
        while node:
            if keys[losers[node]] < keys[top]:
                losers[node], top = top, losers[node]
            node //= 2


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[int, list[tuple]] = {}
    schema = None
    for batch in batches:
        schema = batch.schema
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            runs.setdefault(row[0], []).append(row)
    if runs:
        merged = list(merge_runs(list(runs.values())))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*merged), schema, strict=True)], schema=schema)


def capture_histories(runs: DataFrame) -> DataFrame:
    """All runs' rows in one order, by URL key, time and id: each partition follows the one before it."""
    ranges = runs.repartitionByRange("url_key", "captured_at", "capture_id")
    return ranges.sortWithinPartitions("run", "url_key", F.coalesce("captured_at", F.lit("")), "capture_id").mapInArrow(_merge, _INDEX)


def archived_pages(spark: SparkSession, tables: str, captured_at: str = "2026-03-01 00:00:00") -> DataFrame:
    """Archive all pages, as captured at one time, and list what the archives hold for each."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    folder = fresh_dir(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("capture_id"), "url", F.lit(captured_at).cast("timestamp").alias("captured_at"), F.col("html").alias("payload")), folder)
    index = capture_histories(stored(read_archives(spark, folder), "capture-runs"))
    return index.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
