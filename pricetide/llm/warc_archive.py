"""Web pages as WARC archives with one ordered index over all captures.

Records are written by Spark's text writer, so archives can lie in any store that Spark
writes to. Each record is compressed on its own, and the index tells its place in the
archive, so one capture can be fetched without unpacking the others. Each archive read
back gives a run of captures, sorted by URL key and time; the runs are merged into one
ordered history by a loser tree in every range of keys.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.storage import stored, table
from pricetide.workspace import run_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, archive string, record_offset long, record_length long")
ORDER = ["url_key", "captured_at", "page_id"]
# A task holds one archive, or one range of captures, at a time.
RECORDS_PER_ARCHIVE = 5_000
CAPTURES_PER_RANGE = 200_000
# A gzip member ends with the length of its content. Below 16 MB the last byte of that is zero.
MEMBER = 8 << 20
CHUNK = 1 << 16


def payload_digest(html: Column) -> Column:
    """Upper-case base32 SHA-1 of the UTF-8 text: each five hex digits give four characters."""
    digest = F.sha1(html)
    parts = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that captures of one site sort together."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:  # not a URL: it is its own key
        return (url or "").strip().lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def pack_record(record: str) -> bytes:
    """The record as gzip members, without the zero byte at their end."""
    data = record.encode("utf-8")
    return b"".join(gzip.compress(data[i:i + MEMBER], 6, mtime=0) for i in range(0, len(data), MEMBER))[:-1]


def write_archives(pages: DataFrame, folder: str, crawled_at: str, revisit_from: int = 0) -> None:
    """Writes ``pages`` (``page_id, url, html``) to gzipped WARC files of a bounded number of records.

    Of the records with equal payloads of at least ``revisit_from`` bytes, the one with the
    largest ``page_id`` is the response and the others revisit it.
    """
    html = F.coalesce("html", F.lit(""))
    time = F.coalesce("captured_at", F.lit(crawled_at)) if "captured_at" in pages.columns else F.lit(crawled_at)
    pages = pages.select("page_id", "url", html.alias("html"), time.alias("time"),
                         F.octet_length(html).alias("size"), payload_digest(html).alias("digest"))
    newest = stored(pages.select("page_id", "digest"), "warc-digests").groupBy("digest").agg(
        F.max("page_id").alias("newest"))
    records = pages.join(newest, "digest")
    revisit = (F.col("size") >= revisit_from) & (F.col("page_id") < F.col("newest"))

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"), F.lit("\r\nWARC-Date: "), F.col("time"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), urn("newest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit("\r\n\r\n"))

    @F.pandas_udf("binary")
    def packed(records: pd.Series) -> pd.Series:
        return records.map(pack_record)

    # The writer ends each line with a separator: here the zero byte that the gzip members lack.
    records.select(packed(F.concat(header, block, F.lit("\r\n\r\n"))).cast("string")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def _fields(head: bytes) -> dict[str, str]:
    """The named fields below the first line."""
    fields = {}
    for line in head.decode("utf-8").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _member(archive: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that starts at ``at``, and where the next one starts."""
    stream, parts = zlib.decompressobj(31), []
    while not stream.eof:
        chunk = archive[at:at + CHUNK]
        if not len(chunk):
            raise ValueError("the archive ends within a record")
        parts.append(stream.decompress(chunk))
        at += len(chunk)
    return b"".join(parts), at - len(stream.unused_data)


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], dict[str, str], bytes]]:
    """Place, packed length, WARC fields, HTTP fields and payload of each record.

    ``archive`` may be a whole archive or just the bytes of one record.
    """
    archive, at = memoryview(archive), 0
    while at < len(archive):
        start = at
        record, at = _member(archive, at)
        while (head := record.find(b"\r\n\r\n")) < 0:
            more, at = _member(archive, at)
            record += more
        fields = _fields(record[:head])
        parts, missing = [record[head + 4:]], int(fields["content-length"]) + 8 + head - len(record)
        while missing > 0:
            more, at = _member(archive, at)
            parts.append(more)
            missing -= len(more)
        http, _, payload = b"".join(parts)[:-4].partition(b"\r\n\r\n")
        yield start, at - start, fields, _fields(http), payload


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in the archives of ``folder``; those of one archive are sorted.

    Digests and sizes of responses are taken from the payload read back. A payload that
    does not match its recorded digest is an error.
    """

    def captures(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for path, content in zip(part["path"], part["content"]):
                run = []
                for offset, length, fields, http, payload in read_records(content):
                    digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"])
                    if fields["warc-type"] == "response":
                        size = len(payload)
                        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{path}: payload of {fields['warc-record-id']} is damaged")
                    run.append((url_key(fields["warc-target-uri"]), fields["warc-date"], _page(fields["warc-record-id"]),
                                fields["warc-type"], size, digest, _page(fields.get("warc-refers-to")),
                                path.rsplit("/", 1)[-1], offset, length))
                run.sort(key=_rank)
                yield _frame(run)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInPandas(captures, CAPTURE)


def _rank(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [column.split()[0] for column in CAPTURE.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree: one comparison per level and item.

    Every inner node keeps the run that lost there; the winner's next item only meets the
    losers on its way to the root.
    """
    k = len(runs)
    if not k:
        return
    items = [iter(run) for run in runs]
    heads = [next(item, None) for item in items]

    def before(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and heads[a] is not None
        return (_rank(heads[a]), a) < (_rank(heads[b]), b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = winners[1] if k > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(items[winner], None)
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def ordered_history(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page.

    Captures are ranged by key, in ranges small enough for a task's memory. What a range
    receives of a sorted archive is still sorted, so each task cuts its rows where the
    order breaks and merges these runs.
    """

    def merge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: list[list[tuple]] = []
        for part in parts:
            part = part.astype(object).where(part.notna(), None)
            for row in part.itertuples(index=False, name=None):
                if not runs or _rank(row) < _rank(runs[-1][-1]):
                    runs.append([])
                runs[-1].append(row)
        merged = merge_runs(runs)
        while chunk := [row for _, row in zip(range(10_000), merged)]:
            yield _frame(chunk)

    shuffles = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(shuffles, math.ceil(captures.count() / CAPTURES_PER_RANGE))
    return captures.repartitionByRange(ranges, *ORDER).mapInPandas(merge, CAPTURE)


def archive_pages(pages: DataFrame, crawled_at: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> DataFrame:
    """Writes ``pages`` to WARC archives, reads them back and returns the ordered history.

    One row per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    url_key, captured_at, archive, record_offset, record_length``. Null html is an empty payload; a null ``page_id`` or
    ``url`` is kept as such. Repeated rows with the largest ``page_id`` are all responses.
    Pages without a ``captured_at`` (ISO 8601 text) of their own get ``crawled_at``.
    """
    folder = run_folder(pages.sparkSession, "warc")
    write_archives(pages, folder, crawled_at, revisit_from)
    captures = stored(read_captures(pages.sparkSession, folder), "warc-index")
    return ordered_history(captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive",
        "record_offset", "record_length")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture history of all pages after a round trip through WARC archives."""
    return archive_pages(table(spark, tables_dir, "pages"))
