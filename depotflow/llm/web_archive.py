"""Write web pages to WARC archives and index what the archives hold.

Archives are plain WARC 1.1 files, written and read through Spark, so they can lie in any
store that Spark reaches.  Pages with equal content are stored once: one capture is a
``response`` record with the page, the others are ``revisit`` records that refer to it.

The index starts as one run per archive, sorted by URL key and time.  The runs are cut at
common URL keys, and each task merges the slices of its range of keys with a loser tree,
which gives the capture history of every URL in one global order.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.sinks import run_id, table_path

RECORD_END = "\r\n\r\n"
RECORD_URI = "urn:x-page:"
RECORDS_PER_ARCHIVE = 2000
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
FIRST_CAPTURE = "2024-01-01T00:00:00"

HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

INDEX = (
    "archive string, url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32: each five hexadecimal digits are four digits of base 32."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def archive_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """The text of one WARC record per row of ``pages`` (page_id, url, html, captured_at).

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the largest
    page_id is a response and the others revisit it; repeated rows of that page and rows without
    a page_id are all responses.  NULL html is empty, a NULL URL is replaced by the record's own name,
    a NULL time by ``UNKNOWN_TIME``, and white space in a URL is escaped."""
    html = F.coalesce(F.col("html"), F.lit(""))
    captures = pages.select(
        "page_id",
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page"),
        F.regexp_replace(F.coalesce("url", F.concat(F.lit(RECORD_URI), F.coalesce(F.col("page_id").cast("string"), F.lit("")))), r"[\x00-\x20\x7f]", "%20").alias(
            "url"
        ),
        F.coalesce(F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(UNKNOWN_TIME)).alias("date"),
        html.alias("html"),
        base32_sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).cast("long").alias("size"),
    )
    latest = captures.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first_id"))
    captures = captures.join(latest, "digest", "left")
    revisits = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit(RECORD_END),
    )
    block = F.when(revisits, http).otherwise(F.concat(http, "html"))
    fields = [
        ("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_URI}"), "page", F.lit(">"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.col("date")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisits, F.concat(F.lit(f"<{RECORD_URI}"), "first_id", F.lit(">")))),
        (
            "WARC-Profile",
            F.when(revisits, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    return captures.select(F.concat(head, F.lit(RECORD_END), block).alias("value"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write the records as gzipped archives of at most ``RECORDS_PER_ARCHIVE`` records."""
    records.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(
        folder, compression="gzip"
    )


def url_key(url: str) -> str:
    """Sort key of a URL: the host from its end, then the path and query, in lower case."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return url.lower()
    if not parts.netloc:
        return url.lower()
    host = parts.netloc.rpartition("@")[2].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (parts.path + (parts.query and f"?{parts.query}")).lower()


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header, payload) of each record; the payload is what follows the HTTP header."""
    plain = io.BytesIO(zlib.decompress(data, wbits=31) if data[:2] == b"\x1f\x8b" else data)
    while line := plain.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        header = {}
        while (line := plain.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            header[name] = value
        block = plain.read(int(header["Content-Length"]))
        head, _, payload = block.partition(RECORD_END.encode())
        header["payload-length"] = re.search(rb"Content-Length: (\d+)", head)[1].decode()
        plain.read(len(RECORD_END))
        yield header, payload


def _page(record: str | None) -> int | None:
    page_id = (record or "").strip("<>").removeprefix(RECORD_URI)
    return int(page_id) if page_id else None


def merge_key(row: Sequence) -> tuple:
    """Order of captures: URL key, time and page; a capture without a page comes first, as in Spark."""
    _, key, captured, page_id = row[:4]
    return key, captured, -1 << 63 if pd.isna(page_id) else page_id


def capture_run(archive: str, data: bytes) -> list[tuple]:
    """The ``INDEX`` rows of one archive, sorted by URL key and time.  A stored page that
    no longer has its digest is an error."""
    run = []
    for header, payload in read_archive(data):
        digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
        if header["WARC-Type"] == "response":
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{archive}: {header['WARC-Record-ID']} is damaged")
        captured = re.sub(r"\D", "", header["WARC-Date"])
        run.append((
            archive, url_key(header["WARC-Target-URI"]), captured, _page(header["WARC-Record-ID"]),
            int(header["payload-length"]), digest, header["WARC-Type"], _page(header.get("WARC-Refers-To")),
        ))
    return sorted(run, key=merge_key)


class LoserTree:
    """Merges sorted runs: each inner node keeps the run that lost there, so the next
    row costs one comparison per level."""

    def __init__(self, runs: Sequence[Iterable[tuple]]):
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        self._losers = [-1] * len(runs)
        for leaf in range(len(runs)):
            self._play(leaf, building=True)

    def _beats(self, a: int, b: int) -> bool:
        if self._heads[a] is None or self._heads[b] is None:
            return self._heads[b] is None
        return self._heads[a] <= self._heads[b]

    def _play(self, winner: int, building: bool = False) -> None:
        node = (winner + len(self._runs)) // 2
        while node:
            if self._losers[node] < 0 and building:
                self._losers[node] = winner
                return
            if self._beats(self._losers[node], winner):
                self._losers[node], winner = winner, self._losers[node]
            node //= 2
        self._losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self._runs and (head := self._heads[run := self._losers[0]]) is not None:
            yield head
            self._heads[run] = next(self._runs[run], None)
            self._play(run)


def merge_runs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The captures of one range of URL keys in order; they arrive run by run."""
    slices = list(batches)
    if not slices:
        return
    rows = pd.concat(slices, ignore_index=True)
    columns = rows[["archive", "url_key", "captured", "page_id"]].itertuples(index=False, name=None)
    keys = [(*merge_key(row), i) for i, row in enumerate(columns)]
    starts = [*rows.index[rows["archive"] != rows["archive"].shift()], len(rows)]
    merged = [key[3] for key in LoserTree([keys[a:b] for a, b in zip(starts, starts[1:])])]
    for at in range(0, len(merged), 10_000):
        yield rows.iloc[merged[at : at + 10_000]]


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the archives of ``folder``, in global order of URL key and time.

    Returns the ``INDEX`` columns; sizes and digests are those of the full page for revisits
    too.  Captures of one URL at one time are in order of page_id."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in INDEX.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                run = pd.DataFrame(capture_run(path.rpartition("/")[2], content), columns=names)
                yield run.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return (
        files.mapInPandas(runs, INDEX)
        .repartitionByRange("url_key", "captured", "page_id")
        .sortWithinPartitions("archive", "url_key", "captured", "page_id")
        .mapInPandas(merge_runs, INDEX)
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and return its record as read back from the archives.  The pages
    carry no time, so they count as captured one second apart in order of page_id."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    seconds = F.unix_timestamp(F.lit(FIRST_CAPTURE), "yyyy-MM-dd'T'HH:mm:ss") + F.col("page_id")
    folder = table_path(spark, f"web_archive/{run_id()}")
    write_archives(archive_records(pages.withColumn("captured_at", F.timestamp_seconds(seconds))), folder)
    return index_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )
