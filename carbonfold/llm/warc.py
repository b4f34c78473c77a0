"""Web archives of page captures, and the index of their capture histories.

Captures are written as gzipped WARC files by Spark's text writer: a record ends
with the blank lines that the writer puts after each row. Of captures with equal
payloads, the first is a response and the others are revisits that refer to it.

Reading a file gives a run of its captures sorted by URL key and time. Runs are
dealt into ranges of the index, and each range merges its parts of all runs with
a loser tree, so the ranges in order are the histories of all URLs.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are stored each time.
LEAST_SHARED_BYTES = 100
#: Records of one archive file; a file is read whole.
FILE_RECORDS = 2_000

_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def records(pages: DataFrame, key: str, url: str, payload: str, captured_at: str) -> DataFrame:
    """One column ``record``: the WARC record of each page, without the blank lines that end it."""
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(key).alias("id"),
        # A header line cannot hold line breaks.
        F.replace(F.replace(F.coalesce(F.col(url), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        .alias("url"),
        F.date_format(F.col(captured_at), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
        F.coalesce(F.col(payload), F.lit("")).alias("body"),
        F.length(body).alias("bytes"),
        F.sha2(body, 256).alias("digest"),
    )
    firsts = (
        rows.filter(F.col("bytes") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(F.col("digest").alias("shared"), "first")
    )
    rows = rows.join(firsts, F.col("digest") == F.col("shared"), "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:capture:"),
        "id",
        F.lit(">\r\nWARC-Target-URI: "),
        "url",
        F.lit("\r\nWARC-Date: "),
        "time",
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        "digest",
        F.when(
            revisit,
            F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <urn:capture:"), "first", F.lit(">")),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit("\r\n\r\n"),
    )
    return rows.select(F.concat(head, block).alias("record"))


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: str = "captured_at",
) -> None:
    """Write the captures as gzipped WARC files into a new ``folder``.

    Each row is a capture with an id of its own. A NULL payload is an empty one and a
    NULL URL is left blank; a NULL id or time is an error, as its record would be lost.
    """
    named = pages.withColumns(
        {
            key: F.coalesce(key, F.raise_error(F.lit("a capture without an id")).cast(dict(pages.dtypes)[key])),
            captured_at: F.coalesce(captured_at, F.raise_error(F.lit("a capture without a time")).cast("timestamp")),
        }
    )
    writer = records(named, key, url, payload, captured_at).write.mode("errorifexists")
    writer.option("lineSep", _END.decode()).option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_RECORDS
    ).text(folder)


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        end = data.index(_END, at)
        version, *lines = data[at:end].decode("utf-8", "surrogatepass").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + len(_END)
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        if data[at : at + len(_END)] != _END:
            raise ValueError(f"record of wrong length before byte {at}")
        at += len(_END)


def url_key(url: str) -> str:
    """Sort key that puts the URLs of a host together and subdomains after their domain."""
    rest = url.partition("://")[2] or url
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record, its payload's length and digest checked against the headers."""
    http, _, payload = block.partition(_END)
    length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = headers["warc-payload-digest"].partition(":")[2]
    kind = headers["warc-type"]
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, digest):
        raise ValueError(f"damaged payload in {headers['warc-record-id']}")
    url = headers["warc-target-uri"]
    time = datetime.strptime(headers["warc-date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    first = headers.get("warc-refers-to", "<urn:capture:>")[13:-1] or None
    own = headers["warc-record-id"][13:-1]
    return url_key(url), int(time.timestamp() * 1_000_000), own, url, kind, length, digest, first


_ENTRY = ["url_key", "captured_us", "id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"]
_ENTRY_TYPES = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives below ``folder``; those of a file are a sorted run with its name."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                run = sorted(_capture(*r) for r in parse(gzip.decompress(content.as_py())))
                columns = [pa.array(c, t) for c, t in zip(zip(*run), _ENTRY_TYPES)] if run else []
                if columns:
                    names = pa.array([path.as_py()] * len(run), pa.string())
                    yield pa.RecordBatch.from_arrays([names, *columns], ["run", *_ENTRY])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(
        read,
        "run string, url_key string, captured_us long, id string, url string, record_type string, "
        "payload_bytes long, payload_digest string, refers_to string",
    )


def merge_runs(runs: list[list]) -> Iterator:
    """All items of sorted ``runs`` in order, by a tree of losers: one comparison a level for each item."""
    feeds = [iter(r) for r in runs]
    k = max(len(feeds), 1)
    done = (1,)
    heads = [next(((0, x) for x in f), done) for f in feeds] or [done]

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if heads[b] < heads[a] else (a, b)
    best = winners[1] if k > 1 else 0
    while heads[best] != done:
        yield heads[best][1]
        heads[best] = next(((0, x) for x in feeds[best]), done)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_histories(runs: DataFrame) -> DataFrame:
    """The captures of ``runs`` in the order of URL key, time and id, over all partitions.

    ``range`` and ``place`` number the ranges of the index and the captures within. Ranges
    are cut between captures, so that the history of a very often captured URL may span several.
    """
    order = ["url_key", "captured_us", "id"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        runs: list[list[tuple]] = []
        last = None
        for batch in batches:
            for run, *entry in zip(*(batch[c].to_pylist() for c in ["run", *_ENTRY])):
                if run != last:
                    runs.append([])
                    last = run
                runs[-1].append((tuple(entry[:3]), entry))
        merged = [entry for _, entry in merge_runs(runs)]
        here = TaskContext.get().partitionId()
        for at in range(0, len(merged), 10_000):
            part = merged[at : at + 10_000]
            columns = [pa.array(c, t) for c, t in zip(zip(*part), _ENTRY_TYPES)]
            place = [pa.array([here] * len(part), pa.int64()), pa.array(range(at, at + len(part)), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *place], [*_ENTRY, "range", "place"])

    return (
        runs.repartitionByRange(*order)
        .sortWithinPartitions("run", *order)
        .mapInArrow(
            merge,
            "url_key string, captured_us long, id string, url string, record_type string, payload_bytes long, "
            "payload_digest string, refers_to string, range long, place long",
        )
    )
