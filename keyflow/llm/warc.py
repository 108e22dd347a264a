"""Web pages as WARC archives, and an index of all captures in the order of their URLs.

Tasks write archives of gzip members, one record each, to a shared folder.  A
page whose payload another page repeats is written as a revisit that refers to
it and has no payload of its own.

Reading an archive gives a run: its captures sorted by URL key and time.  The
runs are merged range by range: Spark brings each range of URL keys with its
slice of every run to one task, and a loser tree merges the slices.  The result
lists each URL's captures as one history, in order over all partitions.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import shared_folder, stored, table

#: Shorter payloads are always stored; a revisit record would save little.
REVISITED = 1000
#: A new archive is begun beyond this size.
ARCHIVE_BYTES = 1 << 27
#: Capture time of pages without one.
CRAWLED = datetime(2026, 1, 1, tzinfo=UTC)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, offset long")
URL_PARTS = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]+)?([^#]*)")


def url_key(url: str) -> str:
    """Sortable form of a URL: host labels from the last to the first, then port, path and query."""
    host, port, rest = URL_PARTS.match(url).groups()
    return f"{','.join(reversed(host.lower().split('.')))}{port or ''}){rest or '/'}"


def revisits(pages: DataFrame, least_bytes: int = REVISITED) -> DataFrame:
    """``repeat_id, repeat_digest, original`` of the pages whose payload a page with a larger id has too.

    Only ids and digests are shuffled; a digest that very many pages share is
    aggregated before the shuffle and joined as a skewed key.
    """
    payloads = pages.select("page_id", "digest", "bytes").where(F.col("bytes") >= least_bytes)
    originals = payloads.groupBy("digest", "bytes").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
    return (payloads.join(originals.where("pages > 1"), ["digest", "bytes"])
            .where(~F.col("page_id").eqNullSafe(F.col("original")))
            .select(F.col("page_id").alias("repeat_id"), F.col("digest").alias("repeat_digest"), "original").distinct())


def warc_record(page: dict, html: str | None) -> bytes:
    """One record: WARC headers, HTTP headers and, unless it is a revisit, the payload."""
    original = page["original"]
    payload = b"" if original is not None else (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n".encode()
    when = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=page["micros"])
    name = lambda page_id: f"<urn:capture:{'' if page_id is None else page_id}>"
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {name(page['page_id'])}",
        f"WARC-Date: {when:%Y-%m-%dT%H:%M:%S.%fZ}",
        f"WARC-Target-URI: {quote(page['url'] or '', safe='%/:=&?~#+!$,;@()*[]')}",
        f"WARC-Payload-Digest: sha1:{page['digest']}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + len(payload)}"]
    if original is not None:
        headers += [f"WARC-Refers-To: {name(original)}", f"WARC-Profile: {PROFILE}"]
    return b"".join(["\r\n".join(headers).encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"])


def write_archives(pages: DataFrame, folder: str, captured_at: Column | None = None,
                   least_bytes: int = REVISITED, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` as archives below ``folder``; returns the stored ``archive`` paths.

    ``folder`` must be open to all executors: a path, or the address of a store
    that PyArrow can write to.  An archive counts once its task has succeeded,
    so what a lost or repeated task leaves behind is never read.
    """
    text = F.coalesce(F.col("html"), F.lit(""))
    micros = F.unix_micros(F.coalesce(F.lit(None) if captured_at is None else captured_at, F.lit(CRAWLED)))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", micros.alias("micros"),
                        F.sha1(text.cast("binary")).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    repeats = stored(revisits(rows, least_bytes), "revisits")
    typed = rows.join(repeats, (F.col("digest") == F.col("repeat_digest")) & F.col("page_id").eqNullSafe(F.col("repeat_id")), "left")
    typed = typed.drop("repeat_id", "repeat_digest").withColumn("html", F.when(F.col("original").isNull(), F.col("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        archive, path, size = None, "", 0
        for batch in batches:
            closed, texts = [], batch["html"]
            for k, page in enumerate(batch.drop_columns("html").to_pylist()):
                if archive is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    path, archive = f"{folder}/{name}", store.open_output_stream(f"{base}/{name}", compression=None)
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(warc_record(page, texts[k].as_py())) + packer.flush()
                archive.write(member)
                size += len(member)
                if size >= archive_bytes:
                    archive.close()
                    archive = None
                    closed.append(path)
            yield pa.RecordBatch.from_arrays([pa.array(closed, pa.string())], ["archive"])
        if archive is not None:
            archive.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])

    return stored(typed.mapInArrow(write, "archive string"), "archives")


def members(archive: BinaryIO, buffer_bytes: int = 1 << 16) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every gzip member of an archive."""
    buffer, offset = archive.read(buffer_bytes), 0
    while buffer:
        unpacker, parts, used = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if not buffer:
                buffer = archive.read(buffer_bytes)
                if not buffer:
                    raise EOFError(f"the member at {offset} is cut off")
            parts.append(unpacker.decompress(buffer))
            used += len(buffer) - len(unpacker.unused_data)
            buffer = unpacker.unused_data
        yield offset, b"".join(parts)
        offset += used
        buffer = buffer or archive.read(buffer_bytes)


def capture(record: bytes) -> tuple:
    """Index entry of a record; a response's digest and length are taken from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := headers[name].removeprefix("<urn:capture:").removesuffix(">")) else None
    if headers["WARC-Type"] == "response":
        size, digest, original = len(body), hashlib.sha1(body).hexdigest(), None
    else:
        size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
        digest, original = headers["WARC-Payload-Digest"].removeprefix("sha1:"), page("WARC-Refers-To")
    return (url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], page("WARC-Record-ID"), size, digest,
            headers["WARC-Type"], original)


def place(entry: tuple) -> tuple:
    """Sort key of an index entry: URL key, time and page id, a missing id first."""
    return (entry[0], entry[1], entry[2] is not None, entry[2] or 0)


def capture_runs(archives: DataFrame) -> DataFrame:
    """Captures of every archive, each archive sorted and numbered by ``number``."""
    names = CAPTURE.replace(",", "").split()[::2]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, base = fs.FileSystem.from_uri(path)
                with store.open_input_stream(base, compression=None) as archive:
                    run = sorted(((*capture(record), path, offset) for offset, record in members(archive)), key=place)
                columns = [pa.array(values, kind) for values, kind in zip(zip(*run, strict=True), (
                    pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()),
                    strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(range(len(run)), pa.int64())], [*names, "number"])

    return archives.repartition(max(1, archives.count())).mapInArrow(read, f"{CAPTURE}, number long")


def merge_order(keys: Sequence[tuple], starts: Sequence[int]) -> list[int]:
    """Positions of ``keys`` in ascending order, merged from the sorted runs that begin at ``starts``.

    A loser tree: every inner node keeps the run that lost there, so the next
    key costs one comparison per level.  Equal keys keep the order of the runs.
    """
    count = len(starts)
    at, ends = list(starts), [*starts[1:], len(keys)]
    losers = [0] * count

    def first(a: int, b: int) -> bool:
        if at[a] == ends[a] or at[b] == ends[b]:
            return at[b] == ends[b]
        return (keys[at[a]], a) < (keys[at[b]], b)

    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if first(a, b) else (b, a)
    winner, order = winners[1] if count > 1 else 0, []
    for _ in keys:
        order.append(at[winner])
        at[winner] += 1
        node = (winner + count) // 2
        while node:
            if first(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
    return order


def merged_index(runs: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page id, over all partitions.

    Ranges are cut by all three, so one URL with very many captures spreads
    over several tasks.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not len(rows):
            return
        keys = [place(x) for x in zip(*(rows[k].to_pylist() for k in range(3)), strict=True)]
        archives = rows["archive"].to_pylist()
        starts = [k for k, name in enumerate(archives) if not k or name != archives[k - 1]]
        yield from rows.drop_columns("number").take(pa.array(merge_order(keys, starts))).to_batches()

    return (runs.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("archive", "number")
            .mapInArrow(merge, CAPTURE))


def capture_index(pages: DataFrame, captured_at: Column | None = None, **limits: int) -> DataFrame:
    """Archive ``page_id, url, html`` and return the merged index of what the archives hold.

    A null html is an empty payload; null URLs share one history, and a null
    time is the crawl's date.  Of pages with equal payloads the largest id is
    the response, and rows that repeat that id with it are responses too.  Other
    columns play no part.
    """
    folder = f"{shared_folder(pages.sparkSession)}/warc-{uuid.uuid4().hex}"
    return merged_index(capture_runs(write_archives(pages, folder, captured_at, **limits)))


def page_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's record as its archive holds it, in order of URL."""
    return capture_index(table(spark, tables, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
        F.col("captured_at").cast("timestamp").alias("captured_at"), "archive", "offset")
