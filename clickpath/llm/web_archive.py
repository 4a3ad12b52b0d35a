"""Write web pages to WARC archives, read them back and merge their capture indexes.

Pages whose content is equal are stored once; later captures become revisit records
that refer to the first. Every archive file yields a capture run sorted by URL key and
time, and the runs are merged into one capture history in that order. Spark deals the
runs out by key range, and each range is merged with a tournament tree of losers.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.tables import stored

#: Smaller payloads are stored each time.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000

#: Rows in a block of a capture run, and how many new blocks a merge takes in at a time.
BLOCK_ROWS = 250
BLOCKS_AT_ONCE = 64

_BREAK = "\r\n"

CAPTURES = "url_key string, url string, captured string, record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, file string, offset long, length long"
_CAPTURES_ARROW = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in CAPTURES.split(", "))])


def _header(name: str, value: Column) -> Column:
    """A header line; a null value leaves the line out."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_BREAK)), F.lit(""))


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    content_col: str = "html",
    captured: Column | str = "1970-01-01T00:00:00Z",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per page into compressed archives in the new folder ``path``.

    ``captured`` is the capture time, as one text for all pages or a column of texts.
    Of pages with equal content of at least 100 bytes, the one with the smallest id is
    a ``response`` and the others are ``revisit`` records. Null content is empty. A
    null id or URL leaves its header out, and control characters and spaces in URLs are
    written as %20. Rows that repeat an id are written each time. Other columns are not read.
    """
    content = F.coalesce(F.col(content_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), content.alias("content"), F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size"),
        (F.lit(captured) if isinstance(captured, str) else captured).alias("captured"),
    )
    firsts = rows.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left")
    again = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    reply = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), F.col("size"), F.lit(_BREAK * 2))
    block = F.concat(reply, F.when(again, F.lit("")).otherwise(F.col("content")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.url_encode(c.cast("string")), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{_BREAK}"),
        _header("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", name(F.col("id"))),
        _header("WARC-Date", F.col("captured")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(again, name(F.col("first")))),
        _header("WARC-Profile", F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit(f"Content-Type: application/http;msgtype=response{_BREAK}Content-Length: "),
        F.octet_length(block),
        F.lit(_BREAK * 2),
        block,
        F.lit("\r\n\r"),  # the writer ends each row with the last line feed
    )
    rows.select(record.alias("value")).write.options(compression="gzip", maxRecordsPerFile=records_per_file).text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.lower()] = value.strip()
    return out


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes, int, int]]:
    """WARC headers, HTTP headers, payload, offset and length of each record in one archive file.

    Offset and length count uncompressed bytes.
    """
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while True:
        at = stream.tell()
        if not (line := stream.readline()):
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = _headers(stream)
        block = io.BytesIO(stream.read(int(headers["content-length"])))
        block.readline()
        reply = _headers(block)
        payload = block.read()
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where its length says")
        yield headers, reply, payload, at, stream.tell() - at


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, each file's rows sorted by URL key and time.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are measured on stored payloads;
    a revisit has those that its headers state.
    """
    from urllib.parse import unquote_plus

    def page(name: str | None) -> str | None:
        return None if name is None else unquote_plus(name.removeprefix("<urn:page:").removesuffix(">"))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                run = []
                for headers, reply, payload, at, length in read_records(content.as_py()):
                    stored_here = headers["warc-type"] == "response"
                    run.append({
                        "url_key": url_key(headers.get("warc-target-uri")), "url": headers.get("warc-target-uri"), "captured": headers.get("warc-date"), "record_id": page(headers.get("warc-record-id")),
                        "record_type": headers["warc-type"], "refers_to": page(headers.get("warc-refers-to")),
                        "payload_bytes": len(payload) if stored_here else int(reply["content-length"]),
                        "payload_digest": hashlib.sha256(payload).hexdigest() if stored_here else headers["warc-payload-digest"].partition(":")[2],
                        "file": file.as_py(), "offset": at, "length": length,
                    })
                run.sort(key=lambda r: (r["url_key"], r["captured"] or ""))
                yield pa.RecordBatch.from_pylist(run, schema=_CAPTURES_ARROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, CAPTURES)


def url_key(url: str | None) -> str:
    """A URL's sort key: host parts from the top domain down, then the path, in lower case."""
    _, _, rest = (url or "").rpartition("://")
    host, slash, path = rest.partition("/")
    host, _, port = host.lower().removeprefix("www.").partition(":")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (slash + path).lower()


def merge_runs(runs: list[Iterator], key: Callable) -> Iterator:
    """Merge sorted runs with a tree of losers: one comparison per level for each item.

    Items with equal keys come in the order of their runs.
    """
    k = len(runs)
    heads = [next(r, None) for r in runs]
    keys = [(h is None, None if h is None else key(h), i) for i, h in enumerate(heads)]
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] < keys[b] else (b, a)
    top = winners[1] if k > 1 else 0
    while k and heads[top] is not None:
        yield heads[top]
        heads[top] = following = next(runs[top], None)
        keys[top] = (following is None, None if following is None else key(following), top)
        node = (top + k) // 2
        while node:
            if keys[losers[node]] < keys[top]:
                losers[node], top = top, losers[node]
            node //= 2


def merge_blocks(blocks: Iterable[list], key: Callable, at_once: int = BLOCKS_AT_ONCE) -> Iterator:
    """Merge sorted blocks of items that come in order of their first items.

    Before a block is read, everything smaller than its first item can be given out. So only
    the blocks that reach beyond that item are held, at most one for each sorted run, and
    ``at_once`` new ones.
    """
    blocks, held = iter(blocks), []
    following = next(blocks, None)
    while following is not None:
        held += [following, *islice(blocks, at_once - 1)]
        if (following := next(blocks, None)) is None:
            break
        bound = key(following[0])
        cuts = [bisect_left(block, bound, key=key) for block in held]
        yield from merge_runs([iter(block[:cut]) for block, cut in zip(held, cuts) if cut], key)
        held = [block[cut:] for block, cut in zip(held, cuts) if cut < len(block)]
    yield from merge_runs([iter(block) for block in held], key)


def capture_history(captures: DataFrame) -> DataFrame:
    """All captures in one global order by URL key, time and record id.

    ``captures`` comes from :func:`read_captures`. Its sorted runs are dealt out by key range and
    cut into blocks there. Spark sorts the blocks by their first captures, on disk where
    memory is short, and a tree of losers merges them as they are read: see
    :func:`merge_blocks` for what a task holds. Captures of one very frequent URL are split by
    time and record.
    """
    keyed = ["url_key", "captured", "record_id", "file", "offset"]
    runs = stored(captures, "capture-runs")

    def order(row: dict) -> tuple:
        return tuple((row[c] is not None, row[c]) for c in keyed)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last = [], None
        for batch in batches:
            for row in batch.to_pylist():
                now = order(row)
                if block and (now < last or len(block) == BLOCK_ROWS):
                    yield pa.RecordBatch.from_pylist([{"first": block[0], "block": block}], schema=blocks_arrow)
                    block = []
                block.append(row)
                last = now
        if block:
            yield pa.RecordBatch.from_pylist([{"first": block[0], "block": block}], schema=blocks_arrow)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (value.as_py() for batch in batches for value in batch.column(0))
        merged = merge_blocks(blocks, order)
        while rows := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, schema=_CAPTURES_ARROW)

    one = pa.struct(list(_CAPTURES_ARROW))
    blocks_arrow = pa.schema([("first", one), ("block", pa.list_(one))])
    row = f"struct<{CAPTURES.replace(' ', ': ').replace(',: ', ', ')}>"
    blocks = runs.repartitionByRange(*keyed).mapInArrow(cut, f"first {row}, block array<{row}>")
    return blocks.sortWithinPartitions(*[f"first.{c}" for c in keyed]).select("block").mapInArrow(merge, CAPTURES)
