"""Derived web-archive records: for each response a metadata record and a plain-text conversion record.

Both name the response they come from, its address, its date and its payload digest. Records are
complete WARC/1.1 text, so a frame of them can be written as archive files and read back.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = (
    "page_id long, type string, record_id string, refers_to string, target_uri string, "
    "source_digest string, block_digest string, content string, record string"
)
RECORD_COLUMNS = [column.split()[0] for column in RECORDS.split(", ")]
#: Fields of a response that a derived record carries where the input has them.
OPTIONAL = ("record_id", "date", "headers")

_HIDDEN = re.compile(r"<(!--|(?:script|style|title|noscript|template|svg)\b)", re.I)
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_HEAD = re.compile(r"<(head)\b", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_SEPARATOR = "\r\n\r\n"


def _end_of(name: str) -> re.Pattern:
    return re.compile("-->" if name == "!--" else rf"</{name}\s*>", re.I)


def _without(source: str, opening: re.Pattern) -> str:
    """The page without the elements that `opening` begins; one that is never closed stays.

    Each name's end is looked for until it is missing once, so the time is in proportion to the page.
    """
    kept, done, at, unclosed = [], 0, 0, set()
    while opened := opening.search(source, at):
        name, at = opened[1].lower(), opened.end()
        if name in unclosed:
            continue
        if closed := _end_of(name).search(source, at):
            kept.append(source[done : opened.start()])
            done = at = closed.end()
        else:
            unclosed.add(name)
    return "".join([*kept, source[done:]])


def _replaced(tag: re.Pattern, by: str, source: str) -> str:
    """Replace tags, looking only as far as the last one ends."""
    end = source.rfind(">") + 1
    return tag.sub(by, source[:end]) + source[end:]


def _title(source: str) -> str:
    opened = _TITLE.search(source, 0, source.rfind(">") + 1)
    closed = opened and _end_of("title").search(source, opened.end())
    return html.unescape(source[opened.end() : closed.start()]) if closed else ""


def plain_text(source: str) -> str:
    """The visible text of an HTML page, one line per block."""
    text = _replaced(_BREAK, "\n", _without(_without(source, _HIDDEN), _HEAD).replace("\n", " "))
    lines = (" ".join(line.split()) for line in html.unescape(_replaced(_TAG, "", text)).split("\n"))
    return "\n".join(line for line in lines if line)


def _digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode("utf-8", "replace")).digest()).decode()


def _one_line(value: object) -> str:
    return re.sub(r"\s+", " ", str(value)).strip()


def _record(kind: str, content_type: str, content: str, source: dict) -> tuple:
    """A complete record; its identifier follows from its source and kind, so a rerun gives the same."""
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['WARC-Refers-To'] + kind)}>"
    fields = {"WARC-Type": kind, "WARC-Record-ID": name} | source
    fields |= {"WARC-Block-Digest": _digest(content), "Content-Type": content_type}
    fields["Content-Length"] = len(content.encode("utf-8", "replace"))
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value not in (None, ""))
    return kind, name, fields["WARC-Block-Digest"], content, f"WARC/1.1\r\n{head}\r\n{content}"


def derive_records(responses: DataFrame) -> DataFrame:
    """Build a metadata and a conversion record for each response; returns RECORDS.

    Responses have page_id, url and html, and may have record_id, date and headers (the HTTP header
    text). A response without record_id gets one that follows from its address and content, so equal
    responses share it. A null page counts as empty and a null address is left out of the records.
    """
    known = [F.col(name).cast("string") if name in responses.columns else F.lit(None).cast("string").alias(name) for name in OPTIONAL]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([row for page in frame.itertuples(index=False) for row in _derived(page)], columns=RECORD_COLUMNS)

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return responses.select(*columns, *known).mapInPandas(run, RECORDS)


def _derived(page) -> Iterator[tuple]:
    address, source = page.url or "", page.html or ""
    digest = _digest(source)
    response = page.record_id or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{address} {digest}')}>"
    shared = {"WARC-Refers-To": response, "WARC-Target-URI": _one_line(address), "WARC-Date": page.date or EPOCH}
    # A field of our own: the standard's payload digest would describe the derived record itself.
    shared["Source-Payload-Digest"] = digest
    about = {
        "source-payload-digest": digest,
        "source-content-length": len(source.encode("utf-8", "replace")),
        "title": _title(source),
    }
    for line in (page.headers or "").splitlines():
        key, colon, value = line.partition(":")
        if colon:
            about[f"source-header-{key.strip().lower()}"] = value
    listed = "".join(f"{key}: {_one_line(value)}\r\n" for key, value in about.items() if value != "")
    texts = (("metadata", "application/warc-fields", listed), ("conversion", "text/plain; charset=utf-8", plain_text(source)))
    for kind, content_type, content in texts:
        kind, name, block, content, record = _record(kind, content_type, content, shared)
        page_id = None if pd.isna(page.page_id) else int(page.page_id)
        yield page_id, kind, name, response, address or None, digest, block, content, record


#: Date of records whose response has none; the format asks for a date.
EPOCH = "1970-01-01T00:00:00Z"


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as gzipped archive files, one per partition, into a new folder."""
    records.select("record").write.option("lineSep", _SEPARATOR).option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read text records back: their header fields as a map, and their content."""
    lines = spark.read.option("lineSep", f"{_SEPARATOR}WARC/1.1\r\n").text(path)
    record = F.regexp_replace("value", r"^WARC/1\.1\r\n|\r\n\r\n$", "")
    head, content = F.substring_index(record, _SEPARATOR, 1), F.regexp_extract(record, r"(?s)\r\n\r\n(.*)$", 1)
    fields = F.transform(F.split(head, "\r\n"), lambda line: F.split(line, ": ", 2))
    pairs = F.transform(fields, lambda pair: F.struct(pair[0], pair[1]))
    return lines.select(F.map_from_entries(pairs).alias("fields"), content.alias("content"))
