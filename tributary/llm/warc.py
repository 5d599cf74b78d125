"""Derivatives of web archives: metadata and plain text of captured responses.

Each response yields two records that point back to it (``WARC-Refers-To``) and
keep its address, date and payload digest: a ``metadata`` record, JSON with the
source's own headers, the page's title and links; and a ``conversion`` record
with the page as plain text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
#: Columns of a record, with the header line that each stands for. Null stands for a missing line.
HEADERS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "source_digest": "WARC-Source-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
}
RECORD = ", ".join(f"{c} string" for c in [*HEADERS, "block"])

#: Elements that aren't text, by how they begin, and how each ends.
_HIDDEN = re.compile(r"<(!--)|<(script|style|noscript|template|svg)\b[^>]*+>", re.I)
_TITLE = re.compile(r"<(title)\b[^>]*+>", re.I)
_ENDS = {"!--": re.compile("-->")} | {name: re.compile(rf"</{name}\s*+>", re.I) for name in ("script", "style", "noscript", "template", "svg", "title")}
_LINK = re.compile(r"""<a\s[^<>]*?\bhref\s*=\s*(?:"([^"]*+)"|'([^']*+)'|([^\s"'<>]++))""", re.I)
_ATTRIBUTES = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>"""
_BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|html|li|main"
                    r"|nav|ol|p|pre|section|table|title|tr|ul)\b" + _ATTRIBUTES, re.I)
_TAG = re.compile("<[/!?a-z]" + _ATTRIBUTES + "|<[/!?a-z][^>]*+>", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_BREAKS = re.compile(r" ?\n[ \n]*")


def _elements(page: str, begins: re.Pattern) -> Iterator[tuple[int, int, int, int]]:
    """Where elements begin, their content begins and ends, and they end. Those never closed are passed over.

    An end that is missing once is not looked for again, so any page is read in one go.
    """
    missing: set[str] = set()
    at, last = 0, page.rfind(">") + 1
    while begin := begins.search(page, at, last):
        at, name = begin.end(), begin[begin.lastindex].lower()
        end = None if name in missing else _ENDS[name].search(page, at)
        if end:
            yield begin.start(), begin.end(), end.start(), end.end()
            at = end.end()
        else:
            missing.add(name)


def _without(page: str, begins: re.Pattern, instead: str) -> str:
    kept, at = [], 0
    for start, _, _, end in _elements(page, begins):
        kept += [page[at:start], instead]
        at = end
    return "".join([*kept, page[at:]])


def plain_text(page: str) -> str:
    """The readable text of an HTML page: one line per block, without scripts, styles and comments."""
    text = _without(_without(page, _TITLE, "\n"), _HIDDEN, " ")
    last = text.rfind(">") + 1  # no tag ends after this
    text = html.unescape(_TAG.sub("", _BLOCK.sub("\n", text[:last])) + text[last:])
    return _BREAKS.sub("\n", _BLANKS.sub(" ", text.replace("\r", "\n"))).strip()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: str) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, header lines and body of an HTTP response; a block without such a head is all body."""
    head, gap, body = block.partition("\r\n\r\n")
    if not head.startswith("HTTP/"):
        return "", [], block
    status, *lines = head.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], body if gap else ""


def _linked(source: dict, kind: str, content_type: str, block: str) -> dict:
    """A record that refers to a source record. Its id follows from that and its kind, so reruns agree."""
    return {"warc_type": kind, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']}')}>",
            "refers_to": source["record_id"], "target_uri": source["target_uri"], "date": source["date"],
            "content_type": content_type, "payload_digest": None, "source_digest": source["payload_digest"],
            "block_digest": digest(block.encode()), "block": block}


def derivatives_of(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, headers, body = split_response(source["block"] or "")
    if source["payload_digest"] is None:
        source = source | {"payload_digest": digest(body.encode())}
    title = next((body[start:end] for _, start, end, _ in _elements(body, _TITLE)), None)
    about = {
        "source": {HEADERS[c]: source[c] for c in HEADERS if source.get(c) is not None},
        "response": {"status": status, "headers": headers},
        "title": None if title is None else " ".join(html.unescape(title).split()),
        "links": [html.unescape(a or b or c) for a, b, c in _LINK.findall(_without(body, _HIDDEN, " "))],
    }
    return [_linked(source, "metadata", "application/json", json.dumps(about, ensure_ascii=False)),
            _linked(source, "conversion", "text/plain; charset=utf-8", plain_text(body))]


def derivatives(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses among ``records``.

    Records of other types are passed over. A missing digest is computed from the
    body; missing addresses and dates stay missing; an empty or missing block gives
    records with empty text. A response that occurs twice is converted twice, with
    equal ids. Columns beyond those of a record are carried to both records.
    """
    extra = [f for f in records.schema.fields if f.name not in HEADERS and f.name != "block"]
    wanted = records.select(*[F.col(c) if c in records.columns else F.lit(None).cast("string").alias(c)
                              for c in [*HEADERS, "block"]], *[F.col(f.name) for f in extra])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                made = [record for source in some.select([*HEADERS, "block"]).to_pylist() for record in derivatives_of(source)]
                columns = [pa.array([r[c] for r in made], pa.string()) for c in [*HEADERS, "block"]]
                twice = pa.array([n // 2 for n in range(len(made))], pa.int64())
                columns += [some.column(f.name).take(twice) for f in extra]
                yield pa.RecordBatch.from_arrays(columns, [*HEADERS, "block", *[f.name for f in extra]])

    schema = wanted.schema
    return wanted.filter("warc_type = 'response'").mapInArrow(convert, schema)


def write_records(records: DataFrame, path: str) -> None:
    """Write records as WARC files in a new folder."""
    lines = [F.concat(F.lit(f"{name}: "), F.col(c), F.lit("\r\n")) for c, name in HEADERS.items()]
    length = F.octet_length(F.coalesce("block", F.lit("")))
    whole = F.concat(F.lit(f"{VERSION}\r\n"), *[F.coalesce(line, F.lit("")) for line in lines],
                     F.lit("Content-Length: "), length.cast("string"), F.lit("\r\n\r\n"), F.coalesce("block", F.lit("")))
    # Two line breaks end a record, which is what the writer puts after each row.
    records.select(whole.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of uncompressed WARC files whose blocks are UTF-8 text.

    Files are split at the lines that open a record, so large ones are read by
    many tasks.
    """
    raw = spark.read.option("lineSep", f"\r\n\r\n{VERSION}\r\n").text(path)
    # The first record of a file still has its opening line, and the last one its end.
    record = F.regexp_replace("value", rf"\A{re.escape(VERSION)}\r\n", "")
    head = F.substring_index(record, "\r\n\r\n", 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length: *(\d+)", 1)
    body = F.substr(record, F.length(head) + 5)
    block = F.when(F.octet_length(body) == F.try_to_number(length, F.lit("9" * 18)), body).otherwise(F.regexp_replace(body, r"\r\n\r\n\z", ""))
    fields = [F.regexp_extract(head, rf"(?im)^{name}: *([^\r\n]*)", 1) for name in HEADERS.values()]
    return raw.select(*[F.when(f != "", f).alias(c) for f, c in zip(fields, HEADERS)], block.alias("block"))
