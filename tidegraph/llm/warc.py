"""WARC derivatives: metadata and plain-text records made from responses.

Each response yields a ``metadata`` record (where the page came from, what the
server said, which pages it links to) and a ``conversion`` record (its plain
text).  Both name the response in ``WARC-Refers-To`` and carry its target,
date and payload digest, so they can be stored apart from it.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidegraph.llm.markup import text_blocks

CRLF = "\r\n"
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|\Z)", re.I | re.S)
COMMENTS = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("target_uri", pa.string()), ("warc_date", pa.string()), ("content_type", pa.string()),
                    ("payload_digest", pa.string()), ("block_digest", pa.string()), ("content_length", pa.int64()),
                    ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.string())])
RECORD_DDL = ("record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
              "content_type string, payload_digest string, block_digest string, content_length long, "
              "headers map<string,string>, block string")


def digest(data: bytes) -> str:
    """``sha1:`` and the base32 digest, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_message(message: str) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, header fields and body of an HTTP response."""
    head, blank, body = message.partition(CRLF * 2)
    if not blank or not head.startswith("HTTP/"):
        return "", [], message
    status, *lines = head.split(CRLF)
    return status, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], body


def one_line(text: str) -> str:
    return " ".join(text.split())


def derived_records(record_id: str, uri: str, date: str, message: str) -> Iterator[tuple]:
    """The metadata and the conversion record of one response."""
    status, fields, body = split_message(message)
    payload = digest(body.encode())
    title = TITLE.search(COMMENTS.sub("", body))
    about = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in fields),
             ("title", html.unescape(title[1]) if title else ""),
             *(("outlink", html.unescape("".join(link))) for link in LINK.findall(COMMENTS.sub("", body)))]
    metadata = "".join(f"{k}: {one_line(v)}{CRLF}" for k, v in about if v)
    plain = "\n".join(text for _, text in text_blocks(body) if text)
    for kind, content_type, block in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain", plain)):
        data = block.encode()
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id} {payload}')}>"
        named = {"WARC-Type": kind, "WARC-Record-ID": own_id, "WARC-Refers-To": record_id, "WARC-Target-URI": uri,
                 "WARC-Date": date, "WARC-Refers-To-Payload-Digest": payload, "WARC-Block-Digest": digest(data),
                 "Content-Type": content_type, "Content-Length": str(len(data))}
        yield (own_id, kind, record_id, uri, date, content_type, payload, named["WARC-Block-Digest"], len(data),
               [(k, v) for k, v in named.items() if v], block)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every row of ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` and
    ``message`` (the HTTP response with its headers).  Ids of the new records
    follow from the response's id and payload, so a repeated run gives the
    same ones.  Null columns count as empty and their headers are left out; a
    message without HTTP headers is all payload.
    """
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 500).columns))
                records = [r for row in rows for r in derived_records(*(value or "" for value in row))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), RECORD)], schema=RECORD)

    return responses.select("record_id", "target_uri", "warc_date", "message").mapInArrow(derive, RECORD_DDL)


def record_text(record: DataFrame) -> DataFrame:
    """Records as WARC/1.1 text: version line, headers, blank line, block, two line ends."""
    from pyspark.sql import functions as F

    lines = F.transform(F.map_entries("headers"), lambda h: F.concat(h["key"], F.lit(": "), h["value"], F.lit(CRLF)))
    return record.select("record_id", F.concat(F.lit("WARC/1.1" + CRLF), F.array_join(lines, ""), F.lit(CRLF),
                                               "block", F.lit(CRLF * 2)).alias("record"))
