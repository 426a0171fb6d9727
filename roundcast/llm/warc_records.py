"""Serialization and parsing of WARC 1.1 response and revisit records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_uri(url: str | None) -> str | None:
    return url and _INVALID_HEADER_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)


def format_record(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response, or as a payload-free revisit if ``original`` is set."""
    original = page["original"]
    block = (
        _HTTP_HEAD % len(page["payload"])
        + _DOUBLE_CRLF
        + (b"" if original else page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(page['payload'])}",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1", "".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]
    )


def parse_records(content: bytes, offset: int = 0) -> Iterator[dict]:
    """Yield records starting at ``offset``. Raise ValueError on truncation or digest mismatch."""
    while offset < len(content):
        block_start = content.index(_DOUBLE_CRLF, offset) + len(_DOUBLE_CRLF)
        version, *lines = (
            content[offset : block_start - len(_DOUBLE_CRLF)].decode().split("\r\n")
        )
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record begins at offset {offset}")
        headers = dict(line.split(": ", 1) for line in lines)
        record_id = headers["WARC-Record-ID"][1:-1]
        end = block_start + int(headers["Content-Length"])
        if not content.startswith(_DOUBLE_CRLF, end):
            raise ValueError(f"the record {record_id} is cut off")
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = None
        if headers["WARC-Type"] == "response":
            payload = content[
                content.index(_DOUBLE_CRLF, block_start) + len(_DOUBLE_CRLF) : end
            ]
            if payload_digest(payload) != digest:
                raise ValueError(
                    f"the payload of {record_id} does not match its digest"
                )
        yield {
            "record_id": record_id,
            "record_type": headers["WARC-Type"],
            "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
            "url": headers.get("WARC-Target-URI"),
            "payload_digest": digest,
            "refers_to": headers.get("WARC-Refers-To", "")[1:-1] or None,
            "payload": payload,
        }
        offset = end + len(_DOUBLE_CRLF)
