"""Serialize and parse individual WARC 1.1 records and their CDXJ index lines."""

import json
import re
import string
import uuid
from urllib.parse import quote

from linepack.llm.zip_directory import CorruptArchiveError

PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PARTS = re.compile(r"(?:[a-z]+://)?(?:www\d*\.)?([^/?#]*)([^#]*)")


def target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII without spaces, safe for headers and index lines."""
    return quote(url or "about:blank", safe=string.punctuation)


def format_record(
    page_id: int | None,
    uri: str,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record without a payload if ``refers_to`` is set.

    ``refers_to`` is the ID of the original page with the same payload.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%b" % (
        len(payload),
        payload if refers_to is None else b"",
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(refers_to, digest)
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers, keyed by lowercase name, and payload without HTTP headers."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError("not a whole WARC record")
    block = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        return headers, block.partition(b"\r\n\r\n")[2]
    return headers, block


def format_index_line(uri: str, date: str, **fields: str | int) -> str:
    """Format a CDXJ line. The SURT key reverses the host so that a site's lines sort together."""
    host, path = _URL_PARTS.match(uri.lower()).groups()
    surt_key = ",".join(reversed(host.split("."))) + ")" + (path or "/")
    return (
        f"{surt_key} {re.sub('[^0-9]', '', date)} {json.dumps({'url': uri} | fields)}\n"
    )


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ line. Return None for blank and metadata lines."""
    if not line.strip() or line.startswith(b"!"):
        return None
    return json.loads(line.split(b" ", 2)[-1])


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"
