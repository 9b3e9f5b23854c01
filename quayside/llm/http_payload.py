"""Dechunk, decompress and decode archived HTTP response bodies into text."""

from __future__ import annotations

import codecs
import re
import zlib

# Guard against decompression bombs: a few kilobytes can expand beyond a task's memory.
MAX_DECOMPRESSED_BYTES = 256 * 2**20

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# The HTML standard requires a page to declare its encoding within this many leading bytes.
_DECLARATION_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


def dechunk_body(body: bytes, headers: dict[str, str]) -> bytes:
    """Remove any chunked transfer encoding. Some crawlers dechunk the body but keep the header."""
    if "chunked" not in headers.get(
        "transfer-encoding", ""
    ).lower() or not _CHUNK_SIZE.match(body):
        return body
    chunks, start = [], 0
    while (match := _CHUNK_SIZE.match(body, start)) and (size := int(match[1], 16)):
        start = match.end() + size
        chunks.append(body[match.end() : start])
    return b"".join(chunks)


def decode_payload(payload: bytes, headers: dict[str, str]) -> str | None:
    """Decompress a payload and decode it to text.

    Returns ``None`` if the compression is unsupported or corrupt, or expands past the size limit.
    """
    data = _decompress(payload, headers.get("content-encoding", "").lower())
    if data is None:
        return None
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if data.startswith(bom):
            return data.decode(encoding, "replace")
    header_match = _CHARSET.search(headers.get("content-type", "").encode())
    charset_match = header_match or _CHARSET.search(data, 0, _DECLARATION_BYTES)
    try:
        return data.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, ValueError):
        return data.decode("utf-8", "replace")


def _decompress(payload: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return payload
    if encoding in ("gzip", "x-gzip", "deflate"):
        zlib_or_gzip = zlib.MAX_WBITS + 32
        raw_deflate = -zlib.MAX_WBITS
        for wbits in (zlib_or_gzip, raw_deflate):
            decompressor = zlib.decompressobj(wbits)
            try:
                data = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
            except zlib.error:
                continue
            return data if decompressor.eof else None
    return None
