"""WARC 1.1 records and their framing in a Zstandard file with an embedded dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame containing the dictionary,
then one frame per record, which allows random access by offset.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import quote

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
# An empty skippable frame, which every Zstandard reader ignores. Its bytes are all ASCII.
PADDING_FRAME = struct.pack("<II", SKIPPABLE_MAGICS[0], 0)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
UNKNOWN_URI = "about:blank"
MIN_DICTIONARY_BYTES, MIN_SAMPLES = 1024, 16
# A dictionary only helps at the start of a frame, so training samples are truncated to this size.
SAMPLE_BYTES = 128 * 1024


def build_record(page: Mapping, original: Mapping | None, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record if given an ``original`` with the same payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = http_header.encode() + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Parse a record into its fields. Raise ``ValueError`` on a length or payload SHA-256 mismatch."""
    fields, body = _split_header(record)
    if (
        not record.startswith(b"WARC/")
        or len(body) != int(fields["content-length"]) + 4
    ):
        raise ValueError("a frame does not hold exactly one WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    is_revisit = fields["warc-type"] == "revisit"
    http_headers, payload = _split_header(body[:-4]) if is_http else ({}, body[:-4])
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        expected_digest
        if algorithm == "sha256" and len(expected_digest) == 64
        else None
    )
    digest = expected_digest if is_revisit else hashlib.sha256(payload).hexdigest()
    if expected_digest not in (None, digest):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_optional_int(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
    }


def train_dictionary(
    records: Sequence[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary that is small relative to ``records``, repeating them if there are too few."""
    size = max(min(max_bytes, sum(map(len, records)) // 32), MIN_DICTIONARY_BYTES)
    samples = [record[:SAMPLE_BYTES] for record in records] * -(
        -MIN_SAMPLES // len(records)
    )
    return zstandard.train_dictionary(size, samples, k=256, d=8, f=18, level=level)


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content


def read_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(offset, compressed size, content)`` for each data frame in an archive."""
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        magic, skip_bytes = struct.unpack_from("<II", archive, offset)
        size = (
            8 + skip_bytes
            if magic in SKIPPABLE_MAGICS
            else _frame_size(archive[offset:])
        )
        if magic == DICTIONARY_MAGIC:
            content = bytes(archive[offset + 8 : offset + size])
            content = (
                zstandard.decompress(content)
                if content.startswith(zstandard.FRAME_HEADER)
                else content
            )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        elif magic not in SKIPPABLE_MAGICS:
            yield offset, size, _decompress_frame(
                archive[offset : offset + size], decompressor
            )
        offset += size


def _decompress_frame(
    frame: memoryview, decompressor: zstandard.ZstdDecompressor
) -> bytes:
    """Decompress one frame with the streaming API, since frames written as a stream omit their content size."""
    reader = decompressor.decompressobj()
    content = reader.decompress(frame)
    if not reader.eof:
        raise ValueError("the archive ends inside a frame")
    return content


def _frame_size(frames: memoryview) -> int:
    """Compute the first frame's size from its 3-byte block headers: last-block flag, type and size (RFC 8878)."""
    offset = zstandard.frame_header_size(frames)
    is_last = False
    while not is_last:
        if offset + 3 > len(frames):
            raise ValueError("the archive ends inside a frame")
        header = int.from_bytes(frames[offset : offset + 3], "little")
        is_last = header & 1
        is_rle = (header >> 1) & 3 == 1
        offset += 3 + (1 if is_rle else header >> 3)
    return offset + 4 * zstandard.get_frame_parameters(frames).has_checksum


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _record_id(page: Mapping, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or UNKNOWN_URI, safe=URI_PUNCTUATION)


def _parse_optional_int(field: str | None) -> int | None:
    return None if field is None else int(field)
