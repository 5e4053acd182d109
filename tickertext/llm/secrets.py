"""Find credentials in texts: known patterns, and encoded data whose structure proves a key or token."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pattern kinds in report order: pattern, the group that is measured, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
# Structures that decoding confirms: signed web tokens, and keys in DER.
CONFIRMED = ("signed_token", "encoded_key")
KINDS = (*PATTERNS, *CONFIRMED)
# Tokens begin where a word does, so that a long run of letters is searched once.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# DER sequences start with 0x30, which base64 writes as M; long ones may be broken into lines.
ENCODED = re.compile(r"M(?=[A-Za-z0-9+/]{39})|30[0-9a-fA-F]{78,}")
# A version number, the first field of every private key, and more bytes than the longest keys in use have.
VERSIONS = (b"\x02\x01\x00", b"\x02\x01\x01")
KEY_BYTES = 1 << 14
LINE = re.compile(r"(?:\r?\n)?([A-Za-z0-9+/]+)")


def _signed_token(text: str) -> bool:
    """The first part decodes to a JSON header that names an algorithm."""
    head = text.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER fields, or None if their lengths do not fill the data."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        fields.append((tag, data[at:at + size]))
        at += size
    return fields


def _base64_end(text: str, start: int) -> int | None:
    """Where base64 data ends by the length that its DER sequence states, or None if no line ends there.

    What follows may look like more data: without padding, nothing else tells a key from the next line.
    """
    head = base64.b64decode(text[start:start + 12])
    more = head[1] & 0x7F if head[1] & 0x80 else 0
    size = 2 + more + int.from_bytes(head[2:2 + more] if more else head[1:2], "big")
    if head[0] != 0x30 or head[2 + more:5 + more] not in VERSIONS or size > KEY_BYTES:
        return None
    left, at = -(-size * 4 // 3), start
    padding = -left % 4
    while left > 0 and (line := LINE.match(text, at, at + left + 3)):
        left, at = left - len(line[1]), line.end()
    if left:
        return None
    return at + len(text[at:at + padding]) - len(text[at:at + padding].lstrip("="))


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every key in DER."""
    at = 0
    while match := ENCODED.search(text, at):
        start, at = match.span()  # a key may begin at a later M of the same run
        end = _base64_end(text, start) if text[start] == "M" else at
        if end and _encoded_key(text[start:end]):
            yield start, end
            at = end


def _encoded_key(text: str) -> bool:
    """One DER sequence whose fields fit exactly and are those of a private key; signatures and public keys are no secrets."""
    text = re.sub(r"\s", "", text)
    try:
        data = bytes.fromhex(text) if text.startswith("30") else base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except ValueError:
        return False
    outer = _fields(data)
    inner = _fields(outer[0][1]) if outer and len(outer) == 1 and outer[0][0] == 0x30 else None
    if not inner or len(inner) < 2 or inner[0] not in ((0x02, b"\0"), (0x02, b"\1")):
        return False
    # After the version: the key itself, an algorithm and the key, or at least five numbers.
    tags = [tag for tag, _ in inner[1:]]
    return tags[0] == 0x04 or tags[:2] == [0x30, 0x04] or (tags[:5] == [0x02] * 5)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every finding, by start and then by kind."""
    found = [(kind, *match.span()) for kind, (pattern, group, least) in PATTERNS.items()
             for match in pattern.finditer(text) if len(match[group]) >= least]
    found += [("signed_token", *match.span()) for match in TOKEN.finditer(text) if _signed_token(match[0])]
    found += [("encoded_key", *span) for span in _encoded_keys(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secrets_in(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Places count code points, and ends are exclusive. Whole texts are searched; a null text is empty.
    Every row gives one row, repeated or not, and other columns are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=["doc_id", "secrets"])
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string"))
    return rows.mapInArrow(search, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")
