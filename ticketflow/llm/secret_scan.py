"""Secrets in texts: pattern matches, and encoded keys and tokens confirmed by their structure.

Kinds found by pattern: ``assign`` (a password, secret, token or API key given a value), ``access``
(access key ids) and ``hex`` (long hexadecimal runs). Kinds reported only after decoding: ``key``, a
private key in base64 or hex whose nested lengths and fields parse (PKCS #1, PKCS #8, SEC 1 or
OpenSSH), and ``jwt``, a signed token whose header names its algorithm and whose claims are JSON.

A null or empty text has no secrets. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ANY_CASE_HEX = re.compile(r"[0-9A-Fa-f]{24,}")
#: A line break with the next line's indent, or a break escaped as in JSON.
BREAK = r"(?:\r?\n[\x20\t]*|(?:\\+r)?\\+n)"
ENCODED = re.compile(rf"""(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]{{40,}}={{0,2}}(?:{BREAK}[A-Za-z0-9+/_-]+={{0,2}}(?![^\r\n"'\\]))*""")
ENCODED_LINE = re.compile(rf"{BREAK}?([A-Za-z0-9+/_-]+={{0,2}})")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
KINDS = ("assign", "access", "hex", "key", "jwt")
BASE_KINDS = KINDS[:3]


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER values that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            more = size & 0x7F
            if not 0 < more <= 4 or at + more > len(data):
                return None
            size = int.from_bytes(data[at : at + more], "big")
            at += more
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key, by the lengths and kinds of its nested fields."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data) and 0 < int.from_bytes(data[at : at + 4], "big") < 100
    outer = _der_items(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    fields = _der_items(outer[0][1])
    if not fields or fields[0][0] != 2 or fields[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in fields]
    if tags[1:3] == [0x30, 4]:  # PKCS #8: algorithm, key
        algorithm = _der_items(fields[1][1])
        return bool(algorithm) and algorithm[0][0] == 6
    return tags[1:] == [2] * 8 or fields[0][1] == b"\1" and tags[1:2] == [4]  # PKCS #1; SEC 1


def _decoded(text: str) -> bytes:
    text = text.translate({10: None, 13: None, 45: "+", 95: "/", 61: None})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _encoded_keys(block: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key in lines of base64; its first bytes tell on which line it ends."""
    lines = [m.span(1) for m in ENCODED_LINE.finditer(block)]
    after = 0
    for i, (start, end) in enumerate(lines):
        if i < after or end - start < 40:
            continue
        head = _decoded(block[start : start + 8])
        if head[:1] == b"\x30":
            more = head[1] & 0x7F if head[1] & 0x80 else 0
            size = 2 + more + int.from_bytes(head[2 : 2 + more], "big") if more else 2 + head[1]
            wanted = -(-4 * size // 3)
        elif head == b"openss":
            wanted = len(block)
        else:
            continue
        text, last = [], i
        while last < len(lines) and wanted > 0:
            text.append(block[slice(*lines[last])].rstrip("="))
            wanted -= len(text[-1])
            last += 1
        if (wanted == 0 or head == b"openss") and is_private_key(_decoded("".join(text))):
            yield start, lines[last - 1][1]
            after = last


def is_signed_token(text: str) -> bool:
    """Whether the first two parts decode to a header with an algorithm and to claims."""
    parts = text.split(".")
    try:
        header, claims = (json.loads(_decoded(p)) for p in parts[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of each secret, in that order."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    for m in HEX.finditer(text):
        spans.append((m.start(), 2, m.end()))
    for m in [*HEX.finditer(text), *ANY_CASE_HEX.finditer(text)]:
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0])):
            spans.append((m.start(), 3, m.end()))
    for m in ENCODED.finditer(text):
        spans += [(m.start() + start, 3, m.start() + end) for start, end in _encoded_keys(m[0])]
    if "eyJ" in text:
        spans += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    return sorted(set(spans))


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            spans = find_secrets(text)
            base = [s for s in spans if s[1] < len(BASE_KINDS)]
            counts = [sum(s[1] == k for s in base) for k in range(len(BASE_KINDS))]
            rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
        yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan(text: Column) -> Column:
    """A struct per text: counts by pattern kind, checksum of the pattern spans, and all spans as text."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _scan(batches)

    return pandas_udf(run, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")(text)
