"""Finding secrets, also inside encoded text.

Three patterns find credentials in plain text.  They also look below the
surface: pieces that are percent-encoded, written in Unicode escapes, in
base64, or compressed and then encoded are unwrapped, scanned, and searched for
further pieces, until no new layer appears.  A layer that was seen before is
not opened again, so texts that decode to each other end too.  A secret found
below the surface is reported where its outermost piece stands in the document,
because that is the text to remove.

A null text counts as empty.  Repeated rows get the same spans.  Positions
count code points, ends are exclusive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from classlake.llm.rows import each, read, with_measures

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_DIGITS = frozenset("0123456789abcdef")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

#: Largest size of one unwrapped layer.  Larger ones are read in overlapping parts of this size.
PART_BYTES = 1_000_000
OVERLAP_BYTES = 10_000
#: How much of a layer tells what it is.
HEAD_BYTES = 1_000

# Both take whole words and look at each character once, however long a word is.
PERCENT = re.compile(r"(?<![!-~])[!-~]*?%[0-9A-Fa-f]{2}[!-~]*+")
ESCAPES = re.compile(r"(?<![!-~])[!-~]*?\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})[!-~]*+")
ONE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
# Base64 goes on over line ends, also over escaped ones in quoted strings.
WRAP = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t>]*")
# Prose holds long words too; encoded data of this length has digits or capitals inside.
BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{{1,15}}+{WRAP.pattern})?+"
                    r"(?=[A-Za-z+/_-]*[0-9]|[a-z0-9+/_-]+[A-Z]|[A-Z0-9+/_-]+[a-z][a-z0-9+/_-]*[A-Z])"
                    rf"[A-Za-z0-9+/_-]{{16,}}+(?:{WRAP.pattern}[A-Za-z0-9+/_-]++)*+={{0,2}}")
#: Characters that belong to base64 but also glue it to the text around it, as in a URL's path.
GLUE = re.compile(r"[+/_-]")
#: Text inside other bytes.  All patterns here match ASCII only; the shortest secret has 12 characters.
ASCII_TEXT = re.compile(rb"[\t\n\r -~]{12,}")
GZIP = re.compile(rb"\x1f\x8b\x08")
LONG_WORD = re.compile(r"[A-Za-z0-9+/_-]{16}")


class Found(NamedTuple):
    kind: str
    start: int
    end: int


def plain_secrets(text: str) -> list[Found]:
    """What the three patterns find in the text itself, by start, then kind."""
    found = [Found("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [Found("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [Found("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=order)


def order(found: Found) -> tuple[int, int, int]:
    return found.start, KINDS.index(found.kind), found.end


def readable(data: bytes) -> str | None:
    """The bytes as text, if they are UTF-8 and hold hardly any control characters."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    odd = sum(c < " " and c not in "\t\n\r" for c in text)
    return text if text and odd * 20 <= len(text) else None


def is_packed(head: bytes) -> bool:
    """Whether data that begins like this is gzip or zlib data."""
    if head[:2] != b"\x1f\x8b" and not (head[:1] == b"\x78" and len(head) > 1 and (head[0] * 256 + head[1]) % 31 == 0):
        return False
    try:
        zlib.decompressobj(wbits=47).decompress(head[:HEAD_BYTES], HEAD_BYTES)
    except zlib.error:
        return False
    return True


def unpacked(parts: Iterator[bytes]) -> Iterator[bytes]:
    """The contents of compressed data that comes in parts, in parts of bounded size, as far as the data is sound."""
    for data in parts:
        unpacker = zlib.decompressobj(wbits=47)
        while not unpacker.eof:
            try:
                part = unpacker.decompress(data, PART_BYTES)
            except zlib.error:
                return
            if part:
                yield part
            data = unpacker.unconsumed_tail
            if not part and not data and not (data := next(parts, b"")):
                return
        return


def inflated(data: bytes, start: int = 0) -> Iterator[str]:
    """The text inside gzip or zlib data from ``start``, in parts that overlap; nothing if it isn't such data.

    What comes out compressed is unpacked again, layer by layer, unless a layer
    begins like one before it.  Of archives and other contents that aren't text
    as a whole, the readable stretches are given.
    """
    head, parts, seen = data[start:start + HEAD_BYTES], iter([data[start:]]), set()
    if not is_packed(head):
        return
    while is_packed(head) and head not in seen:
        seen.add(head)
        parts = unpacked(parts)
        first = b""
        while len(first) < HEAD_BYTES and (more := next(parts, b"")):
            first += more
        head, parts = first[:HEAD_BYTES], chain([first], parts)
    kept = b""
    for part in parts:
        kept = kept[-OVERLAP_BYTES:] + part
        if text := readable(kept.decode(errors="ignore").encode()) if kept.count(0) == 0 else None:
            yield text
            continue
        for packed in GZIP.finditer(kept):
            if packed.start():
                yield from inflated(kept, packed.start())
        yield from (m[0].decode() for m in ASCII_TEXT.finditer(kept))


def bytes_of(letters: str) -> bytes:
    """The bytes that base64 letters stand for; a single letter left over at the end has none."""
    return base64.b64decode(letters[:len(letters) - (len(letters) % 4 == 1)] + "=" * (-len(letters) % 4))


def from_base64(piece: str) -> Iterator[tuple[int, int, str]]:
    """Texts inside a base64 piece, with the part of the piece that each comes from.

    Where data begins is not always visible: words of a path or the lines of a
    list may stand before it.  If the piece doesn't make sense as a whole, it is
    read from each of its first four letters, which covers every beginning.
    """
    gaps = [(0, 0), *(m.span() for m in WRAP.finditer(piece))]
    parts = [piece[end:start] for (_, end), (start, _) in zip(gaps, [*gaps[1:], (len(piece), 0)])]
    lines = list(zip(accumulate(map(len, parts[:-1]), initial=0), (end for _, end in gaps)))
    letters = "".join(parts).rstrip("=")
    plain = letters.translate({45: "+", 95: "/"})
    if text := readable(bytes_of(plain)):
        yield 0, len(piece), text
        return
    begins = sorted({0, *(m.end() for m in GLUE.finditer(letters)), *(line for line, _ in lines)})

    def span(first: int, last: int) -> tuple[int, int]:
        """Letters first to last, extended to where words or lines begin and end, as a place in the piece."""
        first = begins[bisect_right(begins, first) - 1]
        after = GLUE.search(letters, last)
        line, place = lines[bisect_right(lines, (first, len(piece))) - 1]
        if not after:
            return place + first - line, len(piece)
        end_line, end_place = lines[bisect_right(lines, (after.start() - 1, len(piece))) - 1]
        return place + first - line, end_place + after.start() - end_line

    for skipped in range(min(4, len(letters))):
        data = bytes_of(plain[skipped:])
        packed = {m.start() for m in GZIP.finditer(data)}
        packed.update((begin - skipped) // 4 * 3 for begin in begins if begin % 4 == skipped)
        for start in sorted(packed):
            for text in inflated(data, start):
                yield *span(skipped + start * 4 // 3, len(letters)), text
        for m in ASCII_TEXT.finditer(data):
            yield *span(skipped + m.start() * 4 // 3, skipped - (-m.end() * 4 // 3)), m[0].decode()


def from_percent(piece: str) -> Iterator[str]:
    data = re.sub(rb"%([0-9A-Fa-f]{2})", lambda m: bytes([int(m[1], 16)]), piece.encode())
    yield from inflated(data)
    yield data.decode(errors="replace")


def from_escapes(piece: str) -> Iterator[str]:
    text = ONE_ESCAPE.sub(lambda m: chr(int(m[1] or m[2], 16)), piece)
    yield text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def layers(text: str) -> Iterator[tuple[int, int, str]]:
    """Encoded pieces of the text with what they unwrap to."""
    if "%" in text:
        for m in PERCENT.finditer(text):
            yield from ((*m.span(), inner) for inner in from_percent(m[0]))
    if "\\" in text:
        for m in ESCAPES.finditer(text):
            yield from ((*m.span(), inner) for inner in from_escapes(m[0]))
    if LONG_WORD.search(text):
        for m in BASE64.finditer(text):
            yield from ((m.start() + start, m.start() + end, inner) for start, end, inner in from_base64(m[0]))


def hidden_secrets(text: str) -> list[Found]:
    """Secrets in layers below the text, at the position of the outermost encoded piece."""
    found, work = set(), deque((start, end, inner) for start, end, inner in layers(text))
    seen = {hashlib.sha256(text.encode()).digest()}
    while work:
        start, end, inner = work.popleft()
        mark = hashlib.sha256(f"{start}:{end}:{inner}".encode()).digest()
        if mark in seen:
            continue
        seen.add(mark)
        found.update(Found(secret.kind, start, end) for secret in plain_secrets(inner))
        work.extend((start, end, deeper) for _, _, deeper in layers(inner))
    return sorted(found, key=order)


def joined(spans: list[Found]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


FIELDS = {**{f"n_{kind}": "long" for kind in KINDS}, "base_sha256": "string", "spans": "string", "n_hidden": "long"}


def with_secrets(docs: DataFrame, into: str, carry: list[str], text: str = "text") -> DataFrame:
    """Columns ``carry`` and a struct ``into``: counts and digest of the plain secrets, all spans, hidden ones."""
    def measure(value: str | None) -> tuple:
        plain = plain_secrets(value or "")
        hidden = [span for span in hidden_secrets(value or "") if span not in plain]
        return (*[sum(span.kind == kind for span in plain) for kind in KINDS],
                hashlib.sha256(joined(plain).encode()).hexdigest(),
                joined(sorted(plain + hidden, key=order)), len(hidden))

    return with_measures(docs, into, FIELDS, lambda: each(measure), carry, text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, in plain sight and inside encoded text."""
    return with_secrets(read(spark, data_dir, "documents"), "found", ["doc_id"]).select("doc_id", "found.*")
