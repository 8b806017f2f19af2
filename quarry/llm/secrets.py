"""Secrets in whole texts, also behind nested URL, Unicode, base64 and compressed layers."""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.spans import Span, mask_column, span_column

KINDS = ["assign", "access", "hex"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")  # a maximal run is the leftmost match of [0-9a-f]+
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Runs of URL and of Unicode escapes, by the sign that starts them.
ESCAPES = {"%": re.compile(r"(?:%[0-9A-Fa-f]{2})+"), "\\u": re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")}
#: A run of base64, also over several lines; one that is short must go on in the next line.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{16}|[A-Za-z0-9+/_-]++\r?\n)[A-Za-z0-9+/_-]++(?:\r?\n[\t\x20]*+[A-Za-z0-9+/_-]++)*+={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+=*")
MIXED = re.compile(r"[A-Za-z0-9+/_-][A-Z0-9+/_-]|[0-9]")
#: Secrets and encoded runs are ASCII. Bytes without so many ASCII characters in a row, of one or two bytes each, hold none.
PLAIN, WIDE = re.compile(rb"[\t\n\r\x20-\x7E]{16}"), re.compile(rb"(?:[\t\n\r\x20-\x7E]\0){15}")
#: How gzip and zlib data start.
PACKED = re.compile(rb"\x1F\x8B\x08|\x78[\x01\x5E\x9C\xDA]")
#: Compressed data are unpacked and scanned so many bytes at a time.
UNPACKED = 16 << 20
#: So many bytes at the end of such a part are scanned again with the next one, and more if an encoded run may go on there.
AGAIN = 4096
#: No encoded run goes on over one of these; spaces that indent a line don't end it.
BREAK = re.compile(rb"[^A-Za-z0-9+/_=%\\\s-]|(?<=\S)\x20")


class Layer(NamedTuple):
    """A decoded text. `place` tells where a part of it, by start and stop, lies in the text that it was decoded from."""

    text: str
    place: Callable[[int, int], tuple[int, int]]


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind; those that are too short are dropped."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _texts(data: bytes) -> Iterator[tuple[str, int]]:
    """(text, bytes of a character) for each way to read ASCII characters in `data`, whatever lies between them."""
    if PLAIN.search(data):
        yield data.decode("latin-1"), 1
    if WIDE.search(data):
        yield data.decode("utf-16-le", "replace"), 2
        yield data.decode("utf-16-be", "replace"), 2


def _unpacked(data: bytes, start: int) -> Iterator[tuple[bytes, int]]:
    """(part, end of the data read for it) of what is compressed from `start` on, over all members.

    Parts overlap, so that each secret and each encoded run is whole in one of them.
    """
    part, left, unpack = b"", memoryview(data)[start:], zlib.decompressobj(wbits=47)
    while True:
        try:
            more = unpack.decompress(left, UNPACKED)
        except zlib.error:
            break
        part += more
        left = unpack.unused_data.lstrip(b"\0") if unpack.eof else unpack.unconsumed_tail
        if unpack.eof and PACKED.match(left):
            unpack = zlib.decompressobj(wbits=47)
        elif unpack.eof or not more and not left:
            break
        if len(part) >= UNPACKED:
            again = len(part) - AGAIN
            while again > 0 and not BREAK.search(part, again, again + AGAIN):
                again -= AGAIN
            if again > 0:
                yield part, len(data) - len(left)
                part = part[again:]
    yield part, len(data) - len(left)


def _from_base64(run: re.Match) -> Iterator[Layer]:
    """Texts in a run of base64, plain or compressed. They may start after any character, as a path can stand before them."""
    lines = [m.span() for m in LINE.finditer(run.string, *run.span())]
    body = "".join(run.string[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) < 16 or not MIXED.search(body):
        return
    ends = list(accumulate(b - a for a, b in lines))

    def lines_of(skipped: int, first: int, end: int) -> tuple[int, int]:
        """The lines that hold some decoded bytes."""
        i, j = bisect_right(ends, skipped + first * 4 // 3), bisect_right(ends, skipped + (end * 4 - 1) // 3)
        return lines[i][0], lines[min(j, len(lines) - 1)][1]

    for skipped in range(4):
        size = len(body) - skipped
        data = binascii.a2b_base64(body[skipped : len(body) - (size % 4 == 1)] + "=" * (-size % 4 % 3))
        for text, wide in _texts(data):
            yield Layer(text, lambda a, b, skipped=skipped, wide=wide: lines_of(skipped, a * wide, b * wide))
        at = 0
        while packed := PACKED.search(data, at):
            at = packed.end()
            for part, end in _unpacked(data, packed.start()):
                for text, _ in _texts(part):
                    yield Layer(text, lambda a, b, place=lines_of(skipped, packed.start(), end): place)
                if part:
                    at = max(at, end)


def _unescaped(text: str, escape: re.Pattern) -> Layer:
    """A whole text with its URL or Unicode escapes decoded. What comes from a run of escapes lies at the whole run."""
    out: list[str] = []
    begins, runs = [0], [(0, 0)]  # where each piece begins, where it comes from, and the length of its run of escapes
    size = at = 0
    for m in escape.finditer(text):
        if m[0][0] == "%":
            piece = bytes.fromhex(m[0].replace("%", "")).decode(errors="replace")
        else:
            piece = bytes.fromhex(m[0].replace("\\u", "")).decode("utf-16-be", errors="replace")
        out += [text[at : m.start()], piece]
        size += m.start() - at
        begins += [size, size + len(piece)]
        runs += [(m.start(), m.end() - m.start()), (m.end(), 0)]
        size, at = size + len(piece), m.end()
    out.append(text[at:])

    def place(first: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(begins, first) - 1, bisect_right(begins, end - 1) - 1
        (a, run), (b, last_run) = runs[i], runs[j]
        return a if run else a + first - begins[i], b + (last_run or end - begins[j])

    return Layer("".join(out), place)


def inner_layers(text: str) -> Iterator[Layer]:
    """What one decoding step finds in a text."""
    for sign, escape in ESCAPES.items():
        if sign in text and escape.search(text):
            yield _unescaped(text, escape)
    for m in BASE64.finditer(text):
        yield from _from_base64(m)


class _Open:
    """A text whose layers are being searched; `found` holds the spans known so far, in order."""

    def __init__(self, layer: Layer, digest: bytes, depth: int):
        self.digest, self.place = digest, layer.place
        self.found = dict.fromkeys(base_spans(layer.text))
        self.layers = inner_layers(layer.text)
        self.top = depth  # the outermost text that this one leads back to


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode(errors="replace"))


def _all_spans(text: str) -> Iterable[Span]:
    """Secrets of a text and of all layers in it, where they lie in the text.

    Equal layers are searched once, and what they hold is reported at each of their places. A
    layer that equals one around it ends there; what was found without it is not reused elsewhere.
    """
    known: dict[bytes, list[Span]] = {}
    chain = [_Open(Layer(text, lambda start, stop: (start, stop)), _digest(text), 0)]
    depths = {chain[0].digest: 0}
    while True:
        here = chain[-1]
        if layer := next(here.layers, None):
            digest = _digest(layer.text)
            if digest in known:
                here.found |= dict.fromkeys((kind, *layer.place(a, b)) for kind, a, b in known[digest])
            elif digest in depths:
                here.top = min(here.top, depths[digest])
            else:
                depths[digest] = len(chain)
                chain.append(_Open(layer, digest, len(chain)))
            continue
        chain.pop()
        del depths[here.digest]
        if not chain:
            return here.found
        if here.top >= len(chain):
            known[here.digest] = list(here.found)
        chain[-1].top = min(chain[-1].top, here.top)
        chain[-1].found |= dict.fromkeys((kind, *here.place(a, b)) for kind, a, b in here.found)


class Reported:
    """Spans of one kind, without those inside others: both starts and ends rise."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Take in a span; False if one that is already here covers it."""
        before = bisect_right(self.starts, start)
        if before and self.ends[before - 1] >= end:
            return False
        first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[first : last] = [start]
        self.ends[first : last] = [end]
        return True


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """(base, added): secrets of the text itself, and those of its decoded layers.

    Every layer is unwrapped until nothing new comes out. A secret in a layer is reported where its
    encoded characters lie in `text`, at each place if it occurs more than once; behind base64 or
    compression, that is all of the encoded run's lines that hold it. A secret that lies inside an already reported span of its kind adds nothing.
    """
    base = base_spans(text)
    added: list[Span] = []
    reported: dict[str, Reported] = defaultdict(Reported)
    for kind, a, b in base:
        reported[kind].add(a, b)
    for kind, a, b in _all_spans(text):
        if reported[kind].add(a, b):
            added.append((kind, a, b))
    return base, added


def scan_all(texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
    return map(scan, texts)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, added) per row: spans of kinds assign, access and hex (see `scan`).

    Every row of `docs` gives one row, also when its key repeats or is null. A null text is
    empty and has no spans.
    """
    found = docs.select(F.col(key).alias("key"), span_column(F.col(text), scan_all).alias("found"))
    return found.select(F.col("key").alias(key), "found.base", "found.added")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every secret in `text` replaced by its kind in brackets; all rows and columns stay."""
    return docs.withColumn(text, F.coalesce(mask_column(F.col(text), scan_all), F.col(text)))
