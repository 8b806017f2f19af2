"""Labelled spans of a text as columns: scanning, digests and masking."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.texts import ROWS, rows_as_text

#: A span is (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]

SPANS = "array<struct<kind string, start int, stop int>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))


#: Takes some whole texts and gives (base, added) spans for each.
Scan = Callable[[list[str]], Iterable[tuple[Iterable[Span], Iterable[Span]]]]


def span_column(text: Column, scan: Scan) -> Column:
    """A struct (base, added) of span arrays from `scan`. A null text is empty."""

    def of_rows(texts: pa.Array) -> pa.Array:
        base, added = [], []
        for some in batched(rows_as_text(texts), ROWS):
            for found in scan(list(some)):
                for column, spans in zip((base, added), found):
                    column.append([{"kind": k, "start": a, "stop": b} for k, a, b in spans])
        return pa.StructArray.from_arrays([pa.array(base, _SPANS), pa.array(added, _SPANS)], ["base", "added"])

    of_rows.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, f"base {SPANS}, added {SPANS}")(text)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def listed(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")


def in_order(spans: Column, kinds: list[str], by_kind_first: bool) -> Column:
    """Spans sorted by start and kind, or by kind and start; kinds rank as in `kinds`, others follow by name."""
    rank = lambda s: F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, kinds)), s.kind), F.lit(0)), F.lit(len(kinds) + 1))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            *([rank(s).alias("a"), s.start.alias("b")] if by_kind_first else [s.start.alias("a"), rank(s).alias("b")]),
            s.kind.alias("kind"), s.start.alias("start"), s.stop.alias("stop"),
        ),
    )
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.stop.alias("stop")))


def mask(text: str, spans: Iterable[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2], s[0])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, stop)
    return "".join(out) + text[at:]


def mask_column(text: Column, scan: Scan) -> Column:
    """The text with all of its spans masked; null where there are none, so that clean texts don't travel back."""

    def of_rows(texts: pa.Array) -> pa.Array:
        out: list[str | None] = []
        for some in map(list, batched(rows_as_text(texts), ROWS)):
            for text, (base, added) in zip(some, scan(some)):
                spans = [*base, *added]
                out.append(mask(text, spans) if spans else None)
        return pa.array(out, pa.string())

    of_rows.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "string")(text)
