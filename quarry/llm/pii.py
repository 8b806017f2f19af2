"""Personal data in whole texts: patterns, and a character tagger that also finds other spellings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sequence import Adam, best_tags, marginals
from quarry.llm.spans import Span, mask_column, span_column
from quarry.llm.texts import ROWS, rows_as_text

KINDS = ["email", "ip", "card", "phone"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Signs and words that stand for @ and for the dots of addresses.
AT = re.compile(r"\s?[\[({]\s?(?:at|@)\s?[\])}]\s?|\sat\s|\s?@\s?", re.IGNORECASE)
DOT = re.compile(r"\s?[\[({]\s?(?:dot|\.)\s?[\])}]\s?|\sdot\s|\s?\.\s?", re.IGNORECASE)
#: Only stretches around these are tagged: no kind of span goes without them.
TRIGGER = re.compile(r"[0-9@]|[\[({]\s?(?:at|dot)\s?[\])}]|\sat\s(?=\S+\sdot\s)|\sdot\s", re.IGNORECASE)
#: Signs in brackets, and numbers with any signs between them.
VEILED = re.compile(r"[\[({]\s?(?:at|dot|@|\.)\s?[\])}]", re.IGNORECASE)
NUMBERS = re.compile(r"[0-9+][0-9 ./_()-]*[0-9]")
#: Other spellings of each kind that the tagger learns: what is replaced in a labelled span, and by what.
SPELLINGS = {
    "email": [{"@": at, ".": dot} for at, dot in ((" at ", " dot "), ("[at]", "[dot]"), (" (at) ", "."), (" [at] ", " [dot] "), (" @ ", "."), ("(at)", "(dot)"))],
    "ip": [{".": dot} for dot in ("[.]", " . ", "(.)", "[dot]", " dot ")],
    "card": [{"-": sign, " ": sign} for sign in (".", "/", "_", " - ")],
    "phone": [{"+": "00", "(": "", ")": ""}, {"+": "00", " ": "/", "-": "/"}, {" ": "/", "-": "/"}, {"+": "00", "-": " "}, {" ": "_", "-": "_"}],
}

WINDOW, STRIDE, MARGIN = 48, 24, 16
EDGE = 3
FIRST_WORD = re.compile(r"\S++\s++")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_valid(kind: str, text: str) -> bool:
    """Whether what was found, in any spelling, can be of its kind at all."""
    digits = _digits(text)
    if kind == "ip":
        parts = DOT.sub(".", text).split(".")
        return len(parts) == 4 and all(p and p == _digits(p) and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return text.startswith(("+", "00")) and 9 <= len(digits) - 2 * text.startswith("00") <= 15
    name, _, host = AT.sub("@", text, count=1).partition("@")
    return bool(name) and LOCAL_PART.issuperset(DOT.sub(".", name)) and HOST.fullmatch(DOT.sub(".", host)) is not None


def _emails(text: str) -> list[Span]:
    """Leftmost non-overlapping addresses, found from each @ outwards, so that long runs cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (host := HOST.match(text, at + 1)):
            found.append(("email", start, host.end()))
            free = host.end()
        at = text.find("@", at + 1)
    return found


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, by kind and start; those that can't be of the kind are dropped."""
    found = _emails(text)
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


def _windows(text: str) -> list[int]:
    """Starts of overlapping windows that cover every trigger with a margin."""
    starts: list[int] = []
    for m in TRIGGER.finditer(text):
        while not starts or starts[-1] + WINDOW < min(len(text), m.start() + MARGIN + 1):
            near = max(0, m.start() - MARGIN)
            starts.append(near if not starts or near > starts[-1] + STRIDE else starts[-1] + STRIDE)
    return starts


def _codes(text: str, start: int) -> np.ndarray:
    """Character classes of one window: digits, capitals, small and other letters, each ASCII sign, and "at" and "dot"; 0 past the end."""
    points = np.frombuffer(text[start : start + WINDOW].encode("utf-32-le", "replace"), np.uint32)
    codes = np.zeros(WINDOW, np.int64)
    codes[: len(points)] = CLASSES[np.minimum(points, 128)]
    for m in SPELLED_OUT.finditer(text, start, start + WINDOW):
        codes[m.start() - start : m.end() - start] = SIGN_WORD
    return codes


def _char_classes() -> np.ndarray:
    signs = iter(range(6, 128))
    kinds = [2 if chr(i).isdigit() else 3 if chr(i).isupper() else 4 if chr(i).islower() else 1 if i < 33 else next(signs) for i in range(128)]
    return np.array([*kinds, 5])


CLASSES = _char_classes()
SPELLED_OUT = re.compile(r"\b(?:at|dot)\b", re.IGNORECASE)
SIGN_WORD = int(CLASSES.max()) + 1


class Tagger:
    """A character-level bidirectional LSTM whose tag scores feed a conditional random field."""

    def __init__(self, size: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        tags, inputs = len(KINDS) + 1, SIGN_WORD + 1
        self.size = size
        self.weights = {"out": rng.normal(0, 0.2, (2 * size, tags)), "out0": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for side in "lr":
            self.weights[f"in_{side}"] = rng.normal(0, 0.3, (inputs, 4 * size))
            self.weights[f"own_{side}"] = rng.normal(0, 0.2, (size, 4 * size))
            self.weights[f"in_{side}"][:, size : 2 * size] += 1  # remember at first

    def _run(self, side: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """States (windows, length, size) of one direction, and what its way back needs."""
        n, own = self.size, self.weights[f"own_{side}"]
        given = self.weights[f"in_{side}"][codes]
        state = cell = np.zeros((len(codes), n))
        states, trail = np.empty((*codes.shape, n)), []
        for t in range(codes.shape[1]):
            z = given[:, t] + state @ own
            gates = 1 / (1 + np.exp(-z[:, : 3 * n]))
            fresh = np.tanh(z[:, 3 * n :])
            before, cell = cell, gates[:, n : 2 * n] * cell + gates[:, :n] * fresh
            bent = np.tanh(cell)
            trail.append((state, before, gates, fresh, bent))
            state = states[:, t] = gates[:, 2 * n :] * bent
        return states, trail

    def _slopes(self, side: str, codes: np.ndarray, trail: list, pull: np.ndarray) -> dict[str, np.ndarray]:
        n, own = self.size, self.weights[f"own_{side}"]
        d_state = d_cell = np.zeros((len(codes), n))
        d_z = np.empty((*codes.shape, 4 * n))
        d_own = np.zeros_like(own)
        for t in range(codes.shape[1] - 1, -1, -1):
            state, before, gates, fresh, bent = trail[t]
            take, keep, show = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            d_state = d_state + pull[:, t]
            d_cell = d_cell + d_state * show * (1 - bent**2)
            d_gates = np.concatenate([d_cell * fresh, d_cell * before, d_state * bent], axis=1) * gates * (1 - gates)
            d_z[:, t] = np.concatenate([d_gates, d_cell * take * (1 - fresh**2)], axis=1)
            d_own += state.T @ d_z[:, t]
            d_state, d_cell = d_z[:, t] @ own.T, d_cell * keep
        ones = np.eye(len(self.weights[f"in_{side}"]))[codes.ravel()]
        return {f"own_{side}": d_own, f"in_{side}": ones.T @ d_z.reshape(-1, 4 * n)}

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        left, trail_l = self._run("l", codes)
        right, trail_r = self._run("r", codes[:, ::-1])
        both = np.concatenate([left, right[:, ::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out0"], both, trail_l, trail_r

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 64, rate: float = 0.03, seed: int = 0) -> Tagger:
        """Maximum likelihood on labelled windows (windows, length)."""
        rng, adam, n = np.random.default_rng(seed), Adam(self.weights, rate), self.size
        for step in range(steps):
            pick = rng.integers(0, len(codes), batch)
            x, y = codes[pick], tags[pick]
            scores, both, trail_l, trail_r = self._scores(x)
            _, likely, moved = marginals(scores, self.weights["moves"])
            gold = np.eye(scores.shape[2])[y]
            pull = (likely - gold) / batch
            moves = moved - np.einsum("btj,btk->jk", gold[:, :-1], gold[:, 1:])
            back = pull @ self.weights["out"].T
            adam.rate = rate * (1 - step / steps)
            adam.step(
                {"out": np.einsum("bti,btj->ij", both, pull), "out0": pull.sum(axis=(0, 1)), "moves": moves / batch}
                | self._slopes("l", x, trail_l, back[:, :, :n]) | self._slopes("r", x[:, ::-1], trail_r, back[:, ::-1, n:])
            )
        return self

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """Tags of each window; 0 is no kind, k is KINDS[k - 1]."""
        return np.concatenate(
            [np.zeros((0, codes.shape[1]), np.int64)]
            + [best_tags(self._scores(codes[a : a + 512])[0], self.weights["moves"]) for a in range(0, len(codes), 512)]
        )


def _respelled(text: str, span: Span) -> tuple[str, Span]:
    """A labelled span in another spelling, which its characters choose, with what stands around it."""
    kind, a, b = span
    forms = SPELLINGS[kind]
    found = re.sub(r"(?<=[0-9])(?=([0-9]{4})+$)", "-", text[a:b]) if kind == "card" and text[a:b].isdigit() else text[a:b]
    changed = found.translate(str.maketrans(forms[crc32(found.encode("utf-8", "replace")) % len(forms)]))
    before = text[max(0, a - WINDOW) : a]
    return before + changed + text[b : b + WINDOW], (kind, len(before), len(before) + len(changed))


def _covered(text: str, spans: list[Span]) -> np.ndarray:
    """For each character, and some after the end: 0, or k if it lies in a span of KINDS[k - 1]."""
    tags = np.zeros(len(text) + WINDOW, np.int64)
    for kind, a, b in spans:
        tags[a:b] = KINDS.index(kind) + 1
    return tags


def _doubtful(text: str, tags: np.ndarray) -> np.ndarray:
    """Which characters outside the labelled spans may belong to personal data in another spelling."""
    found = [m.span() for m in VEILED.finditer(text)]
    found += [m.span() for m in NUMBERS.finditer(text) if any(is_valid(kind, m[0]) for kind in ("ip", "card", "phone"))]
    doubtful = np.zeros(len(tags), bool)
    for a, b in found:
        doubtful[a:b] = not tags[a:b].any()
    return doubtful


def labelled_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows and their tags for training: pattern matches are the labels, and each is there in another spelling too.

    Windows with what may be another spelling already are left out, as no label tells what it is.
    """
    codes, tags = [np.zeros((0, WINDOW), np.int64)], [np.zeros((0, WINDOW), np.int64)]

    def add(text: str, spans: list[Span]) -> None:
        tagged = _covered(text, spans)
        doubtful = _doubtful(text, tagged)
        for start in _windows(text):
            if not doubtful[start : start + WINDOW].any():
                codes.append(_codes(text, start)[None])
                tags.append(tagged[None, start : start + WINDOW])

    for text in texts:
        spans = base_spans(text)
        add(text, spans)
        for span in spans:
            other, (kind, a, b) = _respelled(text, span)
            add(other, [*(s for s in base_spans(other) if s[2] <= a or b <= s[1]), (kind, a, b)])
    return np.concatenate(codes), np.concatenate(tags)


def _whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without white space and stops at its edges, and with all of the words that it cuts."""
    while start < end and (text[start].isspace() or text[start] in ".,;:"):
        start += 1
    while start < end and (text[end - 1].isspace() or text[end - 1] in ".,;:"):
        end -= 1
    if start < end:
        while start and text[start].isalnum() and text[start - 1].isalnum():
            start -= 1
        while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
            end += 1
    return start, end


def _fitted(text: str, kind: str, start: int, end: int) -> Span | None:
    """A tagged span that is valid for its kind, without up to EDGE words before it that were tagged too; None if there is none."""
    for _ in range(EDGE + 1):
        if start < end and is_valid(kind, text[start:end]):
            return kind, start, end
        if not (word := FIRST_WORD.match(text, start, end)):
            return None
        start = word.end()
    return None


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text.

    Windows overlap. Where they disagree, a character takes its tag from the window that has it
    farthest from an edge, so that spans are whole across windows. A span must be valid for its kind.
    """
    starts = [_windows(text) for text in texts]
    codes = [_codes(text, at) for text, own in zip(texts, starts) for at in own]
    tags = iter(tagger.tags(np.stack(codes)) if codes else [])
    depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    found: list[list[Span]] = []
    for text, own in zip(texts, starts):
        chosen: dict[int, tuple[int, int]] = {}
        for start in own:
            for i, (deep, tag) in enumerate(zip(depth.tolist(), next(tags).tolist())):
                if start + i < len(text):
                    chosen[start + i] = max(chosen.get(start + i, (-1, 0)), (deep, tag))
        spans: list[list] = []
        for at in sorted(chosen):
            tag = chosen[at][1]
            if tag and spans and spans[-1][2] == at and spans[-1][0] == KINDS[tag - 1]:
                spans[-1][2] = at + 1
            elif tag:
                spans.append([KINDS[tag - 1], at, at + 1])
        fitted = (_fitted(text, kind, *_whole_words(text, a, b)) for kind, a, b in spans)
        found.append([span for span in dict.fromkeys(fitted) if span])
    return found


def _drawn(windows: np.ndarray, sample: int) -> list[np.ndarray]:
    """At most `sample` different windows without a label, and as many with each kind, lowest hashes first.

    A window is a row of its codes and then its tags.
    """
    windows = np.unique(windows, axis=0)
    windows = windows[np.argsort(_window_hashes(windows), kind="stable")]
    tags = windows[:, WINDOW:]
    return [windows[~tags.any(axis=1)][:sample]] + [windows[(tags == k).any(axis=1)][:sample] for k in range(1, len(KINDS) + 1)]


def _window_hashes(windows: np.ndarray) -> np.ndarray:
    mixed = (windows.astype(np.uint64) * np.random.default_rng(5).integers(1, 2**63, 2 * WINDOW, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _as_windows(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 2 * WINDOW)


def train_tagger(docs: DataFrame, text: str = "text", sample: int = 2000) -> Tagger | None:
    """A tagger trained on the driver from windows of all texts; None if no text has a label.

    Whole texts are labelled where they lie. At most `sample` windows of each kind and as many
    without a label are drawn by their hashes, so that reruns train the same model. Only the
    character classes and tags of these leave the executors. Those of rare kinds are
    repeated, so that each kind has an equal part in training.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, fresh = np.zeros((0, 2 * WINDOW), np.uint8), []
        for batch in batches:
            for some in batched(rows_as_text(batch.column(0)), ROWS):
                fresh.append(np.concatenate(labelled_windows(list(some)), axis=1).astype(np.uint8))
                if sum(map(len, fresh)) > 10 * sample:
                    kept, fresh = np.concatenate(_drawn(np.concatenate([kept, *fresh]), sample)), []
        kept = np.unique(np.concatenate(_drawn(np.concatenate([kept, *fresh]), sample)), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in kept], pa.binary())], ["window"])

    def draw_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 2 * WINDOW), np.uint8)
        for batch in batches:
            kept = np.concatenate(_drawn(np.concatenate([kept, _as_windows(batch.column(0).to_pylist())]), sample))
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in np.unique(kept, axis=0)], pa.binary())], ["window"])

    drawn = docs.select(F.col(text)).mapInArrow(draw, "window binary").repartition(8, "window").mapInArrow(draw_again, "window binary")
    groups = [g for g in _drawn(_as_windows([bytes(r.window) for r in drawn.collect()]), sample) if len(g)]
    most = max(map(len, groups), default=0)
    windows = np.concatenate([np.zeros((0, 2 * WINDOW)), *(np.resize(g, (most, 2 * WINDOW)) for g in groups)]).astype(np.int64)
    if not windows[:, WINDOW:].any():
        return None
    return Tagger().fit(windows[:, :WINDOW], windows[:, WINDOW:])


def scanner(tagger: Tagger | None):
    """A scan for `spans`: pattern matches as base, and valid tagged spans that touch none of them as added."""

    def scan(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        base = [base_spans(text) for text in texts]
        more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
        known = (_covered(text, own) if new else None for text, own, new in zip(texts, base, more))
        return [(own, [s for s in new if not at[s[1] : s[2]].any()]) for own, new, at in zip(base, more, known)]

    return scan


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, added) per row: spans of kinds email, ip, card and phone.

    `base` holds pattern matches, `added` what only the character tagger found. The tagger is
    trained from a bounded sample of all labels in `docs` (see `train_tagger`); without any label,
    nothing is added. Every row of `docs` gives one row, also when its key repeats or is null.
    A null text is empty and has no spans.
    """
    found = docs.select(F.col(key).alias("key"), span_column(F.col(text), scanner(train_tagger(docs, text))).alias("found"))
    return found.select(F.col("key").alias(key), "found.base", "found.added")


def mask_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with all personal data in `text` replaced by its kind in brackets; all rows and columns stay."""
    return docs.withColumn(text, F.coalesce(mask_column(F.col(text), scanner(train_tagger(docs, text))), F.col(text)))
