"""Finding secrets in texts, also where they are encoded.

A text is scanned as it is. Then what looks encoded in it (percent-encoding,
\\u escapes, base64, and gzip or zlib data inside base64) is decoded into layers,
which are scanned likewise and may hold further layers. Every find is reported
at the code points of the original text that it came from; finds in compressed
data, at the base64 that holds the data.

Secrets are ASCII, so decoded bytes are read as Latin-1: each byte is a character
with its own place, and bytes that are no text do no harm. Compressed data can be
far larger than the text around it. It passes through all its layers in pieces, and
each layer keeps only what the next piece may continue.
"""

from __future__ import annotations

import base64
import copy
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}")
# whatever may become an escape is made of these characters
ESCAPES = re.compile(r"[%\\][%\\u0-9A-Fa-f]+")
DIGITS = frozenset("0123456789ABCDEFabcdef")
# base64 may be wrapped, and its lines indented
WRAPPED = r"(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)"
BASE64 = re.compile(
    r"[A-Za-z0-9+/_-](?<![A-Za-z0-9+/_-]{2})"
    # the group holds the whole word, so that no shorter part of it is tried
    rf"(?:[A-Za-z0-9+/_-]{{15,}}{WRAPPED}*|(?=([A-Za-z0-9+/_-]*))\1(?:{WRAPPED}+|\Z))"
)
BASE64_GOES_ON = re.compile(rf"[A-Za-z0-9+/_-]*{WRAPPED}*")
LINE_BREAK = re.compile(r"\r?\n[ \t]*")
LEAST_BASE64 = 16  # holds the shortest secret
COMPRESSED = re.compile(rb"\x1f\x8b|\x78[\x01\x5e\x9c\xda]")
READ_BYTES, PIECE_BYTES = 1 << 14, 1 << 18  # of compressed data, and of its text
CONTEXT = 64  # more than any secret needs to be recognised
END = "\0"  # ends every text; part of no secret and no encoding

Span = tuple[str, int, int]
Places = Callable[[int, int], tuple[int, int]]
Steps = Iterator[Iterator]


def plain_secrets(text: str) -> list[Span]:
    """Secrets of each kind written plainly in ``text``."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def resolved(escapes: str) -> Iterator[tuple[str, int, int]]:
    """Characters that ``escapes`` stands for, with where each came from.

    An escaped character may complete another escape, as in %2541 or %4%31. That
    one is resolved at once, so that even a long chain takes a single pass.
    """
    chars, starts = [], []
    for i, char in enumerate(escapes):
        chars.append(char)
        starts.append(i)
        while char in DIGITS:
            if chars[-3:-2] == ["%"] and chars[-2] in DIGITS:
                size, digits = 3, chars[-2:]
            elif chars[-6:-4] == ["\\", "u"] and DIGITS.issuperset(chars[-4:]):
                size, digits = 6, chars[-4:]
            else:
                break
            char = chr(int("".join(digits), 16))
            chars[-size:] = [char]
            del starts[len(starts) - size + 1 :]
    yield from zip(chars, starts, [*starts[1:], len(escapes)])


def unescaped(text: str) -> tuple[str, Places]:
    """``text`` with each escape (%41 or \\u0041) as one character, and where a
    span of the result came from."""
    out, at, escapes, longer = [], 0, [], [0]
    for m in ESCAPES.finditer(text):
        if not ESCAPE.search(m[0]):
            continue
        for char, start, end in resolved(m[0]):
            if end - start > 1:
                start, end = start + m.start(), end + m.start()
                out += text[at:start], char
                escapes.append(start - longer[-1])
                longer.append(longer[-1] + end - start - 1)
                at = end
    outer = lambda i: i + longer[bisect_left(escapes, i)]
    return "".join(out) + text[at:], lambda start, end: (outer(start), outer(end))


class Layer:
    """A text to be scanned with all that is encoded in it.

    It is fed whole, or in pieces if all its finds get one place anyway. The last
    piece ends with ``END``. ``places`` leads from a span to one of ``outer``.

    Layers can be nested deeper than Python's stack, so methods that feed others
    are generators of the steps to take first, which ``run`` takes.
    """

    def __init__(self, found: set[Span], outer: Layer | None = None, places: Places | None = None) -> None:
        self.found, self.outer, self.places = found, outer, places
        self.context = self.held = ""
        self.opening: str | None = None  # the first piece, while it is being read
        self.decoded: Layer | None = None  # this text without its escapes
        self.base64: Base64 | None = None  # goes on in the next piece

    def feed(self, piece: str) -> Steps:
        text = self.held + piece
        self.held = ""
        if not text.endswith(END):
            text = self._hold_back(text)
        yield self.unwrap(text)
        text = self.context + text
        for kind, start, end in plain_secrets(text):
            layer = self
            while layer.outer is not None:
                start, end = layer.places(start, end)
                layer = layer.outer
            self.found.add((kind, start, end))
        self.context = "" if text.endswith(END) else re.sub("  +", " ", text)[-CONTEXT:]

    def _hold_back(self, text: str) -> str:
        """``text`` without an escape or line break at its end that may go on."""
        ends = len(text.rstrip(" \t\r\n")), text.find("%", -2), text.find("\\", -5)
        end = min(e for e in ends if e >= 0)
        # of long white space, the beginning tells enough
        self.held = text[end : end + CONTEXT]
        return text[:end]

    def unwrap(self, text: str) -> Steps:
        """Feeds what is encoded in the next piece to layers of its own."""
        if self.decoded is not None or (("%" in text or "\\u" in text) and ESCAPE.search(text)):
            inner, places = unescaped(text)
            if self.decoded is None:
                # up to here both texts are the same
                self.decoded = copy.deepcopy(self, {id(self.found): self.found, id(self.outer): self.outer})
                self.decoded.outer, self.decoded.places, self.decoded.opening = self, places, None
            yield self.decoded.feed(inner)
        at = 0
        if self.base64 is not None:
            at = BASE64_GOES_ON.match(text).end()
            yield self.base64.feed(text[:at], at < len(text))
            if at == len(text):
                return
            self.base64 = None
        for m in BASE64.finditer(text, at):
            ended = m.end() < len(text)
            if ended and len(m[0]) < LEAST_BASE64:
                continue
            encoded = Base64(self, m.start(), m[0])
            if not ended:
                self.base64 = encoded
            yield encoded.feed(m[0], ended)


class Base64:
    """Base64 in a layer. Characters that stand before it may look like a part of
    it, so it is read from each of its first four characters on."""

    def __init__(self, layer: Layer, start: int, text: str) -> None:
        breaks, longer = [], [0]
        for m in LINE_BREAK.finditer(text):
            breaks.append(m.start() - longer[-1])
            longer.append(longer[-1] + len(m[0]))
        outer = lambda i: start + i + longer[bisect_right(breaks, i)]
        self.readings = [
            Reading(layer, skip, lambda a, b, skip=skip: (outer(skip + a * 4 // 3), outer(skip + (b * 4 - 1) // 3) + 1))
            for skip in range(4)
        ]

    def feed(self, text: str, ended: bool) -> Steps:
        text = LINE_BREAK.sub("", text).replace("-", "+").replace("_", "/")
        for reading in self.readings:
            yield reading.feed(text, ended)


class Reading:
    """The bytes in base64 from its character ``skip`` on, as text and as
    compressed data wherever some may begin."""

    def __init__(self, layer: Layer, skip: int, places: Places) -> None:
        self.text, self.skip = Layer(layer.found, layer, places), skip
        self.rest, self.before = "", b""
        self.streams: list[Compressed] = []

    def feed(self, chars: str, ended: bool) -> Steps:
        skip = min(self.skip, len(chars))
        self.skip -= skip
        chars = self.rest + chars[skip:]
        over = len(chars) % 4
        size = len(chars) if ended and over > 1 else len(chars) - over
        self.rest = chars[size:]
        data = base64.b64decode(chars[:size] + "=" * (-size % 4))
        yield self.text.feed(data.decode("latin-1") + END * ended)
        for stream in self.streams:
            yield stream.feed(memoryview(data), ended)
        self.streams = [stream for stream in self.streams if stream.open]
        data, at = self.before + data, 0
        self.before = data[-1:]
        while m := COMPRESSED.search(data, at):
            whole = m.start(), len(data)
            stream = Compressed(Layer(self.text.found, self.text, lambda start, end, whole=whole: whole))
            yield stream.feed(memoryview(data)[m.start() :], ended)
            at = m.start() + max(1, stream.read)
            if stream.open:
                self.streams.append(stream)


class Compressed:
    """Gzip or zlib data, whose text goes to ``layer`` piece by piece."""

    def __init__(self, layer: Layer) -> None:
        self.layer, self.inflater = layer, zlib.decompressobj(47)
        self.open, self.begun = True, False
        self.read = 0  # bytes up to the end of the last complete member

    def feed(self, data: memoryview, ended: bool) -> Steps:
        for start in range(0, len(data), READ_BYTES):
            part = data[start : start + READ_BYTES]
            end, full = start + len(part), True
            while self.open and (part or full):
                try:
                    piece = self.inflater.decompress(part, PIECE_BYTES).decode("latin-1")
                except zlib.error:
                    self.open = False
                    break
                part, full = self.inflater.unconsumed_tail, len(piece) == PIECE_BYTES
                if self.inflater.eof:
                    # gzip data may have several members
                    part, full = self.inflater.unused_data, False
                    self.read, self.inflater = end - len(part), zlib.decompressobj(31)
                if piece:
                    yield self._pass_on(piece)
        if ended or not self.open:
            self.open = False
            yield self.layer.feed(END)

    def _pass_on(self, piece: str) -> Steps:
        if not self.begun:
            self.begun, outer = True, self.layer.outer
            while outer is not None:
                if outer.opening == piece:
                    # data that holds itself would never end
                    self.open = False
                    return
                outer = outer.outer
            self.layer.opening = piece
        yield self.layer.feed(piece)
        self.layer.opening = None


def run(steps: Steps) -> None:
    """Takes ``steps``, each after the steps that it asks for."""
    stack = [steps]
    while stack:
        first = next(stack[-1], None)
        if first is None:
            stack.pop()
        else:
            stack.append(first)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Plain secrets of ``text``, and all secrets including those in its
    layers, each sorted by start and then kind."""
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])
    plain = sorted(plain_secrets(text), key=order)
    found = set(plain)
    run(Layer(found).unwrap(text + END))
    return plain, sorted(found, key=order)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text has no secrets; repeated rows are scanned each. Returns ``doc_id,
    n_assign, n_access, n_hex`` (plain secrets by kind), ``base_sha256`` (digest
    of the plain spans), ``spans`` (all spans as ``kind:start:end``, comma-joined,
    in code points with exclusive end). An empty table gives an empty one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                plain, found = find_secrets(text.as_py())
                kinds = [span[0] for span in plain]
                digest = hashlib.sha256(_joined(plain).encode()).hexdigest()
                rows.append((doc_id, *(kinds.count(k) for k in KINDS), digest, _joined(found)))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(scan, schema)
