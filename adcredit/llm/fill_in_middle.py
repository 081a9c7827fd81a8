"""Fill-in-the-middle: texts cut into prefix, middle and suffix, and reordered so that a model learns to fill the gap.

A text is kept as a list of independent zstandard frames, each with its number of
units (a run of letters A-Z, or any other character) and of characters. A cut
decompresses only the frame that it falls in; all other frames are moved as they
are. Reading a text takes its frames one at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from adcredit.llm.common import slices

FRAME_BYTES = 1 << 15
UNIT = re.compile(rb"(?<![A-Za-z])[A-Za-z]|[^A-Za-z\x80-\xBF]")
TAGS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: Order of the parts in the output, each behind its tag.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PLAIN = "plain"
CONTINUED, LETTER, OTHER = range(3)
KIND = np.full(256, OTHER, np.uint8)
KIND[0x80:0xC0] = CONTINUED
KIND[[*range(65, 91), *range(97, 123)]] = LETTER
FRAMES = pa.list_(pa.struct({"units": pa.int64(), "chars": pa.int64(), "data": pa.binary()}))


class Frame(NamedTuple):
    units: int
    chars: int
    data: bytes


class Framer:
    """Packs texts (as UTF-8) into frames, cuts them at a unit and reads them back."""

    def __init__(self) -> None:
        self.pack, self.unpack = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress

    def _frame(self, raw: bytes) -> Frame:
        return Frame(len(_unit_starts(raw)), int(np.count_nonzero(KIND[np.frombuffer(raw, np.uint8)])), self.pack(raw))

    def frames(self, raw: bytes, size: int = FRAME_BYTES) -> list[Frame]:
        """``raw`` in frames of about ``size`` bytes, each starting with a unit; none if it is empty."""
        frames, start = [], 0
        while start < len(raw):
            following = UNIT.search(raw, start + size)
            end = following.start() if following else len(raw)
            frames.append(self._frame(raw[start:end]))
            start = end
        return frames

    def cut(self, frames: list[Frame], unit: int) -> tuple[list[Frame], list[Frame]]:
        """The frames of the first ``unit`` units, and those of the rest."""
        ends = np.cumsum([frame.units for frame in frames])
        at = int(np.searchsorted(ends, unit, side="right"))
        inside = unit - (int(ends[at - 1]) if at else 0)
        if not inside:
            return frames[:at], frames[at:]
        raw = self.unpack(frames[at].data)
        place = int(_unit_starts(raw)[inside])
        return [*frames[:at], self._frame(raw[:place])], [self._frame(raw[place:]), *frames[at + 1 :]]

    def read(self, frames: list[Frame]) -> Iterator[bytes]:
        for frame in frames:
            yield self.unpack(frame.data)

    def restore(self, frames: list[Frame], form: str) -> list[Frame]:
        """The frames of the original text, from those of an output and its form."""
        if form == PLAIN:
            return frames
        parts: dict[str, list[Frame]] = {}
        due = iter(FORMS[form])
        for frame in frames:
            # Tags have frames of their own, and no text with a tag in it is ever cut.
            if frame.chars == 3 and self.unpack(frame.data) in TAGS.values():
                part = parts.setdefault(next(due), [])
            else:
                part.append(frame)
        return [*parts["prefix"], *parts["middle"], *parts["suffix"]]


def _unit_starts(raw: bytes) -> np.ndarray:
    """Where the units of ``raw`` start, which itself starts with one."""
    kind = KIND[np.frombuffer(raw, np.uint8)]
    letter = kind == LETTER
    letter[1:] &= kind[:-1] != LETTER
    return np.flatnonzero(letter | (kind == OTHER))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Each whole text of ``documents`` (doc_id, text) reordered for ``percent`` of them.

    Returns doc_id, n (units), form, prefix_chars, middle_chars and frames (the
    output). Of the reordered texts, ``suffix_first`` percent have form spm,
    the others psm. A text that is empty or holds one of the TAGS stays plain;
    prefix_chars and middle_chars are null then. A null text is empty. Both
    cuts and the form follow from ``seed`` and doc_id, so rows repeat alike.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        framer = Framer()
        tags = {part: framer.frames(tag) for part, tag in TAGS.items()}

        def one(doc_id: int | None, raw: bytes) -> tuple:
            frames = framer.frames(raw)
            n = sum(frame.units for frame in frames)
            first, second, whether, which = draws(doc_id, seed)
            if not raw or whether % 100 >= percent or any(tag in raw for tag in TAGS.values()):
                return n, PLAIN, None, None, frames
            start, end = sorted((first % (n + 1), second % (n + 1)))
            rest, suffix = framer.cut(frames, end)
            prefix, middle = framer.cut(rest, start)
            parts, form = {"prefix": prefix, "middle": middle, "suffix": suffix}, "spm" if which % 100 < suffix_first else "psm"
            output = [frame for part in FORMS[form] for frame in (*tags[part], *parts[part])]
            return n, form, sum(f.chars for f in prefix), sum(f.chars for f in middle), output

        for batch in slices(batches):
            ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.binary())
            rows = [one(doc_id, raw or b"") for doc_id, raw in zip(ids.to_pylist(), texts.to_pylist(), strict=True)]
            n, form, before, middle, frames = zip(*rows, strict=True)
            frames = pa.array([[frame._asdict() for frame in some] for some in frames], FRAMES)
            columns = [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()), pa.array(middle, pa.int64()), frames]
            yield pa.record_batch(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, frames array<struct<units: long, chars: long, data: binary>>"
    return documents.select("doc_id", "text").mapInArrow(transform, columns)


def _with_column(outputs: DataFrame, added: str, make) -> DataFrame:
    """``outputs`` with what ``make`` (framer, frames, form) gives for each row in place of frames."""
    kept = [name for name in outputs.columns if name != "frames"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        framer = Framer()
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                rows = zip(part.column("frames").to_pylist(), part.column("form").to_pylist(), strict=True)
                made = [make(framer, [Frame(**frame) for frame in frames], form) for frames, form in rows]
                columns = [pa.array(column, pa.string()) for column in zip(*made, strict=True)]
                yield pa.record_batch([*(part.column(name) for name in kept), *columns], names=[*kept, *added.split()])

    fields = [f"`{name}` {outputs.schema[name].dataType.simpleString()}" for name in kept]
    return outputs.mapInArrow(each, ", ".join([*fields, *(f"{name} string" for name in added.split())]))


def output_texts(outputs: DataFrame) -> DataFrame:
    """What fill_in_middle returns, with the output as ``text`` and the ``original`` restored from it in place of frames."""

    def texts(framer: Framer, frames: list[Frame], form: str) -> tuple[str, ...]:
        return tuple(b"".join(framer.read(some)).decode("utf-8", "replace") for some in (frames, framer.restore(frames, form)))

    return _with_column(outputs, "text original", texts)


def output_digests(outputs: DataFrame) -> DataFrame:
    """What fill_in_middle returns, with the SHA-256 of the output and of the text restored from it in place of frames."""

    def digests(framer: Framer, frames: list[Frame], form: str) -> tuple[str, ...]:
        made = []
        for some in (frames, framer.restore(frames, form)):
            digest = hashlib.sha256()
            for block in framer.read(some):
                digest.update(block)
            made.append(digest.hexdigest())
        return tuple(made)

    return _with_column(outputs, "output_sha256 restored_sha256", digests)
