"""License scan: find short license notices in whole texts, small edits included.

A notice that may differ in k characters is split into k + 1 seeds. Whatever
the k edits are, one seed stays as it is, so an exact search for all seeds (one
Aho-Corasick pass over the text) finds every place that can match. The regex
library's bounded-error matching then checks those places alone and gives the
span and its number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from adcredit.llm.common import slices

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
TO_WORDS = bytes((b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32) for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A phrase in lower-case words, the label it stands for, and the edits it may have."""

    phrase: str
    label: str
    edits: int = 0
    base: bool = False


NOTICES = (
    Notice("gnu general public license", "gpl", 2, base=True),
    Notice("apache license", "apache", 1, base=True),
    Notice("cc by", "cc-by", 0, base=True),
    Notice("mit license", "mit", 1, base=True),
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 4),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 4),
)


#: Names too short for an edit: another letter makes another word, as in "bad license".
NAMES = frozenset("gnu mit bsd cc".split())


@dataclass(frozen=True)
class Match:
    """A notice found in a text: its first word, its words, and the edits between them and the phrase."""

    notice: Notice
    first_word: int
    text: str
    edits: int


class Scanner:
    """Searches texts for notices; built once for each Python worker."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = notices

    def __getstate__(self) -> dict:
        return {"notices": self.notices}

    @cached_property
    def seeds(self) -> ahocorasick.Automaton:
        """Seed to its notices, each with the seed's end in the phrase; spaces around the phrase belong to it."""
        found: dict[str, list[tuple[int, int]]] = {}
        for n, notice in enumerate(self.notices):
            phrase, parts = f" {notice.phrase} ", notice.edits + 1
            cuts = [len(phrase) * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                found.setdefault(phrase[start:end], []).append((n, end))
        automaton = ahocorasick.Automaton()
        for seed, places in found.items():
            automaton.add_word(seed, places)
        automaton.make_automaton()
        return automaton

    @cached_property
    def patterns(self) -> list[regex.Pattern]:
        return [regex.compile(rf"(?<= )(?:{regex.escape(n.phrase)}){{e<={n.edits}}}(?= )", regex.BESTMATCH) for n in self.notices]

    def scan(self, text: str | None) -> tuple[int, list[Match]]:
        """The number of words of a whole text, and its notices in the order of their places.

        Every exact place of a phrase is reported. An edited one is left out if
        it overlaps an exact or better match of the same label.
        """
        words = (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "
        exact, rough = set(), set()
        for last, places in self.seeds.iter(line):
            for n, end in places:
                start = last + 2 - end
                phrase = self.notices[n].phrase
                if start > 0 and line.startswith(phrase, start) and line[start - 1] == " " == line[start + len(phrase)]:
                    exact.add((start, start + len(phrase), 0, n))
                elif self.notices[n].edits:
                    rough.add((start, n))
        spans = sorted(exact)
        edited = set()
        for start, n in rough:
            notice, room = self.notices[n], self.notices[n].edits
            low, high = max(0, start - room - 1), start + len(notice.phrase) + room + 1
            names = NAMES.intersection(notice.phrase.split())
            if (found := self.patterns[n].search(line, low, high)) and names.issubset(found[0].split()):
                edited.add((found.start(), found.end(), sum(found.fuzzy_counts), n))
        for span in sorted(edited, key=lambda s: (s[2], s)):
            label = self.notices[span[3]].label
            if not any(span[0] < e and s < span[1] and self.notices[n].label == label for s, e, _, n in spans):
                spans.append(span)
        matches, word, at = [], 0, 1
        for start, end, edits, n in sorted(spans):
            word, at = word + line.count(" ", at, start), start
            matches.append(Match(self.notices[n], word, line[start:end], edits))
        return len(words), matches


FOUND = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("text", pa.string()), ("edits", pa.int64()), ("score", pa.float64()), ("base", pa.bool_())])
)


def scan_licenses(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """doc_id, n_words and the notices found in every whole text of ``documents`` (doc_id, text).

    A notice has its label, first word (from 0), matched text, edits, score
    (the share of the phrase that is unchanged) and whether it is an exact place
    of a base phrase. Null and empty texts have no words and no notices. Repeated rows
    have one result each.
    """
    scanner = Scanner(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, found = [], []
            for text in batch.column("text").to_pylist():
                n, matches = scanner.scan(text)
                counts.append(n)
                found.append(
                    [
                        {
                            "label": m.notice.label,
                            "first_word": m.first_word,
                            "text": m.text,
                            "edits": m.edits,
                            "score": 1 - m.edits / len(m.notice.phrase),
                            "base": m.notice.base and not m.edits,
                        }
                        for m in matches
                    ]
                )
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, FOUND)], names=["doc_id", "n_words", "notices"])

    notice_type = "struct<label:string,first_word:long,text:string,edits:long,score:double,base:boolean>"
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words long, notices array<{notice_type}>")
