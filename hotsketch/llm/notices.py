"""Short licence notices in running text, also misspelled ones.

A notice of n characters may differ from its wording by one edit in every ten.
Cut into one piece more than it has edits, at least one piece of it must stand
unchanged, so an Aho-Corasick automaton over all pieces names every place worth a
look.  There the regex library matches the wording with bounded errors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hotsketch.llm.texts import map_texts

#: Words are runs of digits, letters and characters outside ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(b if chr(b).isdigit() or b >= 128 else b | 32 if chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """Lower-case words of a notice and the label of its licence.

    ``exact`` lists the words that tell it from other licences; a misspelled
    notice must still hold them."""

    label: str
    words: str
    exact: tuple[str, ...] = ()


#: Wordings by which authors put a text under a licence.
NOTICES = (
    Notice("mit", "under the mit license", ("mit",)),
    Notice("mit", "permission is hereby granted free of charge"),
    Notice("apache-2", "apache license version 2", ("2",)),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc0", "cc0 1 0 universal", ("cc0",)),
    Notice("gpl-2", "gnu general public license version 2", ("2",)),
    Notice("gpl-3", "gnu general public license version 3", ("3",)),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl-2", "mozilla public license version 2", ("2",)),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("isc", "use copy modify and or distribute this software"),
    Notice("unlicense", "free and unencumbered software"),
)


@dataclass(frozen=True)
class Match:
    """Where a notice stands: its first word, the word after its last, and its edits."""

    notice: Notice
    first: int
    end: int
    edits: int


def normal_words(text: str) -> list[str]:
    """The words of a text with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass").split(" ")


@dataclass
class NoticeFinder:
    """Searches texts for all notices at once."""

    notices: Sequence[Notice] = NOTICES
    characters_per_edit: int = 10
    seeds: ahocorasick.Automaton = field(init=False, repr=False)
    patterns: list = field(init=False, repr=False)

    def __post_init__(self) -> None:
        pieces: dict[str, list[tuple[int, int]]] = {}
        self.patterns = []
        for number, notice in enumerate(self.notices):
            size, edits = len(notice.words), self.edits(notice)
            wording = rf"(?<![^ ])(?:{regex.escape(notice.words, literal_spaces=True)}){{e<={edits}}}(?![^ ])"
            # The second form finds the fewest edits, but would skip places before the best one.
            self.patterns.append((regex.compile(wording), regex.compile(f"(?b){wording}")))
            cuts = [size * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(notice.words[start:end], []).append((number, start))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.seeds.add_word(piece, (len(piece), uses))
        self.seeds.make_automaton()

    def __reduce__(self):
        return NoticeFinder, (self.notices, self.characters_per_edit)

    def edits(self, notice: Notice) -> int:
        return len(notice.words) // self.characters_per_edit

    def find(self, words: list[str]) -> list[Match]:
        """All notices in a text, by place.  Exact ones are all listed; a misspelled
        one is listed if it doesn't overlap an exact place of the same notice."""
        text = " ".join(words)
        starts: dict[int, set[int]] = {}
        for last, (length, uses) in self.seeds.iter(text):
            for number, offset in uses:
                starts.setdefault(number, set()).add(last + 1 - length - offset)
        spans = [span for number, at in starts.items() for span in self.verified(text, number, sorted(at))]
        spans.sort(key=lambda s: (s[1], s[2], s[0]))
        found, word, seen = [], 0, 0
        for number, start, end, edits in spans:
            word, seen = word + text.count(" ", seen, start), start
            found.append(Match(self.notices[number], word, word + 1 + text.count(" ", start, end), edits))
        return found

    def verified(self, text: str, number: int, starts: list[int]) -> list[tuple[int, int, int, int]]:
        """``(notice, start, end, edits)`` of real matches near the places where the
        seeds put the start of a notice."""
        notice, edits = self.notices[number], self.edits(self.notices[number])
        size = len(notice.words)
        exact = [
            s for s in starts
            if s >= 0 and text.startswith(notice.words, s) and text[s - 1 : s] in ("", " ") and text[s + size : s + size + 1] in ("", " ")
        ]
        spans = [(number, s, s + size, 0) for s in exact]
        if not edits:
            return spans
        windows: list[list[int]] = []
        blocked = iter([*exact, len(text) + 2 * size])
        taken, following = -2 * size, next(blocked)
        for s in starts:
            while following <= s:
                taken, following = following, next(blocked)
            low, high = max(0, s - edits, taken + size), min(s + size + edits, following, len(text))
            if high - low < size - edits:
                continue
            if windows and low <= windows[-1][1]:
                windows[-1][1] = max(high, windows[-1][1])
            else:
                windows.append([low, high])
        near, nearest = self.patterns[number]
        for low, high in windows:
            for rough in near.finditer(text, low, high):
                match = nearest.search(text, rough.start(), rough.end())
                if set(notice.exact) <= set(match.group().split(" ")):
                    spans.append((number, match.start(), match.end(), sum(match.fuzzy_counts)))
        return spans


SCHEMA = "n_words long, matches array<struct<label:string,words:string,first_word:long,start:long,end:long,edits:long>>, score double"


def find_notices(docs: DataFrame, finder: NoticeFinder | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licence notices of every document.

    Returns ``doc_id``, ``n_words``, ``matches`` by place (label, wording, first
    word, start and end in code points of the text, edits) and ``score``, how close
    the best match comes to its wording (1 exact, 0 none).  Null texts are empty.
    Every row gives one row, repeated ones too, and other columns are not read.
    """
    finder = finder or NoticeFinder()

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        counts, matches, scores = [], [], []
        for value in texts.to_pylist():
            words = [w for w in normal_words(value) if w]
            found = finder.find(words)
            at = [m.span() for m in WORD.finditer(value)] if found else []
            counts.append(len(words))
            matches.append([
                {"label": m.notice.label, "words": m.notice.words, "first_word": m.first, "start": at[m.first][0], "end": at[m.end - 1][1], "edits": m.edits}
                for m in found
            ])
            scores.append(max((1 - m.edits / len(m.notice.words) for m in found), default=0.0))
        kind = pa.struct([("label", pa.string()), ("words", pa.string()), *[(c, pa.int64()) for c in ("first_word", "start", "end", "edits")]])
        return {"n_words": pa.array(counts, pa.int64()), "matches": pa.array(matches, pa.list_(kind)), "score": pa.array(scores, pa.float64())}

    return map_texts(docs, doc_id, text, compute, SCHEMA)
