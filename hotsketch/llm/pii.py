"""Personal data found by expanding anchors.

One pass of an Aho-Corasick automaton finds what personal data cannot be
without: at-signs, plus signs, digits, the schemes of links and words that
announce an account number.  From each anchor a small parser works outwards to
the boundaries of one kind of span and checks what it holds.  Text without
anchors costs only the pass.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hotsketch.llm.texts import map_texts

#: Kinds of spans, in the order in which spans at one position are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = tuple(form for word in ("iban", "account", "acct", "passport", "konto", "compte", "cuenta") for form in (word, word.title(), word.upper()))

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile("[0-9]+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile("[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"[ :#.]{0,3}(?:(?:no|nr|number)[ :#.]{1,3})?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,19})(?![A-Za-z0-9])")
LOGIN = re.compile(r"([^\s/@:]+:[^\s/@]+)@")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def iban(code: str) -> bool:
    """Whether an international account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def expand_email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else None


def expand_ip(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = ADDRESS.match(text, at)
    if not found:
        return at, DIGITS.match(text, at).end(), False
    return at, found.end(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found[0].split("."))


def expand_card(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = CARD.match(text, at)
    if not found:
        return at, at + 1, False
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 12 <= len(digits) <= 19 and luhn(digits)


def expand_phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return (at, found.end(), 9 <= sum(map(len, DIGITS.findall(found[0]))) <= 15) if found else None


def expand_account(text: str, end: int, free: int) -> tuple[int, int, bool] | None:
    found = ACCOUNT.match(text, end)
    if not found:
        return None
    code = found[1].replace(" ", "")
    return found.start(1), found.end(1), not code[0].isalpha() or iban(code)


def expand_login(text: str, end: int, free: int) -> tuple[int, int, bool] | None:
    found = LOGIN.match(text, end)
    return (found.start(1), found.end(1), True) if found else None


#: For each anchor, the parsers that start from it; True: after the anchor, False: at it.
PARSERS: dict[str, tuple[tuple[str, Callable, bool], ...]] = {
    "@": (("email", expand_email, False),),
    "+": (("phone", expand_phone, False),),
    **{d: (("ip", expand_ip, False), ("card", expand_card, False)) for d in "0123456789"},
    **{cue: (("account", expand_account, True),) for cue in CUES},
    **{scheme: (("login", expand_login, True),) for scheme in SCHEMES},
}


@functools.cache
def anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for anchor in PARSERS:
        automaton.add_word(anchor, anchor)
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every span, in code points, by start and kind.

    Spans of one kind don't overlap: after a span, or a candidate that failed
    its check, the next one starts behind it.
    """
    free, found = dict.fromkeys(KINDS, 0), []
    for last, anchor in anchors().iter(text):
        for kind, expand, after in PARSERS[anchor]:
            at = last + 1 if after else last
            if at >= free[kind]:
                span = expand(text, at, free[kind])
                if span:
                    free[kind] = span[1]
                    if span[2]:
                        found.append((kind, span[0], span[1]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points; end exclusive)
    of every text.  A null or empty text has no spans."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return {"spans": pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t)] for t in texts.to_pylist()], kind)}

    return map_texts(docs, doc_id, text, compute, "spans array<struct<kind:string,start:int,end:int>>")


def mask_spans(text: str) -> str:
    """The text with each span replaced by its kind in brackets; spans that
    overlap become one, named for the first."""
    out, done, until = [], 0, 0
    for kind, start, end in find_spans(text):
        if start >= until:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = until = max(until, end)
    return "".join(out) + text[done:]


def masked(text: str) -> Column:
    """A text column with personal data masked; null stays null."""

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([t if t is None else mask_spans(t) for t in texts.to_pylist()], pa.string())

    return mask(F.col(text))
