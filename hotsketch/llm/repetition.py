"""Repetition rules: how much of a text lies in word sequences and lines that it
says more than once.

Rolling hashes of several window lengths are compared within each text.  Short
windows catch repeated phrases, long ones repeated passages; a character counts
once however many repeated windows cover it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hotsketch.llm.texts import flat_bytes, map_texts, segment_sums
from hotsketch.llm.words import STEP, covered_by_repeats, find_words, mix, prefix_hashes, span_hashes

#: Largest share of word characters inside repeated windows, by window length in words.
#: The first copy counts as well, so these are twice the usual limits for later copies
#: alone.  Longer windows have lower limits, all of them at most the 30 % of words in
#: 8-word windows that any text may repeat; otherwise that rule would decide alone.
WINDOW_LIMITS = {5: 0.30, 6: 0.28, 8: 0.24, 10: 0.20}
#: Largest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def repeat_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts that ``repetition`` returns, one value per text."""
    flat, at = flat_bytes(texts)
    words, prefix, docs = find_words(flat, at), prefix_hashes(flat), len(at) - 1
    points = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80, dtype=np.int64)])
    size = points[words.end] - points[words.start]
    hashes = span_hashes(prefix, words.start, words.end)

    def per_doc(weights: np.ndarray) -> np.ndarray:
        return np.bincount(words.doc, weights=weights, minlength=docs).astype(np.int64)

    out = {"n_words": np.bincount(words.doc, minlength=docs), "word_chars": per_doc(size)}
    out["n_symbols"] = segment_sums(SYMBOLS[flat], at)

    cuts = np.flatnonzero(flat == 10)
    begin = np.sort(np.concatenate([at[:-1], cuts + 1]))
    line_doc = np.repeat(np.arange(docs), segment_sums(flat == 10, at) + 1)
    end = np.maximum(begin, np.minimum(np.append(begin[1:] - 1, len(flat)), at[1:][line_doc]))
    last = np.append(line_doc[1:] != line_doc[:-1], True)[: len(begin)]
    end[last] = at[1:][line_doc[last]]
    in_line = np.searchsorted(words.start, np.stack([begin, end]))
    spoken = in_line[1] > in_line[0]
    begin, end, line_doc, in_line = begin[spoken], end[spoken], line_doc[spoken], in_line[:, spoken]
    key = mix(span_hashes(prefix, begin, end) + line_doc.astype(np.uint64) * STEP)
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(line_doc[again], minlength=docs)
    so_far = np.concatenate([[0], np.cumsum(size)])
    line_chars = (so_far[in_line[1]] - so_far[in_line[0]])[again]
    out["dup_line_chars"] = np.bincount(line_doc[again], weights=line_chars, minlength=docs).astype(np.int64)

    for n in WINDOW_LIMITS:
        covered = covered_by_repeats(hashes, words.doc, n)
        if n == 8:
            out["n_repeat_words"] = per_doc(covered)
        out[f"repeat_chars_{n}"] = per_doc(size * covered)
    return out


def repetition(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Repetition counts of every text and whether to keep it.

    Returns ``doc_id``; ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in 8-word windows found twice or more);
    ``base_failed`` (under 20 words, or more than 30 % of them repeated), and
    ``kept``: neither that nor over a limit for windows or lines.  The shares
    behind the verdict follow.  A null or empty text has zeros and isn't kept;
    repeated rows are judged alike.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        s = repeat_statistics(texts)
        chars = np.maximum(s["word_chars"], 1)
        failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
        over = s["dup_line_chars"] / chars > LINE_LIMIT
        for n, limit in WINDOW_LIMITS.items():
            over |= s[f"repeat_chars_{n}"] / chars > limit
        counts = {c: pa.array(s[c], pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
        shares = {f"repeat_share_{n}": pa.array(s[f"repeat_chars_{n}"] / chars) for n in WINDOW_LIMITS}
        verdict = {"base_failed": pa.array(failed), "kept": pa.array(~(failed | over))}
        return counts | verdict | shares | {"dup_line_share": pa.array(s["dup_line_chars"] / chars)}

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
    schema += "".join(f"repeat_share_{n} double, " for n in WINDOW_LIMITS) + "dup_line_share double"
    return map_texts(docs, doc_id, text, compute, schema)
