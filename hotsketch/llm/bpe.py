"""Byte-level byte-pair encoding and its exact inverse.

The tokenizers library merges the bytes.  Text is first cut where no token can
reach across: before each run of white space.  Equal pieces get equal ids, so
each distinct piece is merged once per worker and looked up afterwards; on
prose that is several times faster than encoding whole texts.

Byte-level vocabularies write every byte as one printable character.  Decoding
reverses that table, so any sequence of ids gives back its exact bytes, also
when a token holds only a part of a character.
"""

from __future__ import annotations

import base64
import functools
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from hotsketch.llm.texts import flat_bytes, map_texts

#: Unicode white space, as the split pattern of byte-level vocabularies means it.
SPACE = "[\t-\r \x85\xa0  -     　]"
TWO_SPACES = re.compile(SPACE + SPACE)
PIECE = re.compile(f"{SPACE}*[^{SPACE[1:]}+|{SPACE}+")
#: The split pattern of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters of the Latin script; each run of them is one unit of the split pattern.
LATIN = "[A-Za-zÀ-ÖØ-öø-ɏ]+"
WORD, WORD_AND_MARK = re.compile(f" ?{LATIN}"), re.compile(f"({LATIN})([^\\s\\w'])")
#: Pieces kept per worker, and the longest piece worth keeping.
CACHED_PIECES = 300_000
CACHED_LENGTH = 64


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 characters for
    themselves, the other bytes for the characters from U+0100 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def merge_parts(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes ``token``: what is left when every merge
    of a lower rank has been applied to its bytes."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        i = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def _from_ranks(vocabulary: bytes):
    from tokenizers import Tokenizer, models, pre_tokenizers

    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
    table = byte_characters()
    written = {t: "".join(table[b] for b in t) for t in ranks}
    merges = [tuple(written[p] for p in merge_parts(t, ranks)) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    tokenizer = Tokenizer(models.BPE({written[t]: r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class _Pieces(dict):
    """Ids, as little-endian 32-bit integers, by piece of text.

    At most two generations of ``CACHED_PIECES`` are kept: pieces that were
    looked up in the newer one stay when the older one goes.
    """

    def __init__(self, merge, lead: str):
        self.merge, self.lead, self.older = merge, lead, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            word = WORD_AND_MARK.fullmatch(piece)
            if word:
                ids = self[word[1]] + self.merge(word[2])
            else:
                ids = self.merge(piece if piece.startswith("\n") else self.lead + piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class _Engine:
    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode()) if vocabulary[:1] == b"{" else _from_ranks(vocabulary)
        self.tokenizer.encode_special_tokens = True
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.added = set(self.tokenizer.get_added_tokens_decoder())
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.token_sizes = np.array([len(t) for t in self.token_bytes], np.int64)
        self._whole = None
        self.alphabet = {b: ord(c) for b, c in enumerate(byte_characters())}
        self.first, self.later = _Pieces(self.merge, ""), _Pieces(self.merge, " ")

    def whole(self, text: str) -> np.ndarray:
        if self._whole is None:
            import tiktoken

            ranks = {t: i for i, t in enumerate(self.token_bytes) if i not in self.added}
            self._whole = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return self._whole.encode_to_numpy(text, disallowed_special=()).astype("<u4")

    def merge(self, text: str) -> bytes:
        """A run of letters is one unit of the split pattern and needs no splitting."""
        if WORD.fullmatch(text):
            ids = [t.id for t in self.tokenizer.model.tokenize(text.encode().decode("latin-1").translate(self.alphabet))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


@functools.lru_cache(maxsize=4)
def _engine(vocabulary: bytes) -> _Engine:
    return _Engine(vocabulary)


class ByteBPE:
    """A byte-level vocabulary that can be sent to executors.

    ``path`` is a rank file (base64 token and rank per line) or a tokenizers
    JSON file.  Only the file's content travels; each worker builds the
    tokenizer once.  Special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.vocabulary = file.read()
        if self.vocabulary[:1] == b"{":
            json.loads(self.vocabulary)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        engine = _engine(self.vocabulary)
        if TWO_SPACES.search(text):
            return b"".join(map(engine.first.__getitem__, PIECE.findall(text)))
        # Single white space everywhere: a plain split finds the same pieces faster.
        first, *rest = text.replace("\n", " \n").split(" ")
        return (engine.first[first] if first else b"") + b"".join(map(engine.later.__getitem__, rest))

    def encode_whole(self, text: str) -> np.ndarray:
        """The same ids, merged by the tiktoken library: faster where neither
        offsets nor the pieces are needed."""
        return _engine(self.vocabulary).whole(text)

    def decode(self, ids) -> bytes:
        """The exact bytes that the ids stand for."""
        return b"".join(map(_engine(self.vocabulary).token_bytes.__getitem__, ids))

    def token_sizes(self) -> np.ndarray:
        """Bytes in each token, by id."""
        return _engine(self.vocabulary).token_sizes


def lists(values: np.ndarray, at: np.ndarray) -> pa.ListArray:
    """A list column from its flat values and the offsets between its lists."""
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, pa.int32()))


def encode_texts(docs: DataFrame, codec: ByteBPE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids and character offsets of every text.

    Returns ``doc_id``, ``ids`` and ``starts``: for each token the position, in
    code points, of the character that holds its first byte.  Tokens inside one
    character share its position.  A null or empty text has empty arrays;
    repeated rows stay repeated.
    """

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        encoded = [codec.encode(t) for t in texts.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), "<u4")
        at = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded], dtype=np.int64)])
        flat, begins = flat_bytes(texts)
        sizes = codec.token_sizes()[ids]
        first_byte = np.cumsum(sizes) - sizes
        character = np.cumsum((flat & 0xC0) != 0x80, dtype=np.int64) - 1
        before = np.concatenate([[0], character + 1])[begins[:-1]]
        starts = character[first_byte] - np.repeat(before, np.diff(at))
        return {"ids": lists(ids, at), "starts": lists(starts, at)}

    return map_texts(docs, doc_id, text, compute, "ids array<int>, starts array<int>")


def decode_ids(codec: ByteBPE, ids: str):
    """A binary column: the bytes that a column of id arrays stands for.  Null
    gives empty bytes.  The bytes of cut texts need not be valid UTF-8."""

    @arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        flat, at = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0))])
        return pa.array([codec.decode(flat[a:b].tolist()) for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())

    return decode(F.col(ids))
