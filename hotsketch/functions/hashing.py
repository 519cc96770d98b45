"""Hash column expressions that run inside Spark's generated code.

The sketch needs the standard 32-bit MurmurHash3 (x86 variant) of a key's
UTF-8 bytes with a per-row seed, so that bucket columns are reproducible
across engines and runs.  Spark's own ``hash`` fixes the seed and treats
trailing bytes differently, so the algorithm is written here as plain column
arithmetic: 32-bit words are held in 64-bit longs and masked after every
step, and multipliers are given as signed 32-bit values so that no product
overflows a long (ANSI mode rejects overflow).

Hashing costs a few microseconds per key, so callers hash *distinct* keys and
join the result back rather than hashing every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = 0xFFFFFFFF

# MurmurHash3 x86-32 constants (block multipliers, block addend, finaliser
# multipliers), as published with the algorithm.
_C1 = 0xCC9E2D51
_C2 = 0x1B873593
_N = 0xE6546B64
_F1 = 0x85EBCA6B
_F2 = 0xC2B2AE35


def _signed32(v: int) -> int:
    return v - (1 << 32) if v >= (1 << 31) else v


def _let(value: Column, body) -> Column:
    """Bind ``value`` once and use it several times inside ``body``."""
    return F.transform(F.array(value), body)[0]


def _mul32(x: Column, m: int) -> Column:
    return (x * F.lit(_signed32(m)).cast("long")).bitwiseAND(F.lit(_MASK))


def _rotl32(x: Column, r: int) -> Column:
    return F.shiftleft(x, r).bitwiseOR(F.shiftrightunsigned(x, 32 - r)).bitwiseAND(F.lit(_MASK))


def _scramble(k: Column) -> Column:
    return _let(_mul32(k, _C1), lambda a: _mul32(_rotl32(a, 15), _C2))


def _le_word(hex8: Column) -> Column:
    """Little-endian 32-bit value of eight hex digits (four bytes)."""
    swapped = F.concat(
        F.substring(hex8, 7, 2), F.substring(hex8, 5, 2), F.substring(hex8, 3, 2), F.substring(hex8, 1, 2)
    )
    return F.conv(swapped, 16, 10).cast("long")


def _fmix(h: Column) -> Column:
    step1 = _let(h, lambda x: _mul32(x.bitwiseXOR(F.shiftrightunsigned(x, 16)), _F1))
    step2 = _let(step1, lambda x: _mul32(x.bitwiseXOR(F.shiftrightunsigned(x, 13)), _F2))
    return _let(step2, lambda x: x.bitwiseXOR(F.shiftrightunsigned(x, 16)))


def murmur3_32(key: Column, seed: Column | int) -> Column:
    """Signed 32-bit MurmurHash3 x86-32 of the UTF-8 bytes of ``key``.

    ``seed`` may be a literal or a column (for example the sketch row).
    A null key gives null.
    """
    seed_col = (F.lit(seed) if isinstance(seed, int) else seed).cast("long").bitwiseAND(F.lit(_MASK))

    def with_hex(hx: Column) -> Column:
        n_bytes = (F.length(hx) / 2).cast("int")
        n_blocks = F.floor(n_bytes / 4).cast("int")

        def body(h: Column, i: Column) -> Column:
            k = _le_word(F.substring(hx, i * 8 + 1, 8))
            mixed = _rotl32(h.bitwiseXOR(_scramble(k)), 13)
            return (mixed * 5 + F.lit(_N)).bitwiseAND(F.lit(_MASK))

        blocks = F.aggregate(
            F.sequence(F.lit(0), n_blocks - 1),
            seed_col,
            body,
        )
        blocks = F.when(n_blocks > 0, blocks).otherwise(seed_col)
        tail_hex = F.substring(hx, n_blocks * 8 + 1, 8)
        tail = _le_word(F.rpad(tail_hex, 8, "0"))
        after_tail = F.when(
            F.length(tail_hex) > 0, blocks.bitwiseXOR(_scramble(tail))
        ).otherwise(blocks)
        h = _fmix(after_tail.bitwiseXOR(n_bytes.cast("long")))
        return _let(h, lambda u: F.when(u >= F.lit(1 << 31), u - F.lit(1 << 32)).otherwise(u)).cast("int")

    return _let(F.hex(F.encode(key, "UTF-8")), with_hex)


def bucket(key: Column, seed: Column | int, width: int) -> Column:
    """Counter column of ``key`` in the sketch row with hash seed ``seed``:
    the floor modulus of the signed hash by ``width``."""
    return F.pmod(murmur3_32(key, seed), F.lit(width)).cast("int")


def bucket_array(key: Column, width: int, depth: int) -> Column:
    """Array of the key's counter column in each of the ``depth`` sketch rows."""
    return F.transform(F.sequence(F.lit(0), F.lit(depth - 1)), lambda r: bucket(key, r, width))


def md5_uniform(tag: str, value: Column) -> Column:
    """A repeatable unsigned 32-bit draw: the first eight hex digits of
    md5(tag || value-as-text).  Independent of partitioning and retries."""
    digest = F.md5(F.concat(F.lit(tag), value.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def shard_of(event_id: Column, shards: int) -> Column:
    """Shard of a row: md5 draw of 'shard:' || event_id, modulo ``shards``."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    return F.pmod(md5_uniform("shard:", event_id), F.lit(shards)).cast("int")
