"""Document fingerprints by winnowing, in Spark's own functions only.

A text is cut into tokens; every run of ``k`` tokens is hashed, and of each
window of ``w`` neighbouring hashes the smallest is kept, the rightmost one
on ties. Two texts that share a passage of ``k + w - 1`` tokens therefore
always share a kept hash, and its position says where.

A token is a word. In scripts written without blanks, and in any unbroken run
longer than a word, a token begins at every character and takes in the next
few, so a shared passage is found wherever it begins in the run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK = r"\x20\x09-\x0D"
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_IN_WORD = f"[^{_BLANK}{_UNSPACED}]"
_WORD = f"(?<!{_IN_WORD}){_IN_WORD}{{1,16}}+(?!{_IN_WORD})"
# The first group is the token. After a word the search goes on behind it, else at the next character.
_TOKEN = f"(?=({_WORD}|[^{_BLANK}]{{1,6}}))(?:{_WORD}|[^{_BLANK}])"
_LAST = (1 << 31) - 1
_HASH_BITS = 32


def winnow(text: Column, k: int = 3, w: int = 4) -> Column:
    """Kept hashes of a text, as array<bigint>, in the order of their positions.

    Each entry holds a hash in its upper 32 bits and the number of the run's
    first token below (see ``hashes`` and ``positions``). A text of fewer than
    ``k`` tokens is one run; null and blank texts keep nothing.
    """
    last = F.lit(_LAST)

    def run(tokens: Column) -> Column:
        # The position counts down in the low bits: the smallest entry is the rightmost of equal hashes.
        def entry(i: Column) -> Column:
            parts = [F.get(tokens, i + j) for j in range(k)]
            return F.shiftleft(F.shiftright(F.xxhash64(*parts), 64 - _HASH_BITS), 32) + (last - i)

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0))), entry)

    def smallest(entries: Column) -> Column:
        n = F.size(entries)
        window = lambda i: F.least(*(F.get(entries, F.least(i + j, n - 1)) for j in range(w)))
        return F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(n - w, F.lit(0))), window))

    def let(value: Column, then) -> Column:
        """Compute ``value`` once for all its uses in ``then``."""
        return F.get(F.transform(F.array(value), then), F.lit(0))

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(1))
    kept = let(tokens, lambda t: F.when(F.size(t) > 0, let(run(t), smallest)).otherwise(F.array().cast("array<bigint>")))
    return kept


def hashes(kept: Column) -> Column:
    """Distinct kept hashes."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 32)))


def positions(kept: Column) -> Column:
    """Token number at which each kept run begins."""
    return F.transform(kept, lambda x: (F.lit(_LAST) - x.bitwiseAND(F.lit((1 << 32) - 1))).cast("int"))


def digest(kept: Column) -> Column:
    """One short name for a whole fingerprint, equal for equal texts."""
    return F.sha2(F.array_join(F.transform(kept, lambda x: F.hex(x)), ",").cast("binary"), 256)


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two lists of distinct hashes, from 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union > 0, shared / union).otherwise(1.0)
