"""Hash-based sampling and bucketing, deterministic across retries, reruns and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import clean_text

_WORD_DIGITS = 8
_WORD_RANGE = 16**_WORD_DIGITS
_DIGEST_WORDS = 4


def _word(digest: Column, index: int) -> Column:
    hex_digits = F.substring(digest, index * _WORD_DIGITS + 1, _WORD_DIGITS)
    return F.conv(hex_digits, 16, 10).cast("long")


def seeded_hash(key_col: str, salt: str, seed: int) -> Column:
    """Hash a key to [0, 2**32), preserving nulls. Different salts give independent hashes."""
    salted_key = F.concat(F.lit(f"{seed}:{salt}:"), F.col(key_col).cast("string"))
    return _word(F.md5(salted_key), 0)


def is_sampled(key_col: str, salt: str, fraction: float, seed: int) -> Column:
    """Return true for approximately `fraction` of all keys. Null keys are never sampled."""
    return F.coalesce(
        seeded_hash(key_col, salt, seed) / _WORD_RANGE < fraction, F.lit(False)
    )


def hash_category(name: Column | str, labels: Sequence[str], fallback: str) -> Column:
    """Assign a label using the MD5 of the trimmed, lowercased name modulo the number of labels.

    Null and blank names map to `fallback`. The digest would overflow a long, so the remainder is
    computed one 32-bit word at a time.
    """
    if not labels:
        raise ValueError("At least one label is needed.")
    cleaned = clean_text(name, lower=True)
    remainder = F.lit(0)
    for index in range(_DIGEST_WORDS):
        remainder = (remainder * _WORD_RANGE + _word(F.md5(cleaned), index)) % len(
            labels
        )
    label = F.get(F.lit(list(labels)), remainder.cast("int"))
    return F.when(cleaned != "", label).otherwise(fallback)
