"""Reproducible per-key uniform numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_uniform(key: Column, seed: int | str, salt: str = "") -> Column:
    """Uniform number in [0, 1) drawn once per key.

    It is the first 8 hexadecimal digits of ``md5('<seed>:<key>')`` (or of
    ``md5('<seed>:<salt>:<key>')`` with a salt), read as an unsigned integer and
    divided by 2^32. Any engine with MD5 reproduces it, and ``r * 50`` is exact.
    """
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    digest = F.md5(F.concat(F.lit(prefix), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
