"""Reproducible uniform draws from an MD5 hash of a seed and a row identity.

``u(s, i)`` is the first 13 hexadecimal digits (52 bits) of ``md5('<s>:<i>')`` read as an
integer and divided by 2^52, giving a double in [0, 1). Unlike a seeded ``rand``, the value
depends only on the seed and the row's id, never on partitioning, so any engine can
recompute it and a job gives the same rows however it is split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def md5_uniform_text(seed: int, text: Column) -> Column:
    """Draw in [0, 1) from ``md5('<seed>:' || text)``."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), text.cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("long").cast("double") / F.lit(TWO_POW_52)


def md5_uniform(seed: int, row_id: Column) -> Column:
    """Draw in [0, 1) from ``md5('<seed>:<row_id>')`` with ``row_id`` written in decimal."""
    return md5_uniform_text(seed, row_id.cast("long").cast("string"))
