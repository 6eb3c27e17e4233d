"""Keyed, partition-independent pseudo-random numbers for train/test splits.

``randomSplit`` draws from a per-partition generator, so the same seed gives different rows when
the input is partitioned differently or re-read after a lost executor. A keyed split instead
derives each row's draw from the row's own key:

    u = (first 8 hex digits of md5("<seed>:<key parts joined by ':'>")) / 2^32

which is the same on every run, every partitioning and every engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(seed: int | str, *key_cols: str | Column) -> Column:
    """A uniform draw in [0, 1) from md5 of ``seed:key1:key2...``."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in key_cols]
    digest = F.md5(F.concat_ws(":", *parts))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return head.cast("double") / F.lit(4294967296.0)
