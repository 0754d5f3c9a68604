"""First-wins loading: one row per key, the earliest by an explicit order, never replaced.

The stored tables are insert-if-absent: a key that is already stored keeps its row even when a
later batch carries different values, and within a batch the first row by an explicit order
wins. ``first_wins`` takes ``min(struct(order..., payload...))`` per key. That aggregate is
computed partially on the map side, so a hot key (one fund downloaded again and again) is
collapsed before the shuffle and no task ever holds all copies of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that is smallest by ``order`` (ties broken by payload).

    ``order`` columns must be non-null for the rule to be total; nulls sort first in a struct.
    Returns ``keys`` followed by ``order`` and ``payload`` columns.
    """
    keys, order = list(keys), list(order)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    payload = list(payload)
    packed = F.struct(*[F.col(c) for c in order + payload])
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + payload])
    )


def last_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order``."""
    keys, order, payload = list(keys), list(order), list(payload)
    packed = F.struct(*[F.col(c) for c in order + payload])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in order + payload])
    )


def insert_if_absent(batch: DataFrame, stored: DataFrame, keys: Sequence[str],
                     order: Sequence[str], payload: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``batch`` to append to ``stored``: first per key, keys not yet stored.

    Replaying the same batch after its rows were appended returns nothing, so the load is
    safe to retry. The anti-join only needs the stored keys, so the stored side is pruned to
    its key columns at the scan.
    """
    firsts = first_wins(batch, keys, order, payload)
    return firsts.join(stored.select(*keys).distinct(), list(keys), "left_anti")
