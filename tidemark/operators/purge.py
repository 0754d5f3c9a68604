"""Cascading deletes over stored tables linked by foreign keys.

A delete request names parent keys. Children that reference a deleted parent are deleted with
it (cascade); a parent that a blocking table still references is refused and kept, together
with its children. Every step is a semi- or anti-join on the key, so nothing is collected and
each table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass
class PurgeResult:
    deleted: DataFrame          # parent keys deleted
    refused: DataFrame          # parent keys kept because a blocking row references them
    survivors: dict[str, DataFrame]  # every table after the delete, parents included


def cascade_delete(
    parents: DataFrame,
    request: DataFrame,
    keys: Sequence[str],
    cascades: dict[str, DataFrame],
    blockers: dict[str, DataFrame],
    parent_name: str = "parent",
) -> PurgeResult:
    """Delete the ``request`` keys from ``parents``, cascading to ``cascades``.

    A requested key held by any ``blockers`` table is refused (the delete of that parent is
    rejected, as a restrictive foreign key would). All tables join the parent on ``keys``.
    """
    keys = list(keys)
    wanted = request.select(*keys).distinct().join(parents.select(*keys), keys, "left_semi")
    blocked = None
    for table in blockers.values():
        hit = wanted.join(table.select(*keys), keys, "left_semi")
        blocked = hit if blocked is None else blocked.unionByName(hit)
    refused = (blocked.distinct() if blocked is not None
               else wanted.limit(0))
    deleted = wanted.join(refused, keys, "left_anti")
    survivors = {parent_name: parents.join(deleted, keys, "left_anti")}
    for name, table in cascades.items():
        survivors[name] = table.join(deleted, keys, "left_anti")
    for name, table in blockers.items():
        survivors[name] = table
    return PurgeResult(deleted, refused, survivors)
