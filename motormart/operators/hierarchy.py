"""Resolve root-to-node paths in parent-child hierarchies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from motormart.operators.frames import union_by_name
from motormart.storage.scratch import materialize


def resolve_paths(nodes_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow ``parent`` from each ``node`` to its root. Nodes must be unique within their ``scope``.

    Returns the scope columns, ``node`` and ``path``, an array of nodes starting at the root. A node is a root if
    its parent is null or missing from its scope. ``path`` is null for nodes in a cycle or leading into one.

    Uses pointer jumping: each iteration doubles the path length, so depth d takes about log2(d) joins and no tree
    has to fit in one task. If an iteration resolves no paths, the remaining ones can never reach a root.
    """
    paths_df, pending = _checkpoint_paths(
        nodes_df.selectExpr(*scope, "node", "array(node) AS path", "parent AS above")
    )
    while pending:
        paths_df, still_pending = _checkpoint_paths(_extend_paths(paths_df, scope))
        if still_pending == pending:
            break
        pending = still_pending
    return paths_df.selectExpr(*scope, "node", "IF(above IS NULL, path, NULL) AS path")


def _extend_paths(paths_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Prepend the ``above`` ancestor's path to each unresolved path, or mark it resolved if that node is missing."""
    ancestors_df = paths_df.selectExpr(
        *scope, "node AS above", "path AS upper_path", "above AS next_above"
    )
    extended_df = (
        paths_df.where("above IS NOT NULL")
        .join(ancestors_df, [*scope, "above"], "left")
        .selectExpr(
            *scope,
            "node",
            "coalesce(concat(upper_path, path), path) AS path",
            "next_above AS above",
        )
    )
    return union_by_name([paths_df.where("above IS NULL"), extended_df])


def _checkpoint_paths(paths_df: DataFrame) -> tuple[DataFrame, int]:
    """Truncate the lineage and count the unresolved paths in the same job."""
    observation = Observation()
    checkpointed_df = materialize(
        paths_df.observe(observation, F.count("above").alias("open_chains"))
    )
    return checkpointed_df, observation.get["open_chains"]
