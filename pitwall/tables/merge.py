"""MERGE-style upserts into a versioned table.

Semantics follow SQL MERGE: a source row matches target rows with equal keys (NULL keys
never match); for each match the first matched clause whose condition holds applies
(update the listed columns, or delete); a matched row with no applicable clause is kept
as it is. A source row that matches nothing is inserted by the first not-matched clause
whose condition holds. Identical source rows count once. Two different source rows that
would change the same target row make the whole merge fail, and no version is added.

Plan. The source rows that change something are reduced to one row per key, with their number
for the conflict check. One left join brings them to the target, and Spark sends the smaller side to
every task or shuffles both on the keys. The result is written as the whole new version, with all
counters taken on the way, and published only if no row had a conflict. Keys that occur in both
are found by a join of the keys alone, and decide which source rows are inserted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.tables.versioned import SchemaMismatchError, TableError, VersionedTable

CLAUSE, CHANGE, CHANGES = "__clause", "__change", "__changes"


class MergeConflictError(TableError):
    """Several source rows would change one target row."""


@dataclass
class WhenMatched:
    """``action`` is 'update' or 'delete'; ``condition`` is SQL over ``s``, the values of ``set`` over ``t`` and ``s``."""

    action: str
    condition: str | None = None
    set: Mapping[str, str] = field(default_factory=dict)


@dataclass
class WhenNotMatched:
    """Insert with ``values`` (target column -> SQL over ``s``) when ``condition`` holds."""

    values: Mapping[str, str]
    condition: str | None = None


def _cond(text: str | None) -> Column:
    return F.lit(True) if text is None else F.coalesce(F.expr(text), F.lit(False))


def _first_clause(conds: Sequence[Column]) -> Column:
    out = F.lit(None).cast("int")
    for i in reversed(range(len(conds))):
        out = F.when(conds[i], F.lit(i)).otherwise(out)
    return out


def merge_into(
    table: VersionedTable,
    source: DataFrame,
    on: Sequence[str],
    matched: Sequence[WhenMatched] = (),
    not_matched: Sequence[WhenNotMatched] = (),
    evolve_schema: bool = False,
    parameters: Mapping[str, str] | None = None,
) -> dict:
    """Apply ``source`` to ``table`` and write the result as a new version.

    Returns the counters: ``num_affected_rows`` (= updated + deleted + inserted),
    ``num_updated_rows``, ``num_deleted_rows``, ``num_inserted_rows`` and ``version``.
    """
    schema = table.schema()
    target_cols = [f.name for f in schema.fields]
    for m in matched:
        if m.action not in ("update", "delete"):
            raise ValueError(f"unknown matched action {m.action!r}")

    # Assignments to columns the target lacks: refuse, or add them as typed NULL columns.
    src_alias = source.alias("s")
    assigned = {c: e for m in matched for c, e in m.set.items()}
    assigned.update({c: e for n in not_matched for c, e in n.values.items()})
    unknown = [c for c in assigned if c not in target_cols]
    new_fields = []
    if unknown:
        if not evolve_schema:
            raise SchemaMismatchError(unknown, what="merge assignment")
        types = src_alias.select(*[F.expr(assigned[c]).alias(c) for c in unknown]).schema
        new_fields = [T.StructField(f.name, f.dataType, True) for f in types.fields]
    out_schema = T.StructType([*schema.fields, *new_fields])

    rows = source.dropDuplicates().alias("s")
    kinds = [m.action for m in matched]

    # At most one change per key; the number of changes tells a conflict.
    change = rows.withColumn(CLAUSE, _first_clause([_cond(m.condition) for m in matched])).where(F.col(CLAUSE).isNotNull())
    per_key = change.groupBy(*[F.col(f"s.{k}").alias(f"__{k}") for k in on]).agg(
        F.count(F.lit(1)).alias(CHANGES), F.min(CLAUSE).alias(CLAUSE), F.first(F.struct("s.*")).alias("s")
    )
    target = table.read()
    for f in new_fields:
        target = target.withColumn(f.name, F.lit(None).cast(f.dataType))
    changed = target.alias("t").join(per_key, [F.col(f"t.{k}") == F.col(f"__{k}") for k in on], "left")
    columns = []
    for f in out_schema.fields:
        value = F.col(f"t.{f.name}")
        for i, m in enumerate(matched):
            if f.name in m.set:
                value = F.when(F.col(CLAUSE) == i, F.expr(m.set[f.name])).otherwise(value)
        columns.append(value.cast(f.dataType).alias(f.name))
    kind = F.get(F.array(*[F.lit(k) for k in kinds] or [F.lit(None).cast("string")]), F.col(CLAUSE))
    seen = Observation(f"merge_{uuid.uuid4().hex}")
    kept = changed.select(*columns, kind.alias(CHANGE), CHANGES).observe(
        seen,
        F.count(F.lit(1)).alias("before"),
        F.count_if(F.col(CHANGE) == "update").alias("updated"),
        F.count_if(F.col(CHANGE) == "delete").alias("deleted"),
        F.count_if(F.col(CHANGES) > 1).alias("conflicts"),
    )
    kept = kept.where(F.coalesce(F.col(CHANGE) != "delete", F.lit(True))).drop(CHANGE, CHANGES)

    # Inserts: source rows whose key is not in the target.
    shared = table.read().select(*on).join(source.select(*on), list(on), "left_semi").distinct()
    unmatched = rows.join(shared, list(on), "left_anti").select("s.*").alias("s")
    unmatched = unmatched.withColumn(CLAUSE, _first_clause([_cond(n.condition) for n in not_matched])).where(F.col(CLAUSE).isNotNull())
    columns = []
    for f in out_schema.fields:
        value = F.lit(None).cast(f.dataType)
        for i, n in enumerate(not_matched):
            if f.name in n.values:
                value = F.when(F.col(CLAUSE) == i, F.expr(n.values[f.name])).otherwise(value)
        columns.append(value.cast(f.dataType).alias(f.name))
    added = Observation(f"merge_{uuid.uuid4().hex}")
    inserts = unmatched.select(*columns).observe(added, F.count(F.lit(1)).alias("inserted"))

    data_dir = table.write_data(kept.unionByName(inserts).hint("rebalance"))
    counted = {"before": 0, "updated": 0, "deleted": 0, "conflicts": 0, "inserted": 0} | {k: v or 0 for k, v in (seen.get | added.get).items()}
    if counted["conflicts"]:
        raise MergeConflictError("merge refused: several source rows would change the same target row; no version was added")
    updated, deleted, inserted = (counted[k] for k in ("updated", "deleted", "inserted"))
    version = table.commit_data(
        "MERGE", out_schema, [data_dir], counted["before"] - deleted + inserted, inserted=inserted,
        updated=updated, deleted=deleted, parameters=parameters,
    )
    return {
        "version": version,
        "num_affected_rows": updated + deleted + inserted,
        "num_updated_rows": updated,
        "num_deleted_rows": deleted,
        "num_inserted_rows": inserted,
    }
