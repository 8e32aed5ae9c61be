"""Change sets between two feature snapshots, and applying them as an upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsignal.operators.cells import CELL, FEATURES, INT_FEATURES

REL_TOLERANCE = 1e-9


def _differs(old: Column, new: Column, exact: bool) -> Column:
    one_null = old.isNull() != new.isNull()
    if exact:
        value = old != new
    else:
        scale = F.greatest(F.abs(old), F.abs(new))
        value = F.abs(old - new) > F.lit(REL_TOLERANCE) * scale
    return one_null | F.coalesce(value, F.lit(False))


def feature_changes(old: DataFrame, new: DataFrame, key: str = CELL, features=FEATURES) -> DataFrame:
    """Inserted, updated and deleted rows between two keyed snapshots.

    Integer features must match exactly, doubles within 1e-9 relative, and a
    value NULL on one side only is a change.  Rows carry the new values, or the
    old ones for a delete.
    """
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in features], F.lit(True).alias("o_row"))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in features], F.lit(True).alias("n_row"))
    j = o.join(n, key, "full_outer")
    changed = None
    for c in features:
        d = _differs(F.col(f"o_{c}"), F.col(f"n_{c}"), c in INT_FEATURES or c == "measurement_count")
        changed = d if changed is None else changed | d
    change = (F.when(F.col("o_row").isNull(), "insert")
              .when(F.col("n_row").isNull(), "delete")
              .when(changed, "update"))
    deleted = F.col("n_row").isNull()
    return (j.select(key, change.alias("change"),
                     *[F.when(deleted, F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c) for c in features])
            .where(F.col("change").isNotNull()))


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str = CELL, features=FEATURES) -> DataFrame:
    """Upsert: remove changed keys, then add inserted and updated rows."""
    kept = snapshot.join(changes.select(key), key, "left_anti").select(key, *features)
    upserts = changes.where(F.col("change") != "delete").select(key, *features)
    return kept.unionByName(upserts)
