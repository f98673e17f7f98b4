"""Label joins, list membership and side-by-side feature blocks, all keyed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_labels(features: DataFrame, labels: DataFrame, key: str = "entity",
                  label: str = "label", drop: tuple[str, ...] = ("month",)) -> DataFrame:
    """Inner equi-join of features (own label dropped) with a label table.

    Every matching pair is a row, so an entity with k label rows gives k rows.
    """
    feats = features.drop(label) if label in features.columns else features
    labs = labels.drop(*[c for c in drop if c in labels.columns])
    return feats.join(labs, on=key, how="inner")


def label_by_membership(rows: DataFrame, ids: DataFrame, labels: Mapping[str, int],
                        key: str = "entity", id_col: str = "id", list_col: str = "cohort",
                        label: str = "label") -> DataFrame:
    """Rows whose key is on a list, once per list, labelled with that list's label.

    ``ids`` holds (list_col, id_col) lines; repeats within a list count once.
    The join is a semi-join per list after de-duplicating the (small) ID lists,
    so a row is never multiplied by repeated IDs.
    """
    label_map = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    members = (ids.where(F.col(list_col).isin(list(labels)))
               .select(F.col(list_col), F.col(id_col).alias(key))
               .distinct())
    joined = rows.join(members, on=key, how="inner")
    return joined.select(F.col(list_col), label_map[F.col(list_col)].cast("int").alias(label),
                         *[F.col(c) for c in rows.columns if c != label])


def combine_feature_blocks(left: DataFrame, right: DataFrame, key: str = "entity") -> DataFrame:
    """Full outer equi-join of two feature blocks on ``key``, never on row position.

    The key of the output is whichever side is present.
    """
    lk, rk = "__left_key", "__right_key"
    a = left.withColumnRenamed(key, lk)
    b = right.withColumnRenamed(key, rk)
    j = a.join(b, a[lk] == b[rk], "full_outer")
    other = [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
    return j.select(F.coalesce(F.col(lk), F.col(rk)).alias(key), *[F.col(c) for c in other])
