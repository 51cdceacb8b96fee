"""Join helpers that keep skew and null keys out of the shuffle.

Two kinds of keys overload a single reduce task in the journey joins:

* null keys, which can never match but all hash to the same partition
  (downloads that never signed up, signups without an install id);
* one very large key, such as a business account that books a tenth of all
  rides.

``outer_join_routed`` sends null-key rows around the join and unions them
back. For the large key the plans keep the big side as the streamed side of
an inner or left join, which adaptive execution can split, and aggregate per
ride or per user before any user-keyed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with every column of ``like`` added as a typed null."""
    extra = {f.name: F.lit(None).cast(f.dataType) for f in like.schema.fields if f.name not in df.columns}
    return df.withColumns(extra) if extra else df


def outer_join_routed(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    left_nullable: bool = True,
    right_nullable: bool = True,
) -> DataFrame:
    """Equi-join on one key where rows with a null key bypass the shuffle.

    ``how`` is ``left`` or ``full``. Column names must not overlap except
    through distinct key names. A null-key row matches nothing, so it is
    emitted directly with nulls for the other side, exactly as the outer join
    would emit it, instead of piling up in the partition that null hashes to.
    """
    if how not in ("left", "full"):
        raise ValueError("how must be 'left' or 'full'")
    lk, rk = F.col(left_key), F.col(right_key)
    parts = []
    if left_nullable:
        parts.append(_null_columns(left.where(lk.isNull()), right))
        left = left.where(lk.isNotNull())
    if how == "full" and right_nullable:
        parts.append(_null_columns(right.where(rk.isNull()), left))
        right = right.where(rk.isNotNull())
    joined = left.join(right, left[left_key] == right[right_key], how)
    for part in parts:
        joined = joined.unionByName(part.select(*joined.columns))
    return joined


def anti_join(df: DataFrame, keys: DataFrame, on: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``keys``; null keys are kept."""
    key_col = key_col or on
    return df.join(keys, df[on] == keys[key_col], "left_anti")


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded by construction; the join is an equi-join on a constant.
    """
    one = "_scalar_key"
    return df.withColumn(one, F.lit(1)).join(F.broadcast(scalars.withColumn(one, F.lit(1))), one).drop(one)
