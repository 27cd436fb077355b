"""Compute the exact size of the union of each owner's sets.

Joining owners to members on their sets pairs every owner of a set with every member of it. That is cheap
when a set has few owners, but the join explodes for a *hot* set, such as a whole-school assembly. The union
is therefore computed once per combination of hot sets, and each owner adds only the members outside it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import anti_join, flag_matches, splittable_join
from rollbook.storage.scratch import materialize

# A set is hot if it has more owners than this. Affects performance, not results.
HOT_KEY_THRESHOLD = 32


def union_sizes(
    owners: DataFrame,
    members: DataFrame,
    scope: Sequence[str],
    crowded_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the distinct member count, as ``size``, for each owner with at least one member.

    ``owners`` must have distinct rows of the scope columns, ``owner`` and ``set``, and is read several times.
    ``members`` has the scope columns, ``set`` and ``member``, and may contain duplicates. Neither may contain nulls.
    """
    set_key = [*scope, "set"]
    owner_key = [*scope, "owner"]
    combination_key = [*scope, "crowds"]
    hot_sets = owners.groupBy(*set_key).count().where(F.col("count") > crowded_above)
    if hot_sets.isEmpty():
        return _count_members(splittable_join(members, owners, set_key), owner_key)

    owners = materialize(
        flag_matches(owners, hot_sets, set_key, "is_crowded"), "owners"
    )
    grouped_hot_sets = owners.where("is_crowded").groupBy(*owner_key)
    owner_hot_sets = grouped_hot_sets.agg(
        F.sort_array(F.collect_list("set")).alias("crowds")
    )
    combinations = (
        owner_hot_sets.select(*combination_key)
        .distinct()
        .withColumn("set", F.explode("crowds"))
    )
    hot_unions = (
        splittable_join(members, combinations, set_key)
        .select(*combination_key, "member")
        .distinct()
    )
    hot_unions = materialize(hot_unions, "covered")
    hot_sizes = splittable_join(
        owner_hot_sets, _count_members(hot_unions, combination_key), combination_key
    ).drop("crowds")

    other_sets = splittable_join(
        owners.where(~F.col("is_crowded")), owner_hot_sets, owner_key, "left"
    )
    other_members = anti_join(
        splittable_join(members, other_sets, set_key), hot_unions, hot_unions.columns
    )
    return (
        hot_sizes.unionByName(_count_members(other_members, owner_key))
        .groupBy(*owner_key)
        .agg(F.sum("size").alias("size"))
    )


def _count_members(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.count_distinct("member").alias("size"))
