"""Find the exact best match between two collections of sets by Jaccard similarity.

Joining the collections on their members finds every pair of overlapping sets. That is cheap when each member
is in only a few sets, but a *common* member (a hot key, such as a placeholder code) would pair every set
with every other.

To avoid this, right-side sets are grouped by the common members they contain, and each group is represented
by its smallest set. A set that shares only common members with a left-side set cannot score higher than its
representative, which shares the same members and is no larger. Common members can therefore be joined to
representatives only, without changing the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import flag_matches, splittable_join
from rollbook.storage.scratch import materialize

# A member is common if it appears in more right-side sets than this. Affects performance, not results.
HOT_MEMBER_THRESHOLD = 32


def find_best_overlaps(
    left: DataFrame,
    right: DataFrame,
    scope: Sequence[str],
    common_threshold: int = HOT_MEMBER_THRESHOLD,
    placed: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the best right-side ``match`` for each left ``set`` that overlaps one in the same scope.

    Both inputs must have distinct rows of the scope columns, ``set`` and ``member``. The result also includes
    the intersection size (``shared``) and the Jaccard similarity (``overlap``). Ties go to the lowest set id.
    Sharded inputs keep their partitioning if ``placed`` repartitions materialized rows back into their shards.
    """
    member_key = [*scope, "member"]
    set_key = [*scope, "set"]
    common = placed(
        materialize(
            right.groupBy(*member_key).count().where(F.col("count") > common_threshold),
            "common",
        )
    )
    left, right = (
        flag_matches(df, common, member_key, "is_common") for df in (left, right)
    )
    right_sets = _summarise_sets(right, set_key)

    sets_with_common = right_sets.where(F.size("common") > 0)
    representatives = first_per_key(
        sets_with_common, [*scope, "common"], ["size", "set"]
    )
    candidate_members = (
        flag_matches(right, representatives, set_key, "represents")
        .where(~F.col("is_common") | F.col("represents"))
        .select(*set_key, "member")
        .withColumnRenamed("set", "match")
    )
    pairs = (
        splittable_join(left, candidate_members, member_key)
        .groupBy(*set_key, "match")
        .agg(F.count_if(~F.col("is_common")).alias("shared_others"))
    )
    matches = right_sets.withColumnsRenamed(
        {"set": "match", "size": "match_size", "common": "match_common"}
    )
    scored = (
        splittable_join(
            splittable_join(pairs, _summarise_sets(left, set_key), set_key),
            matches,
            [*scope, "match"],
        )
        .withColumn(
            "shared",
            F.col("shared_others")
            + F.size(F.array_intersect("common", "match_common")),
        )
        .withColumn(
            "overlap",
            F.col("shared") / (F.col("size") + F.col("match_size") - F.col("shared")),
        )
    )
    return first_per_key(
        scored,
        set_key,
        [-F.col("overlap"), "match"],
        keep=["match", "shared", "overlap"],
    )


def _summarise_sets(df: DataFrame, set_key: Sequence[str]) -> DataFrame:
    common_members = F.sort_array(
        F.collect_list(F.when(F.col("is_common"), F.col("member")))
    )
    return df.groupBy(*set_key).agg(
        F.count("*").alias("size"), common_members.alias("common")
    )
