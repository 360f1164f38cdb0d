"""Compare all members of a group in tasks of bounded size, however large the group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, group: str, member: str, weight: Column, limit: int) -> DataFrame:
    """Repeat the rows of large groups so that any two members meet in one bounded block.

    A group whose weights add up to more than ``limit`` is cut into n parts by a hash of
    ``member``. Part i and part j meet in block (i, j), so each row of such a group occurs n
    times; rows of other groups occur once. Adds an integer column ``block``.
    """
    sizes = (rows.groupBy(group).agg(F.sum(weight).alias("_weight"))
             .where(F.col("_weight") > limit)
             .select(group, F.ceil(F.col("_weight") / limit).cast("int").alias("_parts")))
    own = F.pmod(F.xxhash64(member), F.coalesce("_parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    return (rows.join(sizes, group, "left").withColumn("_own", own).withColumn("_other", other)
            .withColumn("block", F.least("_own", "_other") * F.coalesce("_parts", F.lit(1))
                        + F.greatest("_own", "_other"))
            .drop("_parts", "_own", "_other"))
