"""Group product codes linked by recodings into lineages (connected components).

Every catalog row with both a current and an old code links the two; a lineage is a
connected component of those links, whatever the length or order of the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.operators.components import connected_components


def all_codes(products: DataFrame) -> DataFrame:
    """Every distinct code text found as a current or old code."""
    return (products.select(F.explode(F.array("cod", "old_cod")).alias("code"))
            .where(F.col("code").isNotNull()).distinct())


def sku_code_lineage(products: DataFrame) -> DataFrame:
    """Per code: lineage = the smallest code of its group (binary order), group_size."""
    groups = connected_components(products.select("cod", "old_cod"))
    labels = (all_codes(products).join(groups.withColumnRenamed("node", "code"), "code", "left")
              .select("code", F.coalesce("component", "code").alias("lineage")))
    sizes = labels.groupBy("lineage").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "lineage").select("code", "lineage", "group_size")
