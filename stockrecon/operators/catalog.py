"""Product metadata: find counted SKUs without it and fetch it from the catalog.

Catalog lookups match a wanted SKU against the current **or** old code.  Rather than an
``OR`` join (a nested-loop join), each product is exploded into one row per code and
matched with an equi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.functions import canonical_sku, load_timestamp
from stockrecon.operators.joins import first_wins


def missing_meta_skus(counts: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct counted SKUs with no metadata row (exact text match)."""
    return counts.select("sku").distinct().join(meta.select("sku"), "sku", "left_anti")


def product_codes(products: DataFrame) -> DataFrame:
    """One row per (product id, code) for its non-NULL current and old codes."""
    return (products.select("id", F.explode(F.array_distinct(F.array("cod", "old_cod")))
                            .alias("code"))
            .where(F.col("code").isNotNull()))


def lookup_by_either_code(products: DataFrame, wanted: DataFrame) -> DataFrame:
    """Catalog products whose current or old code is a wanted SKU, each product once."""
    hits = (product_codes(products)
            .join(wanted.select(F.col("sku").alias("code")), "code", "left_semi")
            .select("id").distinct())
    return (products.join(hits, "id", "left_semi")
            .select("id", canonical_sku("cod", "old_cod").alias("sku"),
                    F.col("uf_cod").alias("alt_code"), F.col("descrizione").alias("description")))


def backfill_product_meta(counts: DataFrame, products: DataFrame, meta: DataFrame,
                          loaded_at=None) -> DataFrame:
    """New metadata rows for counted SKUs that lack it.

    Every missing SKU is looked up.  A product found by its old code is stored under its
    current code; products without a description are skipped; a SKU already stored is
    never refreshed; among candidates for one SKU the lowest product id wins.
    """
    found = lookup_by_either_code(products, missing_meta_skus(counts, meta))
    fresh = (found.where(F.col("description").isNotNull())
             .join(meta.select("sku"), "sku", "left_anti"))
    return (first_wins(fresh, ["sku"], ["id"])
            .select("sku", "alt_code", "description", load_timestamp(loaded_at).alias("loaded_at")))


def product_meta(known: DataFrame, added: DataFrame) -> DataFrame:
    """Stored metadata plus the rows a backfill adds."""
    cols = ["sku", "alt_code", "description", "loaded_at"]
    return known.select(*cols).unionByName(added.select(*cols))


def catalog_as_meta(products: DataFrame) -> DataFrame:
    """Every catalog row as an incoming metadata row with its product id for ordering."""
    return products.select("id", canonical_sku("cod", "old_cod").alias("sku"),
                           F.col("uf_cod").alias("alt_code"),
                           F.col("descrizione").alias("description"))


def unresolved_meta_skus(counts: DataFrame, meta_after: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Counted SKUs still without metadata, and whether a recoding explains it."""
    left = missing_meta_skus(counts, meta_after)
    recoded = (products.where(F.col("old_cod").isNotNull() & F.col("cod").isNotNull()
                              & (F.col("cod") != F.col("old_cod")))
               .select(F.col("old_cod").alias("sku")).distinct()
               .withColumn("__recoded", F.lit(True)))
    return (left.join(recoded, "sku", "left")
            .select("sku", F.when(F.col("__recoded"), F.lit("recoded"))
                    .otherwise(F.lit("no_description")).alias("cause")))


def ambiguous_product_codes(products: DataFrame) -> DataFrame:
    """Codes carried (as current or old code) by more than one product, with the ids."""
    return (product_codes(products).groupBy("code")
            .agg(F.array_sort(F.collect_set("id")).alias("product_ids"))
            .withColumn("n_products", F.size("product_ids").cast("bigint"))
            .where(F.col("n_products") > 1)
            .select("code", "n_products", "product_ids"))


def stale_product_meta(known: DataFrame, products: DataFrame) -> DataFrame:
    """Stored metadata whose description differs from the catalog's current text.

    The catalog text is that of the lowest-id product with a description whose SKU
    (current code, else old code) is the stored SKU.
    """
    current = first_wins(
        catalog_as_meta(products).where(F.col("description").isNotNull()
                                        & F.col("sku").isNotNull()),
        ["sku"], ["id"]).select("sku", F.col("description").alias("catalog_description"))
    return (known.select("sku", F.col("description").alias("stored_description"))
            .join(current, "sku", "inner")
            .where(~F.col("stored_description").eqNullSafe(F.col("catalog_description"))))
