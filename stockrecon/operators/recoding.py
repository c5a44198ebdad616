"""Articles that got another code: the catalog after its changes, and stored rows under present codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.functions import canonical_sku
from stockrecon.operators.joins import first_wins
from stockrecon.schemas import BOOK_KEY, LINE_KEY, ORIGIN_COLUMNS

PRODUCT_COLUMNS = ["id", "cod", "old_cod", "uf_cod", "descrizione"]


def changed_catalog(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after its changes: the row with the highest ``change_id`` replaces or adds a product."""
    last = first_wins(changes, ["id"], [F.desc("change_id")]).select(*PRODUCT_COLUMNS)
    return products.select(*PRODUCT_COLUMNS).join(last, "id", "left_anti").unionByName(last)


def present_codes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``former`` and ``sku`` for every code whose article goes by another one now.

    A code means the product that it named in the catalog ``before``, else one that had it as its old
    code; of several, the lowest id.  A product that has no code any more keeps the former one.
    """
    named = F.struct(canonical_sku().alias("former"), F.lit(1).alias("choice"))
    renamed = F.struct(F.col("old_cod").alias("former"), F.lit(2).alias("choice"))
    codes = before.select("id", F.inline(F.array(named, renamed))).where("former IS NOT NULL")
    owners = first_wins(codes, ["former"], ["choice", "id"])
    return (owners.join(after.select("id", canonical_sku().alias("sku")), "id")
            .where("sku <> former").select("former", "sku"))


def under_present_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """The rows with their article's present ``sku``; ``former`` is the one they had."""
    codes = codes.select("former", F.col("sku").alias("present"))
    return (rows.withColumnRenamed("sku", "former").join(codes, "former", "left")
            .withColumn("sku", F.coalesce("present", "former")).drop("present"))


def merged_book_stock(rows: DataFrame) -> DataFrame:
    """One row per key with the quantities added.

    A row made of several keeps its workbook if all came from the same one, with the first row number.
    """
    one_file = (F.min("file_name") == F.max("file_name")) & (F.count("file_name") == F.count("*"))
    return rows.groupBy(*BOOK_KEY).agg(F.sum("qty").alias("qty"), *[F.when(one_file, F.min(c)).alias(c) for c in ORIGIN_COLUMNS])


def merged_corrections(rows: DataFrame) -> DataFrame:
    """Each corrected line once, as it was first stored."""
    return first_wins(rows, LINE_KEY, ["loaded_at", *ORIGIN_COLUMNS, "note"])


def merged_meta(rows: DataFrame) -> DataFrame:
    """Per SKU the row that always had it, else that with the smallest former SKU."""
    return first_wins(rows, ["sku"], [F.col("former") != F.col("sku"), "former", "loaded_at", "description", "alt_code"])
