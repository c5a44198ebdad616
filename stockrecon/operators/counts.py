"""Count rows from the handheld database: resolve ids, validate, keep the first per line.

Flow: ``flatten_counts`` (three left joins) -> ``conform_to_schema`` (types, whole
seconds, NOT NULL rules) -> ``first_wins_dedup`` (lowest id per line key).  Rows that
fail validation claim no key and go to the rejects table with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.functions import calendar_day, canonical_sku, timestamp_to_seconds
from stockrecon.operators.joins import first_wins, null_reason, with_group_figures
from stockrecon.schemas import COUNTS_REQUIRED, LINE_KEY

COUNT_COLUMNS = ["sku", "qty", "location", "section", "site", "counted_at", "modified_at",
                 "note", "counted_by"]


def product_skus(products: DataFrame) -> DataFrame:
    """id -> sku (current code, else old code) for every catalog product."""
    return products.select("id", canonical_sku("cod", "old_cod").alias("sku"))


def flatten_counts(raw: DataFrame, products: DataFrame, sites: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Resolve product, site and user ids with left joins; unmatched ids give NULL.

    No broadcast is forced: the planner broadcasts a lookup whose Parquet size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (sites and users always are), and adaptive
    execution re-checks sizes at runtime.  A catalog too large to broadcast is joined by
    partition, and adaptive execution splits the partitions of hot product ids.
    """
    prod = product_skus(products).withColumnRenamed("id", "__pid")
    site = sites.select(F.col("id").alias("__sid"), F.col("nome").alias("site"))
    user = users.select(F.col("id").alias("__uid"), F.col("username").alias("counted_by"))
    return (
        raw.join(prod, raw.id_prod == prod.__pid, "left")
        .join(site, raw.id_sede == site.__sid, "left")
        .join(user, raw.id_user == user.__uid, "left")
        .select(
            "id", "sku", F.col("qta").alias("qty"), F.col("luogo").alias("location"),
            F.col("sezione").alias("section"), "site",
            F.col("data_creazione").alias("counted_at"),
            F.col("ultima_modifica").alias("modified_at"), "note", "counted_by",
        )
    )


def _with_seconds(flat: DataFrame) -> DataFrame:
    return (flat.withColumn("counted_at", timestamp_to_seconds("counted_at"))
            .withColumn("modified_at", timestamp_to_seconds("modified_at")))


def conform_to_schema(flat: DataFrame) -> DataFrame:
    """Rows that meet the counts table's rules, timestamps cut to the whole second."""
    ok = F.lit(True)
    for c in COUNTS_REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return _with_seconds(flat).where(ok).select("id", *COUNT_COLUMNS)


def rejected_counts(flat: DataFrame) -> DataFrame:
    """Rows that break a NOT NULL rule, as (source, ref, reason)."""
    reason = null_reason(COUNTS_REQUIRED)
    return (flat.select(F.col("id"), reason.alias("reason")).where(F.col("reason").isNotNull())
            .select(F.lit("counts").alias("source"), F.col("id").cast("string").alias("ref"),
                    "reason"))


def first_wins_dedup(conformed: DataFrame) -> DataFrame:
    """Per line key, the row with the lowest id: later recounts and edits are ignored."""
    return first_wins(conformed, LINE_KEY, ["id"])


def count_versions(conformed: DataFrame) -> DataFrame:
    """Every quantity that a line has had, oldest first, with the time it held.

    A later edit or recount opens a version if it changes the quantity; ``id`` and the other columns
    are those of the row that opened it.  ``valid_to`` is NULL for the version in force.
    """
    edits, changes = (Window.partitionBy(*LINE_KEY).orderBy(*order) for order in (["modified_at", "id"], ["version"]))
    before = F.lag("qty").over(edits)
    opened = conformed.withColumn("opens", before.isNull() | (before != F.col("qty")))
    opened = opened.withColumn("version", F.sum(F.col("opens").cast("long")).over(edits)).where("opens").drop("opens")
    return opened.withColumns({"valid_from": F.col("modified_at"), "valid_to": F.lead("modified_at").over(changes)})


def counts_from_raw(raw: DataFrame, products: DataFrame, sites: DataFrame,
                    users: DataFrame) -> DataFrame:
    """The counts table one load into empty state produces (no id column)."""
    return first_wins_dedup(conform_to_schema(flatten_counts(raw, products, sites, users))
                            ).select(*COUNT_COLUMNS)


def ignored_recounts(conformed: DataFrame) -> DataFrame:
    """Valid rows that lose first-wins, next to the kept row's id and quantity.

    Joins every row to the one winner of its key instead of windowing a whole key
    group, so a key with many recounts is split across tasks by adaptive execution.
    """
    kept = first_wins_dedup(conformed).select(
        *LINE_KEY, F.col("id").alias("kept_id"), F.col("qty").alias("kept_qty"))
    return (with_group_figures(conformed, kept, LINE_KEY)
            .where(F.col("id") != F.col("kept_id"))
            .select("id", "sku", "site", "qty", "counted_at", "kept_id", "kept_qty"))


def source_row_count(raw: DataFrame, products: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows the source reports after its left joins to products and sites: all of them.

    Left joins on unique ids never add or drop rows, so this is a plain count; the joins
    are not executed.
    """
    return raw.agg(F.count(F.lit(1)).alias("n"))


def orphan_count_rows(raw: DataFrame, products: DataFrame, sites: DataFrame,
                      users: DataFrame) -> DataFrame:
    """Count rows whose product, site or user id matches nothing (a NULL id included)."""
    def known(df, alias):
        return df.select(F.col("id").alias(alias), F.lit(True).alias(alias + "_hit"))

    p, s, u = known(products, "__p"), known(sites, "__s"), known(users, "__u")
    flagged = (
        raw.select("id", "id_prod", "id_sede", "id_user")
        .join(p, F.col("id_prod") == F.col("__p"), "left")
        .join(s, F.col("id_sede") == F.col("__s"), "left")
        .join(u, F.col("id_user") == F.col("__u"), "left")
        .select("id",
                F.col("__p_hit").isNull().alias("unknown_product"),
                F.col("__s_hit").isNull().alias("unknown_site"),
                F.col("__u_hit").isNull().alias("unknown_user"))
    )
    return flagged.where("unknown_product or unknown_site or unknown_user")


def counting_progress(counts: DataFrame) -> DataFrame:
    """Lines, quantity and distinct SKUs per site, counting day and counter."""
    return (counts.groupBy("site", calendar_day("counted_at").alias("day"), "counted_by")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"),
                 F.countDistinct("sku").alias("skus")))


def site_totals(counts: DataFrame) -> DataFrame:
    """Counted quantity per (sku, site) over all dates; partial sums run before the shuffle."""
    return counts.groupBy("sku", "site").agg(F.sum("qty").alias("total"))


def count_time_anomalies(raw: DataFrame, far_days: int = 180) -> DataFrame:
    """Count rows with suspicious timestamps, one row per (id, kind).

    'edited_before_counted': the last edit is earlier than the count itself.
    'dated_far_back', 'dated_far_ahead': counted more than ``far_days`` days before or after
    the median counting day of the same site id (e.g. a handheld clock a year off).  The
    median is taken over a site's days weighted by their rows, so one wrong clock does not
    move it and a site with many rows is condensed before its shuffle.
    """
    day = F.unix_date(calendar_day("data_creazione"))
    usual = (raw.groupBy("id_sede", day.alias("__day")).agg(F.count(F.lit(1)).alias("__rows"))
             .groupBy("id_sede")
             .agg(F.percentile("__day", 0.5, F.col("__rows")).alias("__usual")))
    kinds = F.array_compact(F.array(
        F.when(F.col("ultima_modifica") < F.col("data_creazione"),
               F.lit("edited_before_counted")),
        F.when(day < F.col("__usual") - far_days, F.lit("dated_far_back")),
        F.when(day > F.col("__usual") + far_days, F.lit("dated_far_ahead"))))
    rows = raw.select("id", "id_sede", "data_creazione", "ultima_modifica")
    return with_group_figures(rows, usual, ["id_sede"]).select(
        "id", F.explode(kinds).alias("kind"), F.col("data_creazione").alias("counted_at"),
        F.col("ultima_modifica").alias("modified_at"))
