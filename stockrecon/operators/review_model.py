"""Learn which report lines reviewers mark resolved, and score the current report.

Training rows are the data rows of reviewed workbooks that carry the flag column: a
row is positive when its flag is set.  Features come from the report figures each row
shows (counted quantity, site total, book quantity, discrepancy and its size relative
to the total, whether a book figure exists, a note).
The model is a Spark ML logistic regression, trained and applied as distributed jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import DEFAULT_RULES, REVIEW_KIND, ReconcileRules
from stockrecon.functions import is_flag_set, whole_number
from stockrecon.operators import sheets
from stockrecon.schemas import LINE_KEY

FEATURES = ["counted_qty", "counted_total", "book_qty", "discrepancy", "abs_discrepancy",
            "relative_gap", "no_book", "has_note"]


def _features(df: DataFrame) -> DataFrame:
    d = F.coalesce(F.col("discrepancy"), F.lit(0)).cast("double")
    total = F.coalesce(F.col("counted_total"), F.lit(0)).cast("double")
    return df.select(
        "*",
        F.abs(d).alias("abs_discrepancy"),
        (F.abs(d) / F.greatest(F.abs(total), F.lit(1.0))).alias("relative_gap"),
        F.col("book_qty").isNull().cast("double").alias("no_book"),
        (F.length(F.trim(F.coalesce("note", F.lit("")))) > 0).cast("double").alias("has_note"),
    ).fillna(0.0, subset=["counted_qty", "counted_total", "book_qty", "discrepancy"])


def reviewed_examples(listing: DataFrame, sheet_rows: DataFrame,
                      rules: ReconcileRules = DEFAULT_RULES) -> DataFrame:
    """Every data row of reviewed workbooks with a flag column, with label and features."""
    files = sheets.with_headers(sheets.landing_file_scan(listing)
                                .where(F.col("kind") == REVIEW_KIND), sheet_rows)
    files = files.where(F.array_contains("headers", rules.flag_column))
    wanted = {rules.flag_column: "flag", "qta_rilevata": "counted_qty",
              "totale_qta_rilevata": "counted_total", "qta_ts": "book_qty",
              "discrepanza": "discrepancy", "sez": "sez", "sede": "site",
              "note_rilevazione": "note"}
    positioned = sheets.with_positions(files.select("path", "headers"), wanted)
    rows = sheets.data_rows(sheet_rows).join(positioned, "path")
    texts = rows.select("path", "row_number", *sheets.read_cells(rows, wanted))

    def num(c):
        return whole_number(c).cast("double")

    out = texts.select(
        "path", "row_number", is_flag_set("flag").cast("double").alias("label"),
        num("counted_qty").alias("counted_qty"), num("counted_total").alias("counted_total"),
        num("book_qty").alias("book_qty"), num("discrepancy").alias("discrepancy"),
        whole_number("sez").alias("section"), "site", "note")
    return _features(out)


def fit(examples: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit scaler and logistic regression on labelled examples."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg),
    ]).fit(examples)


def score(model: PipelineModel, report: DataFrame) -> DataFrame:
    """Report lines with the probability that a reviewer marks them resolved."""
    scored = model.transform(_features(report.select(
        *LINE_KEY, "counted_qty", "counted_total", "book_qty", "discrepancy", "note")))
    p = vector_to_array("probability")[1]
    return scored.select(*LINE_KEY, p.alias("resolve_probability"),
                         (p >= 0.5).alias("likely_resolved"))


def correction_likelihood(listing: DataFrame, sheet_rows: DataFrame, report: DataFrame,
                          rules: ReconcileRules = DEFAULT_RULES,
                          keep: Callable[[str, DataFrame], DataFrame] | None = None
                          ) -> DataFrame:
    """Train on past reviewer flags and score every line of ``report``.

    ``keep`` may write the training examples once (the scaler and every optimiser pass
    read them), so the workbook rows are parsed a single time.
    """
    examples = reviewed_examples(listing, sheet_rows, rules)
    if keep is not None:
        examples = keep("review_examples", examples)
    return score(fit(examples), report)
