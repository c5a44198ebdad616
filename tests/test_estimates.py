"""Estimating and learned jobs against exact or brute-force answers."""

from __future__ import annotations

import math
import os
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stockrecon.operators import reconcile, review_model
from stockrecon.operators.lineage import sku_code_lineage
from stockrecon.plans import jobs
from stockrecon.sources.extract import chunked_extract, id_ranges, range_filter
from tests.conftest import data_dir


def test_audit_sample_is_repeatable_and_binomial(spark):
    report = jobs.report(spark, data_dir("sf0.01"))
    a = reconcile.audit_sample_lines(report, 0.05, seed=7)
    b = reconcile.audit_sample_lines(report.repartition(3), 0.05, seed=7)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    n = report.count()
    k = a.count()
    sd = math.sqrt(n * 0.05 * 0.95)
    assert abs(k - 0.05 * n) < 3.3 * sd
    # Per site too: within the 99.9% binomial interval (normal approximation, +1 slack).
    sizes = {r.site: r["count"] for r in report.groupBy("site").count().collect()}
    picked = {r.site: r["count"] for r in a.groupBy("site").count().collect()}
    for site, m in sizes.items():
        got = picked.get(site, 0)
        assert abs(got - 0.05 * m) <= 3.3 * math.sqrt(m * 0.05 * 0.95) + 1, site


def test_quantiles_within_tolerance(spark):
    report = jobs.report(spark, data_dir("sf0.01"))
    est = {r.site: (r.p50, r.p90) for r in reconcile.approx_discrepancy_quantiles(report).collect()}
    values = {}
    for r in report.where("discrepancy is not null").select("site", "discrepancy").collect():
        values.setdefault(r.site, []).append(abs(r.discrepancy))

    def nearest_rank(xs, q):
        xs = sorted(xs)
        return xs[max(0, math.ceil(q * len(xs)) - 1)]

    assert set(est) == set(values)
    for site, xs in values.items():
        for q, got in zip((0.5, 0.9), est[site]):
            exact = nearest_rank(xs, q)
            lo, hi = nearest_rank(xs, max(q - 0.01, 0.0)), nearest_rank(xs, min(q + 0.01, 1.0))
            assert abs(got - exact) <= 0.1 * abs(exact) or lo <= got <= hi


def test_distinct_skus_within_five_percent(spark):
    got = {r.site: r.distinct_skus for r in jobs.distinct_skus_by_site(spark, data_dir("sf0.01"))
           .collect()}
    exact = {r.site: r.n for r in jobs.counts_table(spark, data_dir("sf0.01"))
             .groupBy("site").agg(F.countDistinct("sku").alias("n")).collect()}
    assert set(got) == set(exact)
    for site, n in exact.items():
        assert abs(got[site] - n) <= 0.05 * n


def test_lineage_matches_brute_force(spark):
    rnd = random.Random(3)
    codes = [f"C{k:03d}" for k in range(60)]
    rows = []  # made-up recodings: chains, merges and singletons
    for pid in range(80):
        cod = rnd.choice(codes + [None])
        old = rnd.choice(codes + [None, None, None])
        rows.append((pid, cod, old, None, "d"))
    products = spark.createDataFrame(rows, "id bigint, cod string, old_cod string, "
                                           "uf_cod string, descrizione string")
    got = {r.code: (r.lineage, r.group_size) for r in sku_code_lineage(products).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _, cod, old, _, _ in rows:
        for c in (cod, old):
            if c is not None:
                find(c)
        if cod is not None and old is not None:
            parent[find(cod)] = find(old)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), set()).add(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == want


def test_chunked_extract_covers_each_id_once(spark):
    ids = [1, 2, 3, 10, 11, 500, 501, 10_000, -5]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    for n in (1, 2, 3, 7, 20):
        out = chunked_extract(lambda lo, hi: df.where(range_filter("id", lo, hi)),
                              id_ranges(1, 501, n))
        assert sorted(r.id for r in out.collect()) == sorted(ids)


def test_model_learns_a_clear_rule(spark, tmp_folder):
    rnd = random.Random(5)
    rows = []  # made-up review rows: reviewers resolve the small gaps
    for k in range(600):
        total = rnd.randint(1, 200)
        d = rnd.randint(-40, 40)
        flag = "1" if abs(d) <= 3 else None
        rows.append((f"/landing/corrected_files/r{k % 6}.xlsx", k + 2,
                     [flag, f"S{k}", None, None, str(total), str(total), str(total + d), str(d),
                      "North", "L1", str(k % 9 + 1), "FE", None, None, None, "u1"]))
    header = ["Corretto", "sku", "uf_cod", "descrizione", "qta_rilevata", "totale_qta_rilevata",
              "qta_ts", "discrepanza", "sede", "luogo", "sez", "deposito", "data_rilevazione",
              "data_ts", "note_rilevazione", "operatore"]
    paths = sorted({r[0] for r in rows})
    sheet = spark.createDataFrame(rows + [(p, 1, header) for p in paths],
                                  "path string, row_number bigint, cells array<string>")
    listing = spark.createDataFrame(
        [(p, "corrected_files", os.path.basename(p)) for p in paths],
        "path string, folder string, file_name string")
    examples = review_model.reviewed_examples(listing, sheet)
    h = F.pmod(F.xxhash64("path", "row_number"), F.lit(4))
    model = review_model.fit(examples.where(h != 0))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(
        model.transform(examples.where(h == 0)))
    assert auc > 0.9
