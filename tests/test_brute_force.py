"""The report against a plain-Python statement of its rules, on random small inputs.

Inputs are made up for the test and include odd rows: unknown ids, NULL values,
case and blank variants of site names, recounts, recoded products and duplicate book rows.
"""

from __future__ import annotations

import datetime as dt
import random

from stockrecon.operators.counts import count_time_anomalies
from stockrecon.operators import catalog, counts as cnt, reconcile
from stockrecon.plans import ingest

SITES = [(1, "Rende"), (2, "rende"), (3, "Rende "), (4, "North"), (5, None)]
USERS = [(1, "u1"), (2, "u2"), (3, None)]
DAYS = [dt.date(2024, 11, 4), dt.date(2024, 11, 5)]


def make_inputs(rnd: random.Random):
    products = []
    for pid in range(1, 9):
        cod = rnd.choice([f"P{pid}"] * 4 + [None, ""])
        old = rnd.choice([None, None, f"O{pid}", f"P{(pid % 8) + 1}"])
        desc = rnd.choice(["desc", "desc", "x" * 60, None])
        products.append((pid, cod, old, f"U{pid}", desc))
    raw = []
    for rid in rnd.sample(range(1, 2000), 200):
        day = rnd.choice(DAYS)
        ts = dt.datetime(day.year, day.month, day.day, rnd.randint(0, 23), rnd.randint(0, 59),
                         rnd.randint(0, 59), rnd.choice([0, 999_000]))
        raw.append((rid, rnd.choice([1, 2, 3, 4, 5, 6, 7, 8, 8, 10]),
                    rnd.choice([1, 1, 2, 3, 4, 4, 5, 9]), rnd.choice([1, 1, 2, 3, 9]),
                    rnd.choice([1, 2, 3, 5, 5, None, -3]), rnd.choice(["L1", "L2", "L2", None]),
                    rnd.choice([1, 2, 2, None]), rnd.choice([ts, ts, ts, None]), ts, None))
    book = {}
    codes = [f"P{k}" for k in range(1, 9)] + ["O3", "", "Z"]
    for sku in codes:
        for day in DAYS:
            for depot in ("00", "FE", "fe"):
                if rnd.random() < 0.6:
                    book[(sku, day, depot)] = rnd.randint(0, 12)
    meta = {}
    for pid, cod, old, alt, desc in products[:4]:
        sku = cod if cod is not None else old
        if sku is not None:
            meta.setdefault(sku, (alt, "stored"))
    return products, raw, book, meta


def expected_report(products, raw, book, meta, corrections):
    prod = {p[0]: p for p in products}
    site = dict(SITES)
    user = dict(USERS)
    conformed = []
    for rid, pid, sid, uid, qty, loc, sec, ts, mod, note in raw:
        p = prod.get(pid)
        sku = None if p is None else (p[1] if p[1] is not None else p[2])
        s, u = site.get(sid), user.get(uid)
        if None in (sku, qty, loc, sec, s, ts, mod, u):
            continue
        conformed.append((rid, sku, qty, loc, sec, s, ts.replace(microsecond=0), u))
    counts = {}
    for row in sorted(conformed):
        key = (row[1], row[4], row[5], row[3], row[7])
        counts.setdefault(key, row)
    # Metadata backfill: stored metadata first, then catalog products by either code.
    missing = {k[0] for k in counts} - set(meta)
    full_meta = dict(meta)
    for pid, cod, old, alt, desc in sorted(products):
        if desc is None or not ({cod, old} & missing):
            continue
        sku = cod if cod is not None else old
        if sku not in full_meta:
            full_meta[sku] = (alt, desc)
    totals = {}
    for (sku, sec, s, loc, u), row in counts.items():
        totals[(sku, s)] = totals.get((sku, s), 0) + row[2]
    out = set()
    for key, row in counts.items():
        sku, sec, s, loc, u = key
        if key in corrections:
            continue
        depot = "00" if s == "Rende" else "FE"
        bq = book.get((sku, row[6].date(), depot)) if sku in full_meta else None
        total = totals[(sku, s)]
        if bq is not None and bq == total:
            continue
        out.add((sku, s, loc, sec, u, row[2], total, bq, None if bq is None else bq - total,
                 depot if bq is not None else None))
    return out


def test_report_matches_brute_force(spark):
    sizes = []
    for seed in range(4):
        rnd = random.Random(seed)
        products, raw, book, meta = make_inputs(rnd)
        p = spark.createDataFrame(products, "id bigint, cod string, old_cod string, "
                                            "uf_cod string, descrizione string")
        r = spark.createDataFrame(raw, "id bigint, id_prod bigint, id_sede bigint, "
                                       "id_user bigint, qta bigint, luogo string, "
                                       "sezione bigint, data_creazione timestamp_ntz, "
                                       "ultima_modifica timestamp_ntz, note string")
        s = spark.createDataFrame(SITES, "id bigint, nome string")
        u = spark.createDataFrame(USERS, "id bigint, username string")
        counts = ingest.counts_stage(r, p, s, u, None).new_rows.cache()
        keys = [tuple(x) for x in counts.select("sku", "section", "site", "location",
                                                "counted_by").collect()]
        corrections = set(rnd.sample(keys, min(2, len(keys))))
        corr_df = spark.createDataFrame(list(corrections) or [("", 0, "", "", "")],
                                        "sku string, section bigint, site string, "
                                        "location string, counted_by string")
        if not corrections:
            corr_df = corr_df.limit(0)
        known = spark.createDataFrame([(k, a, d, None) for k, (a, d) in meta.items()] or
                                      [("", "", "", None)],
                                      "sku string, alt_code string, description string, "
                                      "loaded_at timestamp")
        if not meta:
            known = known.limit(0)
        full_meta = catalog.product_meta(known, catalog.backfill_product_meta(counts, p, known))
        book_df = spark.createDataFrame([(k[0], k[1], q, k[2]) for k, q in book.items()],
                                        "sku string, stock_date date, qty bigint, depot string")
        got = {(x.sku, x.site, x.location, x.section, x.counted_by, x.counted_qty,
                x.counted_total, x.book_qty, x.discrepancy, x.depot)
               for x in reconcile.discrepancy_report(counts, full_meta, book_df,
                                                     corr_df).collect()}
        want = expected_report(products, raw, book, meta, corrections)
        assert got == want, seed
        sizes.append((len(want), sum(1 for w in want if w[7] is not None)))
        counts.unpersist()
    # The random inputs give reports with and without book figures.
    assert min(n for n, _ in sizes) >= 8 and min(b for _, b in sizes) >= 3, sizes


def test_first_wins_is_independent_of_partitioning(spark):
    rnd = random.Random(11)
    products, raw, _, _ = make_inputs(rnd)
    p = spark.createDataFrame(products, "id bigint, cod string, old_cod string, "
                                        "uf_cod string, descrizione string")
    r = spark.createDataFrame(raw, "id bigint, id_prod bigint, id_sede bigint, id_user bigint, "
                                   "qta bigint, luogo string, sezione bigint, "
                                   "data_creazione timestamp_ntz, ultima_modifica timestamp_ntz, "
                                   "note string")
    s = spark.createDataFrame(SITES, "id bigint, nome string")
    u = spark.createDataFrame(USERS, "id bigint, username string")
    one = cnt.counts_from_raw(r.coalesce(1), p, s, u)
    many = cnt.counts_from_raw(r.repartition(7), p, s, u)
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_one_count_dated_ahead_flags_only_itself(spark):
    def at(text):
        return dt.datetime.fromisoformat(text)

    rows = [(i, 1, at("2024-11-04 09:00"), at("2024-11-04 09:05")) for i in range(5)]
    rows += [(5, 1, at("2025-11-04 09:00"), at("2025-11-04 09:05")),  # clock a year ahead
             (6, None, at("2024-01-01 09:00"), at("2023-12-31 09:00")), (7, 2, None, None)]
    raw = spark.createDataFrame(rows, "id bigint, id_sede bigint, data_creazione timestamp_ntz, "
                                      "ultima_modifica timestamp_ntz")
    assert {(r.id, r.kind) for r in count_time_anomalies(raw).collect()} == {
        (5, "dated_far_ahead"), (6, "edited_before_counted")}
