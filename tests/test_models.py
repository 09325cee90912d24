"""Models on inputs with a planted signal (made up for the tests), and metrics by brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tillflow.models import loyalty

FORMATS = ["гипермаркет", "супермаркет", "у дома"]
REGIONS = ["A", "B", "C"]


def _stores(spark):
    rows = [(i, f"s{i}", "c", REGIONS[i % 3], FORMATS[(i // 3) % 3], dt.date(2012, 1, 1)) for i in range(18)]
    return spark.createDataFrame(rows, "store_id int, store_name string, city string, region string, format string, open_date date")


def _store_hours(spark, peak: bool):
    stores = _stores(spark).collect()
    rows = []
    for s in stores:
        for day in (4, 5, 6):
            for hour in range(8, 22):
                y = 1000.0 + 500 * FORMATS.index(s["format"]) + 200 * REGIONS.index(s["region"]) + 30 * hour
                if peak and hour >= 18:
                    y += 2000.0 * (3 - FORMATS.index(s["format"]))
                rows.append((s["store_id"], s["format"], s["region"], dt.date(2026, 9, day), hour, y))
    return spark.createDataFrame(rows, "store_id int, format string, region string, event_date date, hour_msk int, revenue_rub double")


def _receipts(spark, n=4000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        member = rnd.random() < 0.5
        items = max(1, int(rnd.gauss(7 if member else 4, 2)))
        disc = max(0.1, rnd.gauss(8 if member else 3, 2))
        pay = rnd.choice(["CARD", "CASH", "SBP"] + (["BONUS"] if member else []))
        fmt = rnd.choice(FORMATS)
        rows.append((i, int(member), items, items * rnd.uniform(150, 400), disc, pay, fmt, rnd.randint(8, 22)))
    return spark.createDataFrame(
        rows,
        "receipt_id bigint, label int, items bigint, amount_rub double, discount_pct double, payment_method string, format string, hour_msk int",
    )


def test_logistic_finds_the_planted_members(spark):
    r = _receipts(spark).persist()
    enc = loyalty.fit_encoding(r)
    feats = loyalty.assemble_scale(r, loyalty.encode_categories(r, enc), loyalty.random_split(r)).persist()
    model = loyalty.fit_logistic(feats)
    coef = {row["feature"]: row["coefficient"] for row in loyalty.logistic_coefficients(model, enc, spark).collect()}
    assert coef["items"] > 0 and coef["discount_pct"] > 0
    preds = loyalty.score(model, feats).persist()
    got = loyalty.classifier_metrics(preds).first()
    assert got["auc"] > 0.8
    rows = preds.collect()
    pos = [p["probability"] for p in rows if p["label"] == 1]
    neg = [p["probability"] for p in rows if p["label"] == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert abs(got["auc"] - wins / (len(pos) * len(neg))) < 1e-9


def test_split_depends_only_on_key_and_seed(spark):
    r = _receipts(spark, n=20000)
    a = {(x[0], x[1]): x[2] for x in loyalty.random_split(r).collect()}
    b = {(x[0], x[1]): x[2] for x in loyalty.random_split(r.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 0.01


def test_confusion_precision_recall_from_fixed_predictions(spark):
    # Made-up predictions: 3 TP, 1 FP, 2 FN, 4 TN.
    rows = [(i, "f", 1, 0.9, 1.0) for i in range(3)] + [(3, "f", 0, 0.8, 1.0)]
    rows += [(4 + i, "f", 1, 0.2, 0.0) for i in range(2)] + [(6 + i, "f", 0, 0.1, 0.0) for i in range(4)]
    p = spark.createDataFrame(rows, "receipt_id bigint, format string, label int, probability double, prediction double")
    cm = [tuple(r) for r in loyalty.confusion_matrix(p).collect()]
    assert cm == [(0, 4, 1), (1, 2, 3)]
    pr = loyalty.precision_recall(p).first()
    assert (pr["precision"], pr["recall"]) == (0.75, 0.6)
    none = loyalty.precision_recall(p.where("prediction = 0")).first()
    assert none["precision"] is None


def _planted_store_features(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(4):
        for i in range(10):
            sid = g * 10 + i
            rows.append((sid, f"s{sid}", "c", "r", FORMATS[g % 3], 100.0 * (g + 1) + rnd.uniform(-5, 5),
                         1000.0 * (g + 1) + rnd.uniform(-50, 50), 3.0 + g + rnd.uniform(-0.2, 0.2), 5.0 * (g + 1) + rnd.uniform(-0.5, 0.5)))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "store_id int, store_name string, city string, region string, format string, "
                                 "receipts_per_day double, avg_check_rub double, items_per_receipt double, cash_share_pct double")
