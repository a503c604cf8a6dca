import math
import os

import pytest
from pyspark.sql import functions as F

from cargolens.operators import delivery
from cargolens.operators.ingest import clean_order_lines
from cargolens.sources.feed import read_order_feed


@pytest.fixture(scope="module")
def features(spark, data_root):
    lines = clean_order_lines(read_order_feed(spark, os.path.join(data_root, "odd", "order_feed.parquet")))
    return delivery.delivery_features(lines).cache()


def test_split_sizes_follow_class_rule(features):
    split = delivery.stratified_split(features)
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n = sum(counts.values())
    t = math.ceil(n / 5)
    assert counts.get((0, "test"), 0) + counts.get((1, "test"), 0) == t
    for c in (0, 1):
        n_c = counts.get((c, "test"), 0) + counts.get((c, "train"), 0)
        share = t * n_c / n
        assert counts.get((c, "test"), 0) in (math.floor(share), math.ceil(share))


def test_split_is_repeatable(features):
    a = sorted(tuple(r) for r in delivery.stratified_split(features).collect())
    b = sorted(tuple(r) for r in delivery.stratified_split(features.repartition(3)).collect())
    assert a == b


def test_split_changes_with_seed(features):
    a = delivery.stratified_split(features, seed=42).where("split = 'test'").select("order_item_id")
    b = delivery.stratified_split(features, seed=7).where("split = 'test'").select("order_item_id")
    assert a.exceptAll(b).count() > 0


def test_class_weight_matches_counts(features):
    split = delivery.stratified_split(features)
    w = delivery.class_weight(split).collect()[0]
    train = split.where("split = 'train'")
    assert w.negatives == train.where("label = 0").count()
    assert w.positives == train.where("label = 1").count()
    assert w.pos_weight == pytest.approx(w.negatives / max(w.positives, 1))


def test_unseen_and_missing_codes(spark, features):
    codes = spark.createDataFrame(
        [(c, v, i) for c in delivery.CATEGORICAL for i, v in enumerate(["A", "B"])], "column string, value string, code int"
    )
    df = spark.createDataFrame([(1, "B", None, "zzz", "A", "a")], "id int, product_category string, region string, shipping_mode string, customer_segment string, department string")
    r = delivery.apply_codes(df, codes).collect()[0]
    assert (r.product_category_code, r.region_code, r.shipping_mode_code, r.customer_segment_code, r.department_code) == (1, 0, -1, 0, -1)


def test_features_fill_after_products(spark):
    cols = "order_item_id string, unit_price double, quantity int, revenue double, discount_percent double, profit_margin double, scheduled_shipping_days int, order_month int, order_quarter int, order_day_of_week int, product_category string, region string, shipping_mode string, customer_segment string, department string, late_delivery int"
    lines = spark.createDataFrame([("1", None, 2, 5.0, 0.1, None, 3, 1, 1, 0, "c", "r", "m", "s", "d", 1), ("2", 4.0, 2, 8.0, None, 0.2, None, 1, 1, 0, "c", "r", "m", "s", "d", None)], cols)
    rows = delivery.delivery_features(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.unit_price, r.price_x_quantity, r.discount_x_price, r.scheduled_x_quantity, r.label) == (0.0, 0.0, 0.0, 6.0, 1)


def test_class_weight_from_counts_matches_split(features):
    split = delivery.stratified_split(features)
    a = delivery.class_weight(split).collect()[0]
    b = delivery.class_weight_from_counts(delivery.split_class_counts(features)).collect()[0]
    assert tuple(a) == tuple(b)


def test_split_matches_full_ranking(features):
    # The range-cut assignment equals ranking every row of a class by hash.
    from pyspark.sql import Window

    hashed = delivery._hashed(features, delivery.SPLIT_SEED)
    quotas = {r.label: r.quota for r in delivery.split_class_counts(features).collect()}
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_h", *features.columns))
    ranked = hashed.withColumn("_r", rank).collect()
    expected = sorted((r.order_item_id, r.label, "test" if r._r <= quotas[r.label] else "train") for r in ranked)
    got = sorted(tuple(r) for r in delivery.stratified_split(features).collect())
    assert got == expected
