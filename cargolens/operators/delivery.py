"""Late-delivery classification: value codes, features, split, weights, model, scoring.

Categorical inputs are coded by the sorted position of each distinct value
(a small code table per column, joined back; adaptive execution broadcasts it
once its real size is known). The train/test split is stratified and seeded:
rows are ranked inside their class by a seeded hash, with the running count
split into hash ranges so no single task sorts a whole class. The model is a
boosted-tree classifier, fitted and applied on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators.boosting import BoostedTrees, fit_boosted_trees

CATEGORICAL = ["product_category", "region", "shipping_mode", "customer_segment", "department"]
NUMERIC = [
    "unit_price", "quantity", "revenue", "discount_percent", "profit_margin",
    "scheduled_shipping_days", "order_month", "order_quarter", "order_day_of_week",
]
CODES = [f"{c}_code" for c in CATEGORICAL]
PRODUCTS = {
    "price_x_quantity": ("unit_price", "quantity"),
    "discount_x_price": ("discount_percent", "unit_price"),
    "scheduled_x_quantity": ("scheduled_shipping_days", "quantity"),
}
# The 17 classifier features, in order. Actual shipping days and the delay are
# left out on purpose: they reveal the label.
DELIVERY_FEATURES = NUMERIC + CODES + list(PRODUCTS)

UNSEEN_CODE = -1
MISSING_CODE = 0

# Boosting settings: rounds, depth, learning rate, row and feature sampling, seed.
GBT_PARAMS = {"maxIter": 200, "maxDepth": 6, "stepSize": 0.05, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8", "seed": 42}

SPLIT_SEED = 42
TEST_FRACTION = 0.2
# Hash ranges for the running count inside each class: the top 20 bits of a
# 64-bit hash give about a million ranges, so even 10^12 rows leave about a
# million rows per window partition, while small inputs just leave most empty.
RANGE_BITS = 20


def label_encode(lines: DataFrame) -> DataFrame:
    """(column, value, code): each column's distinct values sorted by code point, coded 0, 1, ...

    One scan: every line contributes a (column, value) pair per categorical
    column, and the distinct pairs are found with one map-side-combined
    aggregation.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL]))
    values = lines.select(pairs.alias("p")).select("p.column", "p.value").distinct()
    # One window partition per column, each as large as that column's vocabulary.
    code = F.row_number().over(Window.partitionBy("column").orderBy(F.col("value").asc_nulls_first())) - 1
    return values.withColumn("code", code.cast("int"))


# Code tables up to this many rows are broadcast to the rows being coded.
MAX_BROADCAST_CODES = 1_000_000


def apply_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``<column>_code`` for each categorical column: unseen values -1, missing 0.

    The code table is materialised once (a reliable checkpoint; it has one row
    per distinct value) and its size checked: below the bound it is broadcast,
    so the coded rows are never shuffled; above it, ordinary joins are used.
    """
    codes = codes.checkpoint(eager=True)
    small = codes.count() <= MAX_BROADCAST_CODES
    out = df
    for c in CATEGORICAL:
        table = codes.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        table = F.broadcast(table) if small else table
        out = out.join(table, out[c].eqNullSafe(F.col(f"_v_{c}")), "left")
        coded = F.when(F.col(c).isNull(), F.lit(MISSING_CODE)).otherwise(F.coalesce(F.col(f"_c_{c}"), F.lit(UNSEEN_CODE)))
        out = out.withColumn(f"{c}_code", coded).drop(f"_v_{c}", f"_c_{c}")
    return out


def _feature_columns() -> list[Column]:
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC + CODES]
    cols += [(F.col(a).cast("double") * F.col(b).cast("double")).alias(n) for n, (a, b) in PRODUCTS.items()]
    return cols


def delivery_features(lines: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The 17 features and the label for every line with a known late flag.

    Products are formed from the raw values first; then every null feature is 0.
    """
    codes = codes if codes is not None else label_encode(lines)
    labelled = lines.where(F.col("late_delivery").isNotNull())
    coded = apply_codes(labelled, codes)
    feats = coded.select("order_item_id", *_feature_columns(), F.col("late_delivery").cast("int").alias("label"))
    return feats.na.fill(0.0, subset=DELIVERY_FEATURES)


def _class_quotas(per_class: DataFrame, test_fraction: float) -> DataFrame:
    """Test rows per class: floor or ceiling of t * n_c / n, summing to t = ceil(f * n).

    ``per_class`` has one row per label with its row count ``n_c``. Classes
    with the largest remainders take the leftover rows (ties: larger class,
    then lower label).
    """
    everything = Window.partitionBy()
    n = F.sum("n_c").over(everything)
    frac = F.lit(Decimal(str(test_fraction)))
    t = F.ceil(n * frac)
    staged = per_class.select("label", "n_c", t.alias("t"), n.alias("n"))
    exact = F.col("t") * F.col("n_c") / F.col("n")
    base = F.floor(exact)
    staged = staged.withColumns({"_base": base, "_rem": exact - base})
    short = F.col("t") - F.sum("_base").over(everything)
    order = F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col("n_c").desc(), F.col("label")))
    return staged.select("label", (F.col("_base") + F.when(order <= short, 1).otherwise(0)).alias("quota"))


def _hashed(features: DataFrame, seed: int) -> DataFrame:
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in features.columns])
    return features.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - RANGE_BITS))


def _cut_ranges(per_range: DataFrame, test_fraction: float) -> DataFrame:
    """Per class: the hash range holding its last test row, and how many test rows it holds.

    Columns: label, _cut (range id; null when the class has no test rows),
    _need (test rows inside the cut range).
    """
    quotas = _class_quotas(per_range.groupBy("label").agg(F.sum("_k").alias("n_c")), test_fraction)
    upto = Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_range.withColumn("_cum", F.sum("_k").over(upto)).join(F.broadcast(quotas), "label")
    first_reaching = cum.where((F.col("quota") > 0) & (F.col("_cum") >= F.col("quota"))).groupBy("label").agg(
        F.min_by(F.struct("_b", (F.col("quota") - (F.col("_cum") - F.col("_k"))).alias("_need")), "_b").alias("_c")
    )
    return quotas.join(first_reaching, "label", "left").select(
        "label", F.col("_c._b").alias("_cut"), F.coalesce(F.col("_c._need"), F.lit(0)).alias("_need")
    )


def assign_split(features: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split`` (train/test): a seeded, stratified 80/20 split that keeps class shares.

    Within each class, rows are ordered by a seeded 64-bit hash of all their
    values (identical rows tie, and it does not matter which of them goes
    where); the first ``quota`` rows are test. The hash's top bits cut the
    order into about a million ranges. Counting rows per range (one map-side
    combined aggregate) finds, per class, the one range where the test rows
    end. Rows in earlier ranges are test and rows in later ranges train, by a
    comparison against a one-row-per-class table; only the rows of the cut
    range are ranked with a window. No shuffle of all rows is needed.
    """
    # Three passes read the hashed rows (range counts, the bulk, the cut
    # range): materialise them once in the shared folder instead of deriving
    # the features three times.
    hashed = _hashed(features, seed).checkpoint(eager=True)
    per_range = hashed.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_k"))
    cuts = _cut_ranges(per_range, test_fraction)
    # ``cuts`` has one row per class.
    marked = hashed.join(F.broadcast(cuts), "label")
    cut = F.col("_cut")
    outside = marked.where(cut.isNull() | (F.col("_b") != cut)).withColumn(
        "split", F.when(cut.isNotNull() & (F.col("_b") < cut), "test").otherwise("train")
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_h", *features.columns))
    inside = marked.where(F.col("_b") == cut).withColumn(
        "split", F.when(rank <= F.col("_need"), "test").otherwise("train")
    )
    cols = [*features.columns, "split"]
    return outside.select(*cols).unionByName(inside.select(*cols))


def split_class_counts(features: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Per class: rows (n_c) and test rows (quota) of :func:`assign_split`, from counts alone."""
    counts = features.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    return counts.join(_class_quotas(counts, test_fraction), "label")


def stratified_split(features: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """(order_item_id, label, split) for every feature row."""
    return assign_split(features, seed, test_fraction).select("order_item_id", "label", "split")


def _weight(negatives: Column, positives: Column) -> Column:
    return negatives.cast("double") / F.greatest(positives, F.lit(1)).cast("double")


def class_weight(split_rows: DataFrame) -> DataFrame:
    """Training class counts and the late-class weight negatives / max(positives, 1)."""
    train = split_rows.where(F.col("split") == "train")
    counts = train.agg(
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    return counts.withColumn("pos_weight", _weight(F.col("negatives"), F.col("positives")))


def class_weight_from_counts(class_counts: DataFrame) -> DataFrame:
    """The same row as :func:`class_weight`, from :func:`split_class_counts` (no row-level split)."""
    train = F.col("n_c") - F.col("quota")
    counts = class_counts.agg(
        F.coalesce(F.sum(F.when(F.col("label") == 0, train)), F.lit(0)).cast("bigint").alias("negatives"),
        F.coalesce(F.sum(F.when(F.col("label") == 1, train)), F.lit(0)).cast("bigint").alias("positives"),
    )
    return counts.withColumn("pos_weight", _weight(F.col("negatives"), F.col("positives")))


# Training rows per partition: boosting runs several short jobs per tree, so
# small partitions mostly add task overhead; at least a few partitions keep
# several cores busy on small inputs.
ROWS_PER_TRAINING_PARTITION = 40_000
MIN_TRAINING_PARTITIONS = 4


def balanced_for_training(df: DataFrame) -> DataFrame:
    """Materialise training rows in evenly filled partitions.

    Boosting makes several passes over the rows per tree, and each pass waits
    for its slowest task; rows that arrive from joins and windows can sit in a
    few partitions. A round-robin repartition (one shuffle) to as many
    partitions as the rows justify keeps every pass short and each partition
    bounded, however many rows there are. The caller unpersists the result.
    """
    balanced = df.repartition(training_partitions(df.count())).persist()
    balanced.count()
    return balanced


def training_partitions(rows: int) -> int:
    return max(MIN_TRAINING_PARTITIONS, -(-rows // ROWS_PER_TRAINING_PARTITION))


def train_delivery_model(split_features: DataFrame, params: dict | None = None) -> BoostedTrees:
    """Fit the boosted-tree classifier on the train rows, late rows weighted by pos_weight."""
    weights = class_weight(split_features)
    train = (
        split_features.where(F.col("split") == "train")
        .crossJoin(F.broadcast(weights.select("pos_weight")))
        .withColumn("weight", F.when(F.col("label") == 1, F.col("pos_weight")).otherwise(F.lit(1.0)))
    )
    settings = {**GBT_PARAMS, **(params or {})}
    return fit_boosted_trees(
        train,
        DELIVERY_FEATURES,
        rounds=settings["maxIter"],
        depth=settings["maxDepth"],
        rate=settings["stepSize"],
        row_share=settings["subsamplingRate"],
        feature_share=float(settings["featureSubsetStrategy"]),
        seed=settings["seed"],
    )


def late_probability(model: BoostedTrees, features: DataFrame) -> DataFrame:
    """Add ``late_probability`` (probability of class 1) from a fitted classifier."""
    return features.withColumn("late_probability", model.probability(DELIVERY_FEATURES))


def holdout_predictions(model: BoostedTrees, split_features: DataFrame) -> DataFrame:
    """(order_item_id, label, probability, prediction) for the test rows."""
    test = split_features.where(F.col("split") == "test")
    p = late_probability(model, test)
    return p.select(
        "order_item_id",
        F.col("label").cast("int").alias("label"),
        F.col("late_probability").alias("probability"),
        (F.col("late_probability") > 0.5).cast("int").alias("prediction"),
    )


def score_scenarios(scenarios: DataFrame, model: BoostedTrees, codes: DataFrame) -> DataFrame:
    """Late-delivery probability, prediction and risk level for hypothetical orders.

    Categorical inputs are coded as given (no trimming or case folding):
    unseen values -1, missing 0. Missing numbers are 0.
    """
    coded = apply_codes(scenarios, codes)
    feats = coded.select("scenario_id", *_feature_columns()).na.fill(0.0, subset=DELIVERY_FEATURES)
    p = F.col("late_probability")
    return late_probability(model, feats).select(
        "scenario_id",
        (p > 0.5).cast("int").alias("late_prediction"),
        p.alias("late_probability"),
        (F.lit(1.0) - p).alias("on_time_probability"),
        F.when(p > 0.7, "High").when(p > 0.4, "Medium").otherwise("Low").alias("risk_level"),
    )


#: Order statuses of lines whose delivery is settled, and of lines still open.
SETTLED = ["COMPLETE", "CLOSED"]
OPEN = ["PENDING", "PENDING_PAYMENT", "PROCESSING", "ON_HOLD", "PAYMENT_REVIEW"]


def settled_lines(lines: DataFrame) -> DataFrame:
    """Lines whose outcome is final and known: what the risk of open lines is learnt from."""
    return lines.where(F.col("order_status").isin(SETTLED) & F.col("late_delivery").isNotNull())


def open_order_risk(lines: DataFrame, model: BoostedTrees | None, codes: DataFrame) -> DataFrame:
    """Late-delivery probability and risk level of every open line; both null without a model.

    Only what is known when an order is placed goes into the score.
    """
    known = apply_codes(lines.where(F.col("order_status").isin(OPEN)), codes)
    rows = known.select("order_id", "order_item_id", "region", "shipping_mode", *_feature_columns()).na.fill(0.0, subset=DELIVERY_FEATURES)
    scored = rows.withColumn("late_probability", F.lit(None).cast("double")) if model is None else late_probability(model, rows)
    p = F.col("late_probability")
    level = F.when(p > 0.7, "High").when(p > 0.4, "Medium").when(p.isNotNull(), "Low")
    return scored.select("order_id", "order_item_id", "region", "shipping_mode", "revenue", "late_probability", level.alias("risk_level"))


def feature_importance(model: BoostedTrees | PipelineModel | None, names: list[str], spark, n: int = 15) -> DataFrame:
    """The n most important features (ties by name), from a fitted tree ensemble.

    Importances are normalised over ``names`` so they sum to 1 before the cut.
    No model gives no rows.
    """
    schema = "rank int, feature string, importance double"
    if model is None:
        return spark.createDataFrame([], schema)
    found = model.importance(len(names)) if isinstance(model, BoostedTrees) else model.stages[-1].featureImportances.toArray()
    raw = found.tolist()[: len(names)]
    total = sum(raw)
    values = [(name, (v / total) if total > 0 else 0.0) for name, v in zip(names, raw)]
    df = spark.createDataFrame(values, "feature string, importance double")
    order = [F.col("importance").desc(), F.col("feature").asc()]
    # One row per model feature: a few dozen rows.
    return (
        df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .where(F.col("rank") <= n)
        .select("rank", "feature", "importance")
    )
