"""The figures behind the assistant's answers, for all logged questions at once.

What a question is answered with depends on its intent and on a few arguments. Each tool computes
the figures of all arguments that occur, from roll-ups as small as the vocabularies, and one join
hands them to the questions. An argument covers every value that contains it: ``Cycling`` also
stands for ``Cycling Accessories``. Which values those are is settled between distinct arguments
and distinct values, never for each question or order line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators import inventory, messages, rollups, suppliers

STOCK_FIGURES = ["eoq", "safety_stock_95", "reorder_point_95", "avg_daily_demand"]
_START = 3
#: Stands for an argument that was not given; no value contains this character.
_ANY = "\0"


def covered_values(arguments: DataFrame, values: DataFrame) -> DataFrame:
    """(argument, value) for every value that contains the argument, literally and ignoring case.

    Takes one column each, without repeats. Pairs are found by the argument's first characters,
    which must occur in the value, so arguments and values never all meet.
    """
    values = values.toDF("value").withColumn("_v", F.lower("value"))
    pieces = [F.expr(f"transform(sequence(1, length(_v)), at -> substring(_v, at, {size}))") for size in range(1, _START + 1)]
    places = values.where(F.length("_v") > 0).withColumn("_start", F.explode(F.array_distinct(F.concat(*pieces))))
    wanted = arguments.toDF("argument").where("argument is not null").withColumn("_a", F.lower("argument"))
    return (
        wanted.withColumn("_start", F.substring("_a", 1, _START))
        .join(places, "_start")
        .where(F.contains("_v", "_a"))
        .select("argument", "value")
    )


def _long(rows: DataFrame, intent: str, key: Column, subject: Column, figures: dict[str, str]) -> DataFrame:
    """(intent, key, subject, figure, value): one row for each figure; ``figures`` maps names to columns."""
    pairs = F.array(*[F.struct(F.lit(name).alias("figure"), F.col(column).cast("double").alias("value")) for name, column in figures.items()])
    return rows.select(F.lit(intent).alias("intent"), key.alias("key"), subject.cast("string").alias("subject"), F.inline(pairs))


def _same(names: list[str]) -> dict[str, str]:
    return {name: name for name in names}


def _supplier_figures(asked: DataFrame, lines: DataFrame) -> DataFrame:
    card = suppliers.supplier_scorecard(lines).select("supplier", "overall_score")
    named = covered_values(asked.where("intent = 'analyze_supplier'").select("department").distinct(), card.select("supplier"))
    best = Window.partitionBy("argument").orderBy(F.col("overall_score").desc_nulls_last(), "supplier")
    found = named.join(card, F.col("value") == F.col("supplier")).withColumn("place", F.row_number().over(best)).where("place = 1")
    return _long(found, "analyze_supplier", F.col("argument"), F.col("supplier"), _same(["overall_score"]))


def _stock_figures(asked: DataFrame, lines: DataFrame) -> DataFrame:
    """Of the first category that an argument covers; of every category where none is named (empty key)."""
    plan = inventory.inventory_plan(lines).select("category", *STOCK_FIGURES).checkpoint(eager=True)
    named = covered_values(asked.where("intent = 'check_inventory'").select("category").distinct(), plan.select("category"))
    first = named.groupBy("argument").agg(F.min("value").alias("category")).join(plan, "category")
    columns = ["argument", "category", *STOCK_FIGURES]
    found = first.select(*columns).union(plan.withColumn("argument", F.lit("")).select(*columns))
    return _long(found, "check_inventory", F.col("argument"), F.col("category"), _same(STOCK_FIGURES))


def _risk_key() -> Column:
    return F.concat_ws(_ANY, F.coalesce("category", F.lit(_ANY)), F.coalesce("shipping_mode", F.lit(_ANY)))


def _risk_figures(asked: DataFrame, lines: DataFrame) -> DataFrame:
    """Of the lines that category and mode cover; the mode is dropped where that leaves no line."""
    sums = {"late": "late_delivery", "delay": "delivery_delay_days"}
    parts = [f(c).alias(f"{name}_{kind}") for name, c in sums.items() for kind, f in (("sum", F.sum), ("n", F.count))]
    totals = [*[f"{name}_{kind}" for name in sums for kind in ("sum", "n")], "orders"]
    by_pair = lines.groupBy("product_category", "shipping_mode").agg(*parts, F.count(F.lit(1)).alias("orders"))
    # The roll-ups, stand for an argument that was not given.
    cube = by_pair.withColumnsRenamed({"product_category": "c", "shipping_mode": "m"}).cube("c", "m").agg(*[F.sum(t).alias(t) for t in totals])
    cube = cube.select(F.coalesce("c", F.lit(_ANY)).alias("covered"), F.coalesce("m", F.lit(_ANY)).alias("mode"), *totals).checkpoint(eager=True)
    pairs = asked.where("intent = 'delivery_risk'").select(_risk_key().alias("key"), "category", "shipping_mode").distinct()

    def covers(argument: str, values: DataFrame, name: str) -> DataFrame:
        found = covered_values(pairs.select(argument).distinct(), values.distinct()).toDF(f"of_{name}", name)
        return found.union(found.sparkSession.createDataFrame([(_ANY, _ANY)], found.schema))

    wide = pairs.select("key", F.coalesce("category", F.lit(_ANY)).alias("of_covered"), F.explode(F.array_distinct(F.array(
        F.coalesce("shipping_mode", F.lit(_ANY)), F.lit(_ANY)))).alias("of_mode"))
    matched = (
        wide.join(covers("category", cube.where(F.col("covered") != _ANY).select("covered"), "covered"), "of_covered")
        .join(covers("shipping_mode", cube.where(F.col("mode") != _ANY).select("mode"), "mode"), "of_mode")
        .join(cube, ["covered", "mode"])
        .groupBy("key", "of_mode")
        .agg(*[F.sum(t).alias(t) for t in totals])
    )
    # A named mode sorts after that mark, so it wins where it has lines.
    best = matched.groupBy("key").agg(F.max_by(F.struct(*totals), "of_mode").alias("t")).select(
        "key",
        F.try_divide("t.late_sum", "t.late_n").alias("late_probability"),
        F.try_divide("t.delay_sum", "t.delay_n").alias("avg_delay_days"),
        F.col("t.orders").alias("matching_orders"),
    )
    return _long(best, "delivery_risk", F.col("key"), F.lit("all"), _same(["late_probability", "avg_delay_days", "matching_orders"]))


def assistant_figures(questions: DataFrame, lines: DataFrame) -> DataFrame:
    """(message_id, intent, subject, figure, value) for every distinct logged question.

    ``subject`` is the supplier, category or region that a figure describes, a product's rank, or
    ``all``. Forecast and help questions have no figures here.
    """
    entities = messages.extract_message_entities(questions, lines).checkpoint(eager=True)
    tags = messages.tag_message_intent(questions, entities=entities)
    intent = F.col("intent")
    key = (
        F.when(intent == "query_data", F.col("time_period"))
        .when(intent == "analyze_supplier", F.col("department"))
        .when(intent == "check_inventory", F.coalesce("category", F.lit("")))
        .when(intent == "delivery_risk", _risk_key())
        .when(intent == "top_products", F.col("metric"))
        .otherwise(F.lit(""))
    )
    asked = tags.join(entities, "message_id").withColumn("key", key).checkpoint(eager=True)
    everything = F.lit("all")
    summary = _same(["total_orders", "total_revenue", "total_profit", "late_delivery_rate"])
    tables = [
        *[_long(rollups.slice_summary(lines, period), "query_data", F.lit(period), everything, summary) for period in ("all", "last_year")],
        _supplier_figures(asked, lines),
        _stock_figures(asked, lines),
        _risk_figures(asked, lines),
        *[_long(rollups.top_products(lines, metric, 10), "top_products", F.lit(metric), F.col("rank"), {"value": "value"}) for metric in ("revenue", "profit")],
        _long(rollups.compare_regions(lines), "compare_regions", F.lit(""), F.col("region"), _same(["total_orders", "total_revenue", "late_rate"])),
    ]
    # A few rows for each argument: adaptive execution sends them to the questions once their size is known.
    figures = reduce(DataFrame.union, tables).checkpoint(eager=True)
    return asked.select("message_id", "intent", "key").join(figures, ["intent", "key"]).select("message_id", "intent", "subject", "figure", "value")


def answer_quality_by_intent(questions: DataFrame, lines: DataFrame) -> DataFrame:
    """How often each intent is asked for, and how many of its questions name something known."""
    entities = messages.extract_message_entities(questions, lines).checkpoint(eager=True)
    asked = messages.tag_message_intent(questions, entities=entities).select("message_id", "intent").join(entities, "message_id")
    named = {"with_category": "category", "with_department": "department", "with_mode": "shipping_mode"}
    counts = asked.groupBy("intent").agg(
        F.count(F.lit(1)).alias("questions"),
        *[F.count(column).alias(name) for name, column in named.items()],
        F.count(F.coalesce(*named.values())).alias("with_any"),
    )
    intents = questions.sparkSession.createDataFrame([(name,) for _, name in messages.INTENT_GROUPS] + [("help",)], "intent string")
    filled = intents.join(counts, "intent", "left").na.fill(0)
    # Eight rows: one for each intent.
    total = F.sum("questions").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("questions").desc(), "intent"))
    return filled.select("intent", "questions", F.try_divide("questions", total).alias("share"), *named, "with_any", rank.cast("int").alias("rank"))
