"""Text and record formats of the stored stage outputs, with their readers.

Writers partition by env (and window) so every reader can prune to one run.
All formatting and parsing are column expressions; nothing passes through
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

from cartwheel import config
from cartwheel.functions.columns import format_list, parse_list, parse_long, split_fields

SEP = config.FIELD_SEP
WALLCLOCK_OUT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
WALLCLOCK_IN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

ORDER_ITEM_TEXT_SCHEMA = StructType([
    StructField("order_id", LongType()), StructField("item_id", LongType()),
    StructField("created_at", TimestampNTZType()), StructField("env", StringType())])

TENANT_RULE_SCHEMA = StructType([
    StructField("antecedent", ArrayType(LongType())), StructField("consequent", ArrayType(LongType())),
    StructField("confidence", DoubleType()), StructField("rank", IntegerType()),
    StructField("tenant_id", LongType()), StructField("same_tenant", BooleanType()),
    StructField("computed_at", TimestampNTZType()),
    StructField("env", StringType()), StructField("window_days", IntegerType())])


def _text_with_keys(spark: SparkSession, path: str, keys: list[tuple[str, str]]) -> DataFrame:
    """Read partitioned text with declared partition column types; a run without rows has no partitions."""
    schema = StructType([StructField("value", StringType())] +
                        [StructField(k, StringType() if t == "string" else IntegerType()) for k, t in keys])
    if not {k for k, _ in keys} <= set(spark.read.text(path).columns):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(path)


# ---------------------------------------------------------------- order items

def write_order_items(order_items: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless 'order_id,item_id,created_at' text, one folder per env."""
    (order_items.select("order_id", "item_id", "created_at", "env")
     .write.mode(mode).partitionBy("env")
     .option("timestampNTZFormat", WALLCLOCK_OUT).csv(path))


def read_order_items(spark: SparkSession, path: str) -> DataFrame:
    """Order items read back with a declared schema."""
    return (spark.read.schema(ORDER_ITEM_TEXT_SCHEMA).option("timestampNTZFormat", WALLCLOCK_IN)
            .option("mode", "FAILFAST").csv(path)
            .select(F.coalesce("env", F.lit("")).alias("env"), "order_id", "item_id", "created_at"))  # an empty name has no folder of its own


# ---------------------------------------------------------------- baskets

def write_baskets(baskets: DataFrame, path: str, files: int = config.BASKET_FILES,
                  mode: str = "errorifexists") -> None:
    """One basket per line, ids ascending and space-joined, at most ``files``
    files per (env, window).

    Rows are spread over ``files`` hash buckets of the order id inside each
    run, so a large run is still written by many tasks, and each bucket lands
    in one file.
    """
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(files))
    n_parts = max(files, int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (baskets.select("env", "window_days", bucket.alias("_b"),
                    F.array_join(F.array_sort("items"), " ").alias("value"))
     .repartition(n_parts, "env", "window_days", "_b").drop("_b")
     .write.mode(mode).partitionBy("env", "window_days").text(path))


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """(env, window_days, items) from basket text."""
    raw = _text_with_keys(spark, path, [("env", "string"), ("window_days", "int")])
    return raw.select("env", "window_days", parse_list(F.col("value"), " ").alias("items"))


# ---------------------------------------------------------------- itemsets

def itemset_line(items: Column, freq: Column) -> Column:
    """'{1,2}: 3' text of an itemset."""
    return F.concat(F.lit("{"), format_list(items), F.lit("}: "), freq.cast("string"))


def write_itemsets(itemsets: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """'{1,2}: 3' lines per (env, window)."""
    (itemsets.select("env", "window_days", itemset_line(F.col("items"), F.col("freq")).alias("value"))
     .write.mode(mode).partitionBy("env", "window_days").text(path))


ITEMSET_LINE = r"^\{([0-9,+-]*)\}: ([0-9]+)$"


def parse_itemsets(lines: DataFrame) -> DataFrame:
    """Itemset lines parsed back; lines not of the form are dropped."""
    ok = lines.where(F.col("value").rlike(ITEMSET_LINE))
    return ok.select("env", "window_days",
                     F.array_sort(parse_list(F.regexp_extract("value", ITEMSET_LINE, 1))).alias("items"),
                     parse_long(F.regexp_extract("value", ITEMSET_LINE, 2)).alias("freq"))


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Itemset text read back per (env, window)."""
    return parse_itemsets(_text_with_keys(spark, path, [("env", "string"), ("window_days", "int")]))


# ---------------------------------------------------------------- rules

def rule_line(antecedent: Column, consequent: Column, confidence: Column) -> Column:
    """'{1,2} => {3}: 0.5' text of a rule."""
    return F.concat(F.lit("{"), format_list(antecedent), F.lit("} => {"), format_list(consequent),
                    F.lit("}: "), confidence.cast("string"))


def write_rules(rules: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """'{1,2} => {3}: 0.5' lines per (env, window)."""
    (rules.select("env", "window_days",
                  rule_line(F.col("antecedent"), F.col("consequent"), F.col("confidence")).alias("value"))
     .write.mode(mode).partitionBy("env", "window_days").text(path))


_NUM = r"[-+0-9.eE]+|NaN|Infinity|-Infinity"
RULE_LINE = r"^\{([0-9,+-]*)\} => \{([0-9,+-]*)\}: (" + _NUM + r")$"
RULE_LINE_ANNOTATED = r"^\{([0-9,+-]*)\} => \{([0-9,+-]*)\}: \(confidence: (" + _NUM + r");.*\)$"


def parse_rules(lines: DataFrame) -> DataFrame:
    """Rule lines parsed back, plain or annotated; other lines are dropped."""
    plain = F.col("value").rlike(RULE_LINE)
    annotated = F.col("value").rlike(RULE_LINE_ANNOTATED)

    def grp(i: int) -> Column:
        return F.when(plain, F.regexp_extract("value", RULE_LINE, i)).otherwise(
            F.regexp_extract("value", RULE_LINE_ANNOTATED, i))

    return (lines.where(plain | annotated)
            .select("env", "window_days", F.array_sort(parse_list(grp(1))).alias("antecedent"),
                    F.array_sort(parse_list(grp(2))).alias("consequent"),
                    grp(3).try_cast("double").alias("confidence")))


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Rule text read back per (env, window)."""
    return parse_rules(_text_with_keys(spark, path, [("env", "string"), ("window_days", "int")]))


# ---------------------------------------------------------------- keywords

def keyword_line(item_id: Column, tenant_id: Column, keywords: Column) -> Column:
    """'item \\001 tenant \\001 kw,kw' text; NULLs become empty fields."""
    return F.concat_ws(SEP, item_id.cast("string"), F.coalesce(tenant_id.cast("string"), F.lit("")),
                       F.coalesce(F.array_join(keywords, ","), F.lit("")))


def write_keywords(keywords: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """'item \\001 tenant \\001 kw,kw' lines per env."""
    (keywords.select("env", keyword_line(F.col("item_id"), F.col("tenant_id"), F.col("keywords"))
                     .alias("value"))
     .write.mode(mode).partitionBy("env").text(path))


def parse_keywords(lines: DataFrame) -> DataFrame:
    """Keyword lines parsed back; empty words are dropped."""
    f = split_fields("value")
    return lines.select(
        "env", parse_long(F.get(f, 0)).alias("item_id"), parse_long(F.get(f, 1)).alias("tenant_id"),
        F.filter(F.split(F.coalesce(F.get(f, 2), F.lit("")), ",", -1), lambda w: w != "").alias("keywords"))


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Keyword text read back per env."""
    return parse_keywords(_text_with_keys(spark, path, [("env", "string")]))


# ---------------------------------------------------------------- item groups

def item_group_line(df: DataFrame) -> Column:
    """Five U+0001 fields: items, freq, tenant, keywords, computed_at; NULL -> ''."""
    parts = [format_list(F.col("items")), F.col("freq").cast("string"),
             F.col("tenant_id").cast("string"), F.array_join("keywords", ","),
             F.date_format("computed_at", "yyyy-MM-dd HH:mm:ss")]
    return F.concat_ws(SEP, *[F.coalesce(p, F.lit("")) for p in parts])


def write_item_group_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Five-field item-group lines per (env, window)."""
    lines.select("env", "window_days", F.col("line").alias("value")) \
        .write.mode(mode).partitionBy("env", "window_days").text(path)


# ---------------------------------------------------------------- thresholds, tenant rules

def write_thresholds(thresholds: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Run thresholds as Parquet per (env, window)."""
    thresholds.write.mode(mode).partitionBy("env", "window_days").parquet(path)


def write_tenant_rules(rules: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Attributed rules as JSON records partitioned by env and window."""
    (rules.select(*[f.name for f in TENANT_RULE_SCHEMA.fields])
     .write.mode(mode).partitionBy("env", "window_days")
     .option("timestampNTZFormat", WALLCLOCK_OUT).json(path))


def read_tenant_rules(spark: SparkSession, path: str) -> DataFrame:
    """Attributed rule records read back with their declared types."""
    return (spark.read.schema(TENANT_RULE_SCHEMA).option("timestampNTZFormat", WALLCLOCK_IN)
            .option("mode", "FAILFAST").json(path)
            .select("env", "window_days", "antecedent", "consequent", "confidence", "rank",
                    "tenant_id", "same_tenant", "computed_at"))
