"""Single-operator cases: parsing, policy, thresholds, cycles and publication."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.columns import keep_quantile, refresh_cycle
from cartwheel.operators import keywords, publish, support
from cartwheel.sources import parsers

SEP = "\u0001"
RAW = "env string, cdate date, line string"
D = dt.date(2026, 12, 2)


def test_header_field_counts_and_bad_values(spark):
    # Made-up raw header rows: good, wrong field counts, bad id, bad times.
    rows = [("v1", D, f"1{SEP}2026-11-01 10:00:00.0"), ("v1", D, "2"),
            ("v1", D, f"3{SEP}2026-11-01 10:00:00{SEP}x"), ("v1", D, f" 4{SEP}2026-11-01 10:00:00"),
            ("v1", D, f"5{SEP}0000-00-00 00:00:00"), ("v1", D, f"6{SEP}null"), ("v1", D, f"7{SEP}"),
            ("v1", D, f"8{SEP}2026-02-30 10:00:00"), ("v1", D, f"9{SEP}2026-11-01 10:00:00"),
            ("v1", D, f"9{SEP}2026-11-01 10:00:00"), ("v1", dt.date(2026, 11, 28), f"10{SEP}2026-11-01 10:00:00")]
    raw = spark.createDataFrame(rows, RAW)
    good = parsers.order_headers(raw, D)
    assert sorted(r.order_id for r in good.collect()) == [1, 9, 9]
    assert good.count() == 3
    bad = {r.line: r.reason for r in parsers.malformed_lines(
        raw, spark.createDataFrame([], RAW), spark.createDataFrame([], RAW),
        spark.createDataFrame([], RAW)).collect()}
    assert bad["2"] == "field_count"
    assert bad[f"3{SEP}2026-11-01 10:00:00{SEP}x"] == "field_count"
    assert bad[f" 4{SEP}2026-11-01 10:00:00"] == "bad_id"
    assert bad[f"5{SEP}0000-00-00 00:00:00"] == "bad_time"
    assert bad[f"8{SEP}2026-02-30 10:00:00"] == "bad_time"


def test_order_line_sku_routing(spark):
    # Made-up raw order lines: SKU, the text null, a junk SKU, an empty tenant.
    rows = [("v1", D, SEP.join(["2026-11-01 10:00:00.0", "7", "1", "55", "Tea "])),
            ("v1", D, SEP.join(["2026-11-01 10:00:00.0", "7", "1", "null", ""])),
            ("v1", D, SEP.join(["2026-11-01 10:00:00.0", "7", "1", "x1", "a"])),
            ("v1", D, SEP.join(["2026-11-01 10:00:00.0", "", "2", "56", "b"]))]
    got = sorted(parsers.order_lines(spark.createDataFrame(rows, RAW), D).collect(),
                 key=lambda r: (r.order_id, r.sku_id or 0))
    assert [(r.order_id, r.sku_id, r.tenant_id, r.listed_name) for r in got] == [
        (1, None, 7, ""), (1, 55, 7, "Tea "), (2, 56, None, "b")]


def test_tokens_keep_domain_words(spark):
    names = spark.createDataFrame([("v1", 1, "绿茶和陶瓷茶杯，500ml")], "env string, item_id long, display_name string")
    lex = spark.createDataFrame([("和", 1, "c"), ("绿茶", 1, "n"), ("陶瓷", 1, "n"), ("茶", 1, "n"),
                                 ("茶杯", 1, "n")], "word string, freq long, pos string")
    toks = keywords.item_tokens(names, lex).orderBy("position").collect()
    assert [t.token for t in toks] == ["绿茶", "和", "陶瓷", "茶杯", "，", "500ml"]
    assert "".join(t.token for t in toks) == "绿茶和陶瓷茶杯，500ml"
    latest = names.select("env", "item_id", F.lit(1).cast("bigint").alias("tenant_id"))
    kw = keywords.item_keywords(latest, keywords.item_tokens(names, lex)).first()
    assert kw.keywords == ["绿茶", "陶瓷", "茶杯", "500ml"]


def _policy(spark, env, window, n, level=0):
    counts = spark.createDataFrame([(env, window, n)], "env string, window_days int, n_baskets bigint")
    return support.support_policy(counts, level).first()


def test_support_policy_counts(spark):
    assert _policy(spark, "demo", 90, 187).min_count == 6
    assert _policy(spark, "demo", 180, 1000).min_count == 10
    assert _policy(spark, "v2", 14, 1000).min_count == 1600
    row = _policy(spark, "v1", 7, 50_000, level=2)
    assert row.min_support == pytest.approx(0.000025)
    assert _policy(spark, "v1", 7, 50_000).min_count == 1
    assert _policy(spark, "zz", 7, 10_000).min_count == 1


def _sets(spark, counts):
    return spark.createDataFrame([("v1", 7, [i], c) for i, c in enumerate(counts)],
                                 "env string, window_days int, items array<bigint>, freq bigint")


def test_size_threshold_and_prune(spark):
    counts = [1, 1, 2, 2, 3, 3, 5, 8, 13, 21]
    sets = _sets(spark, counts)
    t = support.size_threshold(sets, target=4, trigger=5).first()
    assert t.triggered and t.threshold == pytest.approx(4.8)
    kept = sorted(r.freq for r in support.prune_itemsets(sets, support.size_threshold(sets, 4, 5)).collect())
    assert kept == [5, 8, 13, 21]
    t = support.size_threshold(sets, target=4, trigger=10).first()
    assert not t.triggered and t.threshold == 0
    assert support.prune_itemsets(sets, support.size_threshold(sets, 4, 10)).count() == 10
    flat = _sets(spark, [2] * 10)
    assert support.size_threshold(flat, 4, 5).first().threshold == pytest.approx(3.0)
    assert support.prune_itemsets(flat, support.size_threshold(flat, 4, 5)).count() == 0


def test_approx_threshold_within_bounds(spark):
    counts = [1, 1, 2, 2, 3, 3, 5, 8, 13, 21]
    t = support.approx_size_threshold(_sets(spark, counts), 4, 5).first()
    assert t.triggered and 3 + 1 <= t.threshold <= 5 + 1


def test_keep_quantile_rounds_half_up(spark):
    row = spark.range(1).select(keep_quantile(F.lit(1_280_000), F.lit(1_000_000)).alias("k")).first()
    assert row.k == pytest.approx(0.2187)


def test_refresh_cycles():
    assert refresh_cycle(dt.datetime(2017, 1, 12, 23, 59, 59)) == (0, dt.datetime(2017, 1, 10), 0)
    assert refresh_cycle(dt.datetime(2017, 1, 13)) == (1, dt.datetime(2017, 1, 13), 1)
    assert refresh_cycle(dt.datetime(2017, 1, 20, 12)) == (3, dt.datetime(2017, 1, 19), 1)
    assert refresh_cycle(dt.datetime(2026, 12, 2, 6)) == (1204, dt.datetime(2026, 12, 1), 0)


GROUPS = "table_name string, env string, timefield string, item_list string, frequency bigint, " \
         "tenant_id bigint, keywords string, time timestamp_ntz"


def _served(spark, rows):
    return spark.createDataFrame(rows, GROUPS)


def test_freshness_gate_and_pointer(spark):
    as_of = dt.datetime(2017, 1, 20, 12)
    routing = publish.slot_routing(publish.env_frame(spark, ["v1"]), as_of)
    fresh = dt.datetime(2017, 1, 19)
    rows = [("v1_1", "v1", w, "1", 2, 10, "", fresh) for w in ("7", "30", "90", "180")]
    pointer = spark.createDataFrame([("item_group_v1", "v1")], "tablename string, sign string")
    gate = publish.freshness_gate(_served(spark, rows), routing)
    assert gate.first().ready
    assert publish.pointer_update(pointer, gate).first().sign == "v1_1"
    stale = rows[:3] + [("v1_1", "v1", "180", "1", 2, 10, "", dt.datetime(2017, 1, 18, 23, 59, 59))]
    gate = publish.freshness_gate(_served(spark, stale), routing)
    assert not gate.first().ready
    assert publish.pointer_update(pointer, gate).first().sign == "v1"
    missing = publish.freshness_gate(_served(spark, rows[:3]), routing).first()
    assert missing.n180 == 0 and not missing.ready


RULES = "antecedent string, consequent string, confidence double, tenant string, same_tenant string, " \
        "env string, timefield string, time timestamp_ntz"


def test_replace_slice_is_idempotent(spark):
    t = dt.datetime(2017, 1, 1)
    served = spark.createDataFrame([("1", "2", 0.5, "10", "True", "v1", "180", t),
                                    ("1", "2", 0.5, "10", "True", "v1", "180", t),
                                    ("1", "3", 0.5, "10", "True", "v1", "90", t),
                                    ("1", "3", 0.5, "10", "True", "v2", "180", t)], RULES)
    empty = spark.createDataFrame([], RULES)
    once = publish.replace_slice(served, empty, "v1", 180)
    assert sorted((r.env, r.timefield) for r in once.collect()) == [("v1", "90"), ("v2", "180")]
    new = spark.createDataFrame([("4", "5", 0.9, "none", "False", "v1", "180", t)], RULES)
    a = publish.replace_slice(served, new, "v1", 180)
    b = publish.replace_slice(a, new, "v1", 180)
    assert sorted(a.collect()) == sorted(b.collect())


def test_expire_and_append_keeps_current_cycle(spark):
    rows = [("v1", "v1", "7", "1", 2, 10, "", dt.datetime(2017, 1, 14)),
            ("v1", "v1", "7", "2", 2, 10, "", dt.datetime(2017, 1, 19)),
            ("v1", "v1", "30", "3", 2, 10, "", dt.datetime(2017, 1, 14))]
    out = publish.expire_and_append(_served(spark, rows), _served(spark, []), "v1", 7,
                                    dt.datetime(2017, 1, 19))
    assert sorted(r.item_list for r in out.collect()) == ["2", "3"]


def test_decimal_policy_is_exact(spark):
    # 0.00002 * 50,000 is exactly 1: floating point would give 1.0000000000000002.
    assert Decimal("0.00002") * 50_000 == 1
    assert _policy(spark, "v1", 7, 50_000).min_count == 1


def test_export_takes_inactive_slots_only(spark):
    from cartwheel.sources import jdbc
    t = dt.datetime(2017, 1, 19)
    groups = _served(spark, [("v1", "v1", "7", "1", 2, 10, "", t), ("v1_1", "v1", "7", "2", 2, 10, "", t),
                             ("qa", "qa", "7", "3", 2, 10, "", t)])
    pointer = spark.createDataFrame([("item_group_v1", "v1_1")], "tablename string, sign string")
    inactive = jdbc.inactive_slot_rows(groups, pointer)
    assert sorted(r.item_list for r in inactive.collect()) == ["1", "3"]
    frame = jdbc.group_export_frame(inactive)
    assert frame.columns[:7] == ["itemidList", "frequency", "tenantid", "env", "timefield", "itemname", "time"]


def test_latest_snapshot_per_env(spark):
    rows = [("v1", dt.date(2026, 12, 2), f"1{SEP}2026-11-01 10:00:00"),
            ("v1", dt.date(2026, 11, 28), f"2{SEP}2026-11-01 10:00:00"),
            ("v2", dt.date(2026, 11, 28), f"3{SEP}2026-11-01 10:00:00")]
    got = sorted((r.env, r.order_id) for r in parsers.order_headers(spark.createDataFrame(rows, RAW), "latest").collect())
    assert got == [("v1", 1), ("v2", 3)]


def test_replace_group_slice_is_idempotent(spark):
    t = dt.datetime(2017, 1, 19)
    served = _served(spark, [("v1", "v1", "7", "1", 2, 10, "", t), ("v1", "v1", "7", "1", 2, 10, "", t),
                             ("v1", "v1", "30", "2", 2, 10, "", t), ("v1_1", "v1", "7", "3", 2, 10, "", t)])
    new = _served(spark, [("v1", "v1", "7", "9", 4, 10, "tea", t)])
    once = publish.replace_group_slice(served, new, "v1", "v1", 7)
    twice = publish.replace_group_slice(once, new, "v1", "v1", 7)
    assert sorted(r.item_list for r in once.collect()) == ["2", "3", "9"]
    assert sorted(once.collect()) == sorted(twice.collect())
