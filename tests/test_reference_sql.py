"""Each query with reference SQL returns exactly the reference's rows."""

import pytest

from cartwheel.plans import queries as q
from cartwheel.plans.sql import available, reference_sql
from compare import diff, duck_rows, spark_rows

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    df = getattr(q, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(reference_sql(name), root, df.columns)
    assert not diff(got, want), diff(got, want)


ODD = NAMES


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    df = getattr(q, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(reference_sql(name), root, df.columns)
    assert not diff(got, want), diff(got, want)


def test_schemas_are_typed(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert q.baskets(spark, root).schema.simpleString() == \
        "struct<env:string,window_days:int,order_id:bigint,items:array<bigint>>"
    assert q.order_headers(spark, root).schema.simpleString() == \
        "struct<env:string,order_id:bigint,created_at:timestamp_ntz>"


@pytest.mark.parametrize("name", ["support_policy", "size_threshold", "copurchase_rules", "rule_lift",
                                  "tenant_rule_job"])
def test_doubles_agree_exactly(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    df = getattr(q, name)(spark, root)
    got = spark_rows(df, digits=None)
    want = duck_rows(reference_sql(name), root, df.columns, digits=None)
    assert not diff(got, want), diff(got, want)
