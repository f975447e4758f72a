"""Splits, folds, fitted transforms and the processed bundle."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from credora import schema as S
from credora.operators import sampling as SM
from credora.operators.transforms import Preprocessor
from credora.plans import preparation as PR
from conftest import compare_sql, duck

KEYS = {"impute_median": ["id"], "impute_mode": ["id"], "standard_scale": ["id"], "one_hot": ["id"]}


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    compare_sql(getattr(PR, name)(spark, path), path, getattr(PR, name.upper() + "_SQL"), KEYS[name],
                rel=1e-9, abs_=1e-9)


def test_split_sizes_exact(spark):
    for n in (1500, 150):
        df = spark.range(n).select(F.col("id"), (F.col("id") % 5 == 0).cast("int").alias(S.LABEL))
        got = {r.split: r["count"] for r in SM.stratified_split(df).groupBy("split").count().collect()}
        held = math.ceil(0.3 * n)
        assert got["test"] == math.ceil(held / 2) and got["validation"] == held - math.ceil(held / 2)
    assert [SM.split_quotas({0: 1200, 1: 300})[c] for c in (0, 1)] == [(180, 360), (45, 90)]


def test_split_repeats_and_ignores_partitioning(spark, medium):
    a = PR.stratified_split(spark, medium).toPandas().set_index("id")["split"]
    b = PR.stratified_split(spark, medium)
    b = SM.stratified_split(b.drop("split").repartition(7)).toPandas().set_index("id")["split"]
    assert (a.sort_index() == b.sort_index()).all()
    sizes = a.value_counts()
    n = len(a)
    held = math.ceil(0.3 * n)
    assert sizes["test"] == math.ceil(held / 2) and sizes["validation"] == held - math.ceil(held / 2)


def test_folds_balanced(spark, medium):
    pdf = PR.stratified_kfold(spark, medium).toPandas()
    sizes = pdf.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 5
    for _, g in pdf.groupby(S.LABEL):
        per = g.groupby("fold").size()
        assert per.max() - per.min() <= 1


def test_nested_folds(spark, medium):
    df = PR.stratified_split(spark, medium)
    outer, inner = SM.nested_folds(df)
    o = outer.toPandas()
    i = inner.toPandas()
    for f in range(5):
        part = i[i.outer_fold == f]
        assert set(part.id) == set(o[o.outer_fold != f].id)
        sizes = part.groupby("inner_fold").size()
        assert sizes.max() - sizes.min() <= 1


def test_preprocessor_worked_example(spark):
    # made-up values with one gap in each column
    df = spark.createDataFrame([(1.0, 2), (2.0, 1), (3.0, 2), (4.0, 1), (None, None)], "x double, c int")
    model = Preprocessor(numeric=["x"], categorical=["c"]).fit(df)
    st = model.statistics()
    assert st["medians"]["x"] == 2.5 and st["modes"]["c"] == 1.0
    out = model.transform(df).toPandas()
    assert out["x"].mean() == pytest.approx(0.0) and out["x"].std(ddof=0) == pytest.approx(1.0)
    assert list(out.columns) == ["x", "c_1", "c_2"]
    unseen = model.transform(spark.createDataFrame([(1.0, 3)], "x double, c int")).collect()[0]
    assert (unseen.c_1, unseen.c_2) == (0.0, 0.0)
    const = Preprocessor(numeric=["x"]).fit(spark.createDataFrame([(5.0,), (5.0,)], "x double"))
    assert [r.x for r in const.transform(spark.createDataFrame([(5.0,), (7.0,)], "x double")).collect()] == [0.0, 0.0]


def test_bundle_fits_on_train_only(spark, medium):
    rows = PR.prepare_processed_bundle(spark, medium, n=44)
    pdf = rows.toPandas()
    assert list(pdf.columns[:3]) == ["id", "split", S.LABEL]
    assert list(pdf.columns[-2:]) == ["ever_severe_delq_0", "ever_severe_delq_1"]
    assert len(pdf.columns) == 3 + 45
    train = pdf[pdf.split == "train"]
    for c in ["limit_bal", "bill_std", "pay_ratio_mean"]:
        assert train[c].mean() == pytest.approx(0.0, abs=1e-9)
        assert train[c].std(ddof=0) == pytest.approx(1.0, abs=1e-9)
    # given the split, every value is fixed: recompute two columns from the
    # raw accounts with statistics of the training ids only
    con = duck(medium)
    con.register("split_rows", pdf[["id", "split"]])
    for c in ["limit_bal", "pay_0"]:
        ref = con.execute(f"""
            WITH a AS ({PR.ACCOUNTS_SQL}), j AS (SELECT a.id, a.{c}::DOUBLE AS x, s.split FROM a JOIN split_rows s USING (id)),
              m AS (SELECT quantile_cont(x, 0.5) AS med FROM j WHERE split = 'train'),
              st AS (SELECT avg(coalesce(x, med)) AS mu, stddev_pop(coalesce(x, med)) AS sd FROM j, m WHERE split = 'train')
            SELECT id, (coalesce(x, med) - mu) / sd AS z FROM j, m, st""").df().set_index("id")["z"]
        got = pdf.set_index("id")[c]
        assert ((got - ref.loc[got.index]).abs() < 1e-9).all(), c


def test_bundle_rejects_missing_label(spark, medium):
    acc = PR.load_accounts(spark, medium).drop(S.LABEL)
    with pytest.raises(ValueError):
        PR.build_bundle(acc, 3)


def test_bundle_changes_with_train_only(spark, medium):
    acc = PR.load_accounts(spark, medium)
    base = PR.build_bundle(acc, 3)
    split = base.rows.select(S.ID, "split")
    # scaling every test row's limit leaves the fitted statistics unchanged
    moved = acc.join(split, S.ID).withColumn(
        S.LIMIT, F.when(F.col("split") == "test", F.col(S.LIMIT) * 10).otherwise(F.col(S.LIMIT))
    ).drop("split")
    assert PR.build_bundle(moved, 3).model.stages[0].statistics() == base.model.stages[0].statistics()
