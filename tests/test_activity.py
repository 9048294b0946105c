"""Activity jobs against reference SQL, plus literal edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadsift.functions.potency import label_by_potency, label_by_value, parse_number, pic50_from_nm
from leadsift.plans import activity as A
from leadsift.sources.tables import SCHEMAS
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (A.activity_quarantine, A.QUARANTINED_ACTIVITIES_SQL),
        (A.activity_labelling, A.LABELLED_ACTIVITIES_SQL),
        (A.potency_table, A.POTENCY_SQL),
        (A.potency_describe, A.POTENCY_DESCRIBE_SQL),
        (A.potency_histogram, A.POTENCY_HISTOGRAM_SQL),
        (A.bulk_activity_filter, A.BULK_TARGET_ROWS_SQL),
        (A.target_activity_summary, A.TARGET_SUMMARY_SQL),
    ],
)
def test_activity_jobs_match_sql(spark, sf001, job, sql):
    assert_same_as_sql(job(spark, sf001), sf001, sql)


def test_ingest_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same_as_sql(A.activity_ingest(spark, odd_dir), odd_dir, A.CLEAN_ACTIVITIES_SQL)


def test_number_parsing_and_labels(spark):
    texts = [" 1000 ", "1e4", "1.5E+03", "", "NaN", ">100000", "n.d.", "0", "-5", None, "\t12\r"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [1000.0, 10000.0, 1500.0, None, None, None, None, 0.0, -5.0, None, 12.0]
    vals = spark.createDataFrame([(1000.0,), (10000.0,), (5000.0,), (None,)], "v double")
    assert [r[0] for r in vals.select(label_by_value("v")).collect()] == ["active", "inactive", "intermediate", "intermediate"]
    assert [r[0] for r in vals.select(pic50_from_nm("v")).collect()][:2] == [6.0, 5.0]
    p = spark.createDataFrame([(6.0,), (5.0,), (4.99,), (None,), (float("nan"),)], "p double")
    assert [r[0] for r in p.select(label_by_potency("p")).collect()] == [
        "active", "intermediate", "inactive", "unknown", "unknown"
    ]


def test_quarantine_reason_order(spark):
    t = dt.datetime(2020, 1, 1)
    base = dict(
        standard_type="IC50", standard_relation="=", standard_units="nM", pchembl_value=None, assay_id="A",
        assay_type="B", assay_description=None, target_id="T", target_organism=None, source="registry",
        measured_at=t, loaded_at=t,
    )
    rows = [
        dict(activity_id=1, molecule_id=None, canonical_smiles=" ", standard_value="x", **base),
        dict(activity_id=2, molecule_id="m", canonical_smiles="  ", standard_value="5", **base),
        dict(activity_id=3, molecule_id="m", canonical_smiles="C", standard_value="NaN", **base),
        dict(activity_id=4, molecule_id="m", canonical_smiles="C", standard_value="0", **base),
        dict(activity_id=5, molecule_id="m", canonical_smiles=" C ", standard_value=" 7 ", **base),
        dict(activity_id=5, molecule_id="m", canonical_smiles=" C ", standard_value=" 7 ", **base),
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["activities"])
    q = {r.activity_id: r.reason for r in A.quarantined(raw).collect()}
    assert q == {1: "missing_molecule_id", 2: "missing_smiles", 3: "bad_value", 4: "non_positive_value"}
    clean = A.clean_activities(raw).collect()
    assert len(clean) == 1 and clean[0].smiles == "C" and clean[0].value == 7.0


def test_ingest_writes_tables_and_counts(spark, sf0001):
    from leadsift.session import output_path

    res = A.run_ingest(spark, sf0001, output_path(spark, sf0001, "ingest_test"))
    assert res.counts["valid_rows"] == res.clean.count()
    assert res.counts["invalid_rows"] == res.quarantine.count()
    assert res.counts["read_rows"] >= res.counts["valid_rows"] + res.counts["invalid_rows"]
    assert res.clean.select("activity_id").distinct().count() == res.clean.count()


def test_approx_quantiles_within_rank_error(spark, sf001):
    approx = A.approx_potency_quantiles(spark, sf001).where(F.col("target_id") == "TGT-000001").collect()
    values = sorted(r.pic50 for r in A.nm_activities(spark, sf001).where(F.col("target_id") == "TGT-000001").collect())
    n = len(values)
    for r in approx:
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r.target_id: r for r in A.approx_distinct_compounds(spark, sf001).collect()}
    exact = A.clean_activities(A.activities(spark, sf001)).groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("molecule_id").alias("m"), F.count_distinct("assay_id").alias("a")
    )
    for r in exact.collect():
        a = approx[r.target_id]
        assert a.n_records == r.n
        assert abs(a.n_molecules - r.m) <= 0.05 * r.m
        assert abs(a.n_assays - r.a) <= 0.05 * r.a
