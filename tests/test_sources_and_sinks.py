"""Round trips through the CSV and JSON readers and the Parquet sink."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import detection, ingestion, run
from cardwatch.plans.reference_sql import reference_sql
from cardwatch.sources.schemas import TRANSACTIONS
from cardwatch.sources.tables import read_table
from tests.compare import duck, normalised


def test_results_of_two_folders_stay_readable(spark, sf0001, data_root):
    first = detection.detect_suspicious_days(spark, sf0001)
    rows = first.count()
    detection.detect_suspicious_days(spark, f"{data_root}/odd")
    assert first.count() == rows


def test_csv_ingest_equals_parquet_ingest(spark, sf0001, scratch):
    export = f"{scratch}/csv"
    read_table(spark, sf0001, "transactions_data").write.option("header", True).csv(export)
    got = ingestion.ingest_csv_transactions(spark, export, out_dir=f"{scratch}/out")
    expected = duck(sf0001).execute(reference_sql("ingest_transactions")).fetchall()
    assert normalised(got.collect()) == normalised(expected)


def test_json_document_with_many_lines(spark, scratch):
    path = f"{scratch}/mcc.json"
    with open(path, "w") as f:
        f.write('{\n  "5411": "Grocery",\n  " 5812 ": "Eating",\n  "abc": "Not a code",\n  "3722": "Rail",\n  "4112": "Rail"\n}\n')
    got = sorted((r.mcc_code, r.merchant_category) for r in ingestion.load_mcc_json(spark, path).collect())
    assert got == [(3722, "Rail"), (4112, "Rail"), (5411, "Grocery"), (5812, "Eating")]


def test_written_results_read_back_exactly(spark, sf0001, scratch):
    counts = {r.dataset: r.n_rows for r in run.write_results(spark, sf0001, scratch).collect()}
    again = {r.dataset: r.n_rows for r in run.write_results(spark, sf0001, scratch).collect()}
    assert counts == again
    con = duck(sf0001)
    for dataset, relation in [("suspicious_cards", "flagged"), ("risk_scores", "scored"), ("indicators_global", "card_lifetime")]:
        back = spark.read.parquet(f"{scratch}/{dataset}.parquet")
        expected = con.execute(f"WITH {_common()} SELECT * FROM {relation}").fetchall()
        assert counts[dataset] == len(expected)
        assert normalised(back.collect()) == normalised(expected)
    enriched = spark.read.parquet(f"{scratch}/transactions_enriched.parquet")
    assert dict(enriched.dtypes)["amount_value"] == "decimal(18,2)" and dict(enriched.dtypes)["ts"] == "timestamp_ntz"
    assert enriched.count() == counts["transactions_enriched"]


def _common():
    sql = reference_sql("daily_card_indicators")
    return sql[len("WITH ") : sql.index("\nSELECT * FROM (")]


def test_full_run_summary(spark, sf0001, scratch):
    row = run.fraud_analysis_run(spark, sf0001, scratch).collect()[0]
    expected = duck(sf0001).execute(reference_sql("fraud_analysis_run")).fetchall()[0]
    assert tuple(row) == tuple(expected)
    comparison = spark.read.parquet(f"{scratch}/cohort_comparison.parquet")
    assert sorted(r.cohort for r in comparison.collect()) == ["Normal", "Suspect"]
    assert spark.read.parquet(f"{scratch}/profile_quality_issues.parquet").count() == 3
    assert spark.read.parquet(f"{scratch}/rejected_transactions.parquet").filter(F.col("amount_value") > 0).count() == 0


def test_wide_dictionary_row(spark, scratch):
    from cardwatch.operators.ingest import mcc_dictionary_from_wide

    path = f"{scratch}/wide.json"
    with open(path, "w") as f:
        f.write('{\n  "5411": "Grocery",\n  "abc": "Not a code",\n  "3722": "Rail",\n  "4112": "Rail"\n}\n')
    wide = spark.read.option("multiLine", True).json(path)
    got = sorted((r.mcc_code, r.merchant_category) for r in mcc_dictionary_from_wide(wide).collect())
    assert got == [(3722, "Rail"), (4112, "Rail"), (5411, "Grocery")]
