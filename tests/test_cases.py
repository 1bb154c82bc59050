"""Case work on hand-built rows, raw-file analysis, and reports from a written dataset (all values made up for the tests)."""

import pytest

from cardwatch.operators import  cases, indicators, ingest
from cardwatch.plans import profiling, reports, run
from tests import rows
from tests.compare import normalised


def valid(spark, *txns):
    return ingest.valid_transactions(rows.transactions(spark, list(txns)))


def test_leak_points_need_several_compromised_cards(spark):
    cards = ingest.clean_cards(rows.cards(spark, [rows.card(1, 1, "Yes"), rows.card(2, 1, "Yes"), rows.card(3, 2), rows.card(4, 2)]))
    bought = [(1, 10), (1, 10), (2, 10), (3, 10), (1, 11), (4, 11), (9, 10)]
    txns = valid(spark, *[rows.txn(i, "2023-05-01 10:00:00", c, "$1", merchant_id=m) for i, (c, m) in enumerate(bought)])
    assert [tuple(r) for r in cases.common_purchase_points(txns, cards).collect()] == [(10, 3, 2, 66.67, pytest.approx(4 / 3))]


def test_unusual_day_is_compared_with_earlier_active_days(spark):
    spent = [(f"2023-05-{d:02d}", 10) for d in range(1, 11)] + [("2023-05-20", 50), ("2023-05-21", 69), ("2023-05-22", 1000)]
    daily = indicators.daily_card_indicators(valid(spark, *[rows.txn(i, f"{d} 10:00:00", 1, f"${a}") for i, (d, a) in enumerate(spent)]))
    got = cases.unusual_spending_days(daily).collect()
    assert [(str(r.txn_date), r.n_earlier_days, r.usual_amount) for r in got] == [("2023-05-21", 11, 13.64), ("2023-05-22", 12, 18.25)]


def test_client_record_covers_idle_clients_and_refunds(spark):
    raw = rows.transactions(
        spark,
        [rows.txn(1, "2023-05-01 10:00:00", 1, "$600"), rows.txn(2, "2023-05-01 11:00:00", 2, "$500", mcc=1, errors="Bad PIN"), rows.txn(3, "x", 1, "$-50"), rows.txn(3, "x", 1, "$-50"), rows.txn(4, "x", 99, "$7")],
    )
    cards = ingest.clean_cards(rows.cards(spark, [rows.card(1, 5, "Yes"), rows.card(2, 5)]))
    users = ingest.clean_users(rows.users(spark, [rows.user(5), rows.user(6)]))
    bought = ingest.valid_transactions(raw)
    flagged = indicators.daily_card_indicators(bought).where("card_id = 1")
    got = {r.client_id: r for r in cases.client_history(bought, ingest.refunds(raw), flagged, cards, users).collect()}
    assert (got[5].n_cards, got[5].n_dark_web, got[5].n_txn, got[5].total_amount, got[5].n_errors, got[5].n_categories) == (2, 1, 2, 1100, 1, 2)
    assert (got[5].n_refunds, got[5].refund_amount, got[5].n_flagged_days) == (1, -50, 1)
    assert tuple(got[6])[1:] == (0, 0, 0, 0, 0, 0, None, None, 0, 0, 0)


def test_written_reports_replace_earlier_ones(spark, sf0001, scratch):
    for _ in range(2):
        sizes = {r.report: r.n_rows for r in run.write_reports(spark, sf0001, out_dir=scratch).collect()}
    assert len(sizes) == 21 and sizes["amount_stats"] == 1
    written = spark.read.parquet(f"{scratch}/top_categories.parquet")
    expected = reports.top_categories(spark, sf0001)
    assert written.dtypes == expected.dtypes and normalised(written.collect()) == normalised(expected.collect())


def test_raw_files_are_matched_by_header_and_may_hold_line_breaks(spark, scratch, tmp_path):
    files = {
        "transactions_data": {
            "a.csv": 'id,date,card_id,amount,merchant_id,merchant_city,zip,mcc,errors\n1,2023-05-01 10:00:00,1,"$1,200.00",3,"Two\nLines",,5411,"Bad PIN,"\n',
            "b.csv": 'errors,mcc,zip,merchant_city,merchant_id,amount,card_id,date,id\n,5411,2585.0,"The ""A""",3,$5.00,2,2023-05-01 10:00:00,2\n',
        },
        "cards_data": {"a.csv": "card_on_dark_web,id,client_id\nYes,1,5\nNo,2,5\n"},
        "users_data": {"a.csv": "id,credit_score\n5,700\n"},
    }
    for table, parts in files.items():
        (tmp_path / table).mkdir()
        for name, text in parts.items():
            (tmp_path / table / name).write_text(text)
    (tmp_path / "mcc.json").write_text('{\n "5411": "Grocery"\n}')
    paths = {t: str(tmp_path / t) for t in files}
    assert [tuple(r) for r in run.analyse_raw_files(spark, paths, str(tmp_path / "mcc.json"), out_dir=scratch).collect()] == [(2, 2, 2, 1, 1, 1, 2, 1, 1)]
    enriched = spark.read.parquet(f"{scratch}/transactions_enriched.parquet")
    assert {(r.id, r.merchant_city, r.merchant_category) for r in enriched.collect()} == {(1, "Two\nLines", "Grocery"), (2, 'The "A"', "Grocery")}
    found = {(r.table_name, r.column_name): r.found_type for r in profiling.file_type_audit(spark, paths).collect()}
    assert [found["transactions_data", c] for c in ("id", "date", "zip", "amount")] == ["whole", "time", "decimal", "text"]
