"""The whole analysis of one data folder, from raw inputs to written datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import cohorts, enrich, errors, indicators, ingest, profile, rules, scoring
from cardwatch.plans import detection, inputs, reports
from cardwatch.plans.settings import results_dir
from cardwatch.sources import tables
from cardwatch.sources.files import read_csv, read_json_document
from cardwatch.sources.schemas import SCHEMAS
from cardwatch.sources.sinks import write_dataset
from cardwatch.sources.tables import read_table

RESULT_DATASETS = ("suspicious_cards", "risk_scores", "indicators_global", "transactions_enriched")


def write_result_datasets(
    spark: SparkSession,
    valid: DataFrame,
    mcc: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    out_dir: str,
) -> dict[str, DataFrame]:
    """Write the four result datasets and return each one as read back.

    The enriched transactions are written first; indicators, scores and flags
    are then computed from that written dataset, so raw parsing and the
    de-duplication shuffle run once.  The card-day indicators are computed
    once: the flags and most of the figures per card are derived from the
    written scores.  Any write error propagates and stops the job.
    """
    enriched_path = write_dataset(enrich.enrich(valid, mcc, cards, users), out_dir, "transactions_enriched")
    enriched = spark.read.parquet(enriched_path).select(*ingest.VALID_COLUMNS)
    scores_path = write_dataset(
        scoring.risk_scores(indicators.daily_card_indicators(enriched)), out_dir, "risk_scores"
    )
    daily = spark.read.parquet(scores_path).select(*indicators.DAILY_COLUMNS)
    flagged_path = write_dataset(rules.suspicious_days(daily), out_dir, "suspicious_cards")
    lifetime_path = write_dataset(indicators.card_indicators(enriched, daily), out_dir, "indicators_global")
    paths = {
        "suspicious_cards": flagged_path,
        "risk_scores": scores_path,
        "indicators_global": lifetime_path,
        "transactions_enriched": enriched_path,
    }
    return {name: spark.read.parquet(paths[name]) for name in RESULT_DATASETS}


def _row_counts(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
        for name, df in written.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def write_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``suspicious_cards``, ``risk_scores``, ``indicators_global`` and ``transactions_enriched``.

    Returns one row per dataset with the number of rows written.  Reruns
    overwrite the same four datasets.
    """
    written = write_result_datasets(
        spark,
        inputs.valid(spark, data_dir),
        inputs.mcc(spark, data_dir),
        inputs.cards(spark, data_dir),
        inputs.users(spark, data_dir),
        out_dir or results_dir(spark),
    )
    return _row_counts(spark, written)


def analyse(spark: SparkSession, raw: DataFrame, cards_raw: DataFrame, users_raw: DataFrame, mcc: DataFrame, folder: str) -> DataFrame:
    """Profile, ingest, enrich, detect, score, write and compare; return a one-row summary.

    Profiles and the cohort comparison are written next to the four result
    datasets.  The summary counts come from the written datasets, so they
    describe exactly what was written.
    """
    write_dataset(profile.volumetry(raw, cards_raw, users_raw), folder, "profile_volumetry")
    write_dataset(profile.missing_values(raw), folder, "profile_missing_values")
    write_dataset(profile.quality_issues(raw), folder, "profile_quality_issues")

    valid_path = write_dataset(ingest.valid_transactions(raw), folder, "valid_transactions")
    write_dataset(ingest.rejected_transactions(raw), folder, "rejected_transactions")
    valid = spark.read.parquet(valid_path)
    cards, users = ingest.clean_cards(cards_raw), ingest.clean_users(users_raw)
    written = write_result_datasets(spark, valid, mcc, cards, users, folder)

    flagged = written["suspicious_cards"]
    lifetime = written["indicators_global"]
    write_dataset(
        cohorts.cohort_comparison(cohorts.card_cohorts(lifetime, flagged), lifetime, cards, users),
        folder,
        "cohort_comparison",
    )
    compromised = errors.compromised_card_count(valid, cards)
    return cohorts.run_summary(raw, valid, written["risk_scores"], flagged, compromised)


def fraud_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis of the tables in a data folder, with a one-row summary."""
    raw, cards, users = (read_table(spark, data_dir, t) for t in (tables.TRANSACTIONS, tables.CARDS, tables.USERS))
    return analyse(spark, raw, cards, users, inputs.mcc(spark, data_dir), out_dir or results_dir(spark))


def analyse_raw_files(spark: SparkSession, csv_paths: dict[str, str], mcc_json: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis from the raw exports alone: folders of CSV files by table name, and the categories as a JSON document.

    The files are parsed once into Parquet.  The summary also counts the cards,
    clients and categories found.
    """
    folder = out_dir or results_dir(spark)
    names = (tables.TRANSACTIONS, tables.CARDS, tables.USERS)
    paths = [write_dataset(read_csv(spark, csv_paths[n], SCHEMAS[n], line_breaks=True), folder, n) for n in names]
    raw, cards, users = (spark.read.schema(SCHEMAS[n]).parquet(p) for n, p in zip(names, paths, strict=True))
    mcc = ingest.mcc_dictionary_from_json(read_json_document(spark, mcc_json))
    summary = analyse(spark, raw, cards, users, mcc, folder)
    sizes = {"n_cards": ingest.clean_cards(cards), "n_users": users, "n_categories": mcc}
    for name, rows in sizes.items():
        summary = summary.crossJoin(rows.agg(F.count(F.lit(1)).alias(name)))
    return summary


STANDARD_REPORTS = (
    reports.amount_stats,
    reports.amount_median_exact,
    reports.amount_bands,
    reports.high_amount_share,
    reports.hourly_volume,
    reports.weekday_volume,
    reports.peak_hour,
    reports.night_share,
    reports.top_categories,
    reports.category_mean_amount,
    reports.card_segment_stats,
    reports.top_error_types,
    reports.card_error_rate,
    reports.client_error_rate,
    reports.error_rate_by_credit_band,
    reports.compromised_card_activity,
    detection.top_suspicious_days,
    detection.suspicious_card_summary,
    detection.risk_distribution,
    detection.top_risk_days,
    detection.cohort_comparison,
)


def write_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the transactions once, then write every standard report from that dataset, each under its own name.

    Returns the rows written per report.  A rerun replaces the reports one by
    one; a failed write stops the job and leaves that report as it was.
    """
    folder = out_dir or results_dir(spark)
    cleaned = inputs.CleanedFolder(data_dir, write_dataset(inputs.valid(spark, data_dir), folder, "valid_transactions"))
    written = {r.__name__: spark.read.parquet(write_dataset(r(spark, cleaned), folder, r.__name__)) for r in STANDARD_REPORTS}
    return _row_counts(spark, written).withColumnRenamed("dataset", "report")
