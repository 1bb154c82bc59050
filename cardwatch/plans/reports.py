"""Reports over valid transactions: amounts, time, categories, segments, errors and behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import (
    alert_limits,
    amounts,
    backtest,
    behaviour,
    caseload,
    cases,
    categories,
    drift,
    errors,
    indicators,
    ingest,
    misuse,
    profiles,
    refunds,
    rules,
    scoring,
    timing,
)
from cardwatch.operators import purchase_history as history
from cardwatch.plans import inputs
from cardwatch.plans.inputs import DataFolder
from cardwatch.plans.settings import materialize, results_dir
from cardwatch.sources.sinks import write_dataset

# Columns behind the seven behavioural indicators of a card.
FEATURE_INPUT = ("card_id", "merchant_id", "merchant_city", "amount_value", "ts", "txn_date", "hour", "has_error")


def amount_stats(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count, rounded mean, minimum and maximum of valid amounts."""
    return amounts.amount_stats(inputs.valid(spark, data_dir, "amount_value"))


def amount_median(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Approximate median amount within 1% rank error."""
    return amounts.amount_median(inputs.valid(spark, data_dir, "amount_value"))


def amount_median_exact(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Exact median amount, always an actual amount."""
    return amounts.exact_amount_quantile(inputs.valid(spark, data_dir, "amount_value"), 0.5)


def amount_quantiles(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Approximate deciles of valid amounts within 1% rank error."""
    return amounts.amount_quantiles(inputs.valid(spark, data_dir, "amount_value"))


def amount_bands(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Valid transactions per amount band."""
    return amounts.amount_bands(inputs.valid(spark, data_dir, "amount_value"))


def high_amount_share(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Share of amounts above 200 and whether they are rare."""
    return amounts.high_amount_share(inputs.valid(spark, data_dir, "amount_value"))


def hourly_volume(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Transactions per hour of the day."""
    return timing.hourly_volume(inputs.valid(spark, data_dir, "hour"))


def weekday_volume(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Transactions per day of the week."""
    return timing.weekday_volume(inputs.valid(spark, data_dir, "weekday"))


def peak_hour(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """The busiest hour of the day."""
    return timing.peak_hour(inputs.valid(spark, data_dir, "hour"))


def night_share(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Share of night transactions, with an alert when high."""
    return timing.night_share(inputs.valid(spark, data_dir, "hour"))


def daily_volume(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Daily time series of transactions, amount, active cards and errors."""
    return timing.daily_volume(inputs.valid(spark, data_dir, "txn_date", "amount_value", "card_id", "has_error"))


def top_categories(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """The ten busiest merchant categories."""
    return categories.top_categories(inputs.valid(spark, data_dir, "mcc", "amount_value"), inputs.mcc(spark, data_dir))


def category_mean_amount(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Highest mean amounts among categories with over 100 transactions."""
    return categories.category_mean_amount(inputs.valid(spark, data_dir, "mcc", "amount_value"), inputs.mcc(spark, data_dir))


def card_segment_stats(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Transactions and mean amount per card type and brand."""
    return categories.card_segment_stats(inputs.valid(spark, data_dir, "card_id", "amount_value", "has_error"), inputs.cards(spark, data_dir))


def top_error_types(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """The ten most frequent error texts."""
    return errors.top_error_types(inputs.valid(spark, data_dir, "errors", "has_error"))


def card_error_rate(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Cards with the highest error share among cards with 50+ transactions."""
    return errors.card_error_rate(inputs.valid(spark, data_dir, "card_id", "has_error"))


def client_error_rate(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Clients with the highest error share among clients with 100+ transactions."""
    return errors.client_error_rate(inputs.valid(spark, data_dir, "card_id", "has_error"), inputs.cards(spark, data_dir))


def client_credit_errors(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Credit score and error share of every client with 50+ transactions."""
    return errors.client_credit_errors(
        inputs.valid(spark, data_dir, "card_id", "has_error"), inputs.cards(spark, data_dir), inputs.users(spark, data_dir)
    )


def error_rate_by_credit_band(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Mean client error share per credit-score band."""
    return errors.error_rate_by_credit_band(client_credit_errors(spark, data_dir))


def card_error_alerts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """All active cards with more than 20% failed transactions."""
    return errors.card_error_alerts(inputs.valid(spark, data_dir, "card_id", "has_error"))


def client_error_alerts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """All active clients with more than 15% failed transactions."""
    return errors.client_error_alerts(inputs.valid(spark, data_dir, "card_id", "has_error"), inputs.cards(spark, data_dir))


def repeated_errors(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per card and error name, repeated failures."""
    return errors.repeated_errors(inputs.valid(spark, data_dir, "card_id", "errors", "has_error"))


def error_type_share(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Share of each individual error name among failed transactions."""
    return errors.error_type_share(inputs.valid(spark, data_dir, "errors", "has_error"))


def compromised_card_count(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Dark-web cards still making valid transactions."""
    return errors.compromised_card_count(inputs.valid(spark, data_dir, "card_id", "amount_value", "has_error"), inputs.cards(spark, data_dir))


def compromised_card_activity(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """The ten most active dark-web cards."""
    return errors.compromised_card_activity(inputs.valid(spark, data_dir, "card_id", "amount_value", "has_error"), inputs.cards(spark, data_dir))


def rolling_velocity(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per transaction, the card's count and amount over the trailing 24 hours."""
    return behaviour.rolling_velocity(inputs.valid(spark, data_dir, "card_id", "ts", "amount_value"))


def velocity_alerts(spark: SparkSession, data_dir: DataFolder, max_velocity: int = 10) -> DataFrame:
    """Transactions that take their card above ``max_velocity`` transactions in the trailing 24 hours."""
    return behaviour.velocity_alerts(inputs.valid(spark, data_dir, "card_id", "ts", "amount_value"), max_velocity)


def velocity_alert_summary(spark: SparkSession, data_dir: DataFolder, max_velocity: int = 10) -> DataFrame:
    """Per card, how often it went over the 24-hour limit, and when first and last."""
    return behaviour.velocity_alert_summary(inputs.valid(spark, data_dir, "card_id", "ts", "amount_value"), max_velocity)


def merchant_city_spread(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per card-day, online and physical transactions and cities, to tell travel from card sharing."""
    return indicators.merchant_city_spread(inputs.valid(spark, data_dir, "card_id", "txn_date", "merchant_city"))


def amount_variability(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per card, mean and standard deviation of amounts."""
    return behaviour.amount_variability(inputs.valid(spark, data_dir, "card_id", "amount_value"))


def activity_streaks(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per card, the longest run of consecutive active days."""
    return behaviour.activity_streaks(inputs.valid(spark, data_dir, "card_id", "txn_date"))


def merchant_risk(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per merchant, error share and share of transactions on flagged card-days."""
    valid = inputs.valid_once(spark, data_dir, "merchant-risk", "merchant_id", *inputs.DAILY_INPUT)
    flagged = rules.suspicious_days(indicators.daily_card_indicators(valid))
    return behaviour.merchant_risk(valid, flagged)


def card_features(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """The seven behavioural indicators of every card."""
    return behaviour.card_features(inputs.valid_once(spark, data_dir, "card-features", *FEATURE_INPUT))


def card_features_before(spark: SparkSession, data_dir: DataFolder, cutoff: str = "2023-10-01 00:00:00") -> DataFrame:
    """The seven indicators from transactions before ``cutoff`` alone, so that a model never learns from the period it predicts.

    Transactions without a time are left out, since nobody knows on which side of the cut-off they lie.
    """
    known = inputs.valid(spark, data_dir, *FEATURE_INPUT).filter(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz"))
    return behaviour.card_features(materialize(spark, known, "card-features-before"))


def risk_tiers(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Green, orange or red tier of every card from its firing indicators."""
    return behaviour.risk_tiers(card_features(spark, data_dir))


def risky_sector_exposure(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per card, purchases and money in electronics, jewellery and fuel."""
    return behaviour.risky_sector_exposure(inputs.valid(spark, data_dir, "card_id", "mcc", "amount_value"))


def new_category_purchases(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """First purchases of clients in a merchant code, after ten earlier purchases."""
    valid = inputs.valid_once(spark, data_dir, "new-categories", "card_id", "ts", "mcc")
    return behaviour.new_category_purchases(valid, inputs.cards(spark, data_dir))


def purchase_history_features(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """For every dated transaction, what its card's earlier ones looked like at that moment."""
    return history.purchase_history_features(inputs.valid_once(spark, data_dir, "purchase-history", *inputs.HISTORY_INPUT))


def unusual_spending_days(spark: SparkSession, data_dir: DataFolder, min_days: int = 10, factor: int = 5) -> DataFrame:
    """Card-days that break with the card's own spending habit."""
    return cases.unusual_spending_days(inputs.daily(spark, data_dir), min_days, factor)


def common_purchase_points(spark: SparkSession, data_dir: DataFolder, min_compromised: int = 2) -> DataFrame:
    """Merchants where unusually many compromised cards have shopped, as likely places where card data was stolen."""
    return cases.common_purchase_points(inputs.valid(spark, data_dir, "card_id", "merchant_id"), inputs.cards(spark, data_dir), min_compromised)


def client_history(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """One record per client across all its cards, for judging a case."""
    valid = inputs.valid_once(spark, data_dir, "client-history", "mcc", "ts", *inputs.DAILY_INPUT)
    return cases.client_history(
        valid,
        ingest.refunds(inputs.raw_transactions(spark, data_dir), ["card_id", "amount_value"]),
        rules.suspicious_days(indicators.daily_card_indicators(valid)),
        inputs.cards(spark, data_dir),
        inputs.users(spark, data_dir),
    )


def backtest_detection(spark: SparkSession, data_dir: DataFolder, min_score: int = 30, max_velocity: int = 10) -> DataFrame:
    """Precision and recall of every detector against the transactions known to be fraud or not."""
    valid = inputs.valid_once(spark, data_dir, "backtest", "ts", *inputs.DAILY_INPUT)
    scores = scoring.risk_scores(indicators.daily_card_indicators(valid))
    return backtest.backtest_detection(valid, inputs.fraud_labels(spark, data_dir), scores, behaviour.rolling_velocity(valid), min_score, max_velocity)


def card_testing_sprees(spark: SparkSession, data_dir: DataFolder, min_tests: int = 2) -> DataFrame:
    """Stolen cards being tried out: small purchases followed within a day by large ones."""
    valid = inputs.valid_once(spark, data_dir, "card-testing", "card_id", "ts", "txn_date", "amount_value")
    return misuse.card_testing_sprees(valid, min_tests=min_tests)


def cards_used_together(spark: SparkSession, data_dir: DataFolder, minutes: int = 10, min_merchants: int = 2) -> DataFrame:
    """Groups of cards that keep appearing at the same merchants within minutes, as if the same people held them."""
    valid = inputs.valid(spark, data_dir, "card_id", "merchant_id", "ts")
    return misuse.cards_used_together(valid, lambda df: materialize(spark, df, "cards-together"), minutes, min_merchants)


def calibrate_alert_limits(spark: SparkSession, data_dir: DataFolder, budget: int = 5, cutoff: str = "2023-10-01") -> DataFrame:
    """Limits at which detection raises no more alerts a day than investigators can handle, checked on a later period."""
    return alert_limits.calibrate_alert_limits(materialize(spark, inputs.scored(spark, data_dir), "alert-limits"), budget, cutoff)


def trailing_month_profile(spark: SparkSession, data_dir: DataFolder, days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Active cards, merchants and the typical amount of the last ``days`` days, for every day.

    Writes one profile per day as ``daily_profiles`` and answers from that dataset alone.
    """
    valid = inputs.valid(spark, data_dir, "card_id", "merchant_id", "ts", "txn_date", "amount_value")
    written = write_dataset(profiles.daily_profiles(valid), out_dir or results_dir(spark), "daily_profiles")
    return profiles.trailing_profile(spark.read.parquet(written), days)


def fraud_cases(spark: SparkSession, data_dir: DataFolder, max_gap: int = 7, out_dir: str | None = None) -> DataFrame:
    """The work list of fraud investigators: the alerts of all detectors as one case per card and period.

    Also written as the dataset ``fraud_cases``, replacing the earlier one.
    """
    valid = inputs.valid_once(spark, data_dir, "fraud-cases", "ts", *inputs.DAILY_INPUT)
    scored = materialize(spark, scoring.risk_scores(indicators.daily_card_indicators(valid)), "fraud-cases-days")
    alerts = caseload.alert_days(scored, behaviour.rolling_velocity(valid), cases.unusual_spending_days(scored))
    found = caseload.fraud_cases(scored, alerts, inputs.cards(spark, data_dir), max_gap)
    return spark.read.parquet(write_dataset(found, out_dir or results_dir(spark), "fraud_cases"))


# Inputs of the classifier that scores a purchase as it is made, as far as they are numbers.
DRIFT_FEATURES = ["amount_value", "hour", *[c for c in history.HISTORY_COLUMNS if not c.startswith("new_")]]


def feature_drift(spark: SparkSession, data_dir: DataFolder, cutoff: str = "2023-10-01 00:00:00") -> DataFrame:
    """How far the inputs of the fraud classifier have moved, each month, from the period before ``cutoff`` that it learnt from."""
    known = history.with_purchase_history(inputs.valid_once(spark, data_dir, "feature-drift", *inputs.HISTORY_INPUT))
    month = F.when(F.col("ts") >= F.lit(cutoff).cast("timestamp_ntz"), F.trunc("ts", "month")).alias("month")
    figures = known.withColumn("hour", F.hour("ts")).select(month, *DRIFT_FEATURES)
    return drift.feature_drift(figures, DRIFT_FEATURES, lambda df: materialize(spark, df, "feature-drift"))


def match_refunds(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """The purchase that each refund pays back, so that spending can be counted net and refunds without a purchase stand out."""
    columns = ["card_id", "merchant_id", "ts", "amount_value"]
    returned = ingest.refunds(inputs.raw_transactions(spark, data_dir), columns)
    return refunds.match_refunds(inputs.valid(spark, data_dir, *columns, "has_error"), returned)
