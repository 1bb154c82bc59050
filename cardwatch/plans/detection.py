"""Card-day indicators, rule detection, risk scoring and cohorts, as jobs over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import cohorts, indicators, rules, scoring
from cardwatch.plans import inputs
from cardwatch.plans.inputs import DataFolder
from cardwatch.plans.settings import results_dir
from cardwatch.sources.sinks import write_dataset


def _written(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    path = write_dataset(df, out_dir or results_dir(spark), name)
    return spark.read.parquet(path)


def daily_card_indicators(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per card and calendar day: transactions, exact total, cities, errors, error %, night count."""
    return inputs.daily(spark, data_dir)


def card_indicators(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per card over its whole history: transactions, exact total, distinct cities, active days."""
    return inputs.lifetime(spark, data_dir)


def detect_suspicious_days(spark: SparkSession, data_dir: DataFolder, out_dir: str | None = None) -> DataFrame:
    """Flag card-days over the count, city or amount limit; write ``suspicious_cards`` and return it."""
    return _written(spark, inputs.flagged(spark, data_dir), out_dir, "suspicious_cards")


def score_card_days(spark: SparkSession, data_dir: DataFolder, out_dir: str | None = None) -> DataFrame:
    """Score every card-day; write ``risk_scores`` and return it."""
    return _written(spark, inputs.scored(spark, data_dir), out_dir, "risk_scores")


def rule_hit_counts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Card-days and cards breaking each rule, and any rule."""
    return rules.rule_hit_counts(inputs.daily(spark, data_dir))


def top_suspicious_days(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """The 20 flagged card-days with most transactions, with their reasons."""
    return rules.top_suspicious_days(inputs.flagged(spark, data_dir))


def suspicious_card_summary(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Per flagged card: flagged days and the distinct reasons given."""
    return rules.suspicious_card_summary(inputs.flagged(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Card-days per risk band."""
    return scoring.risk_distribution(inputs.scored(spark, data_dir))


def top_risk_days(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """The 20 riskiest card-days scoring at least 30, with the parts of their score."""
    return scoring.top_risk_days(inputs.scored(spark, data_dir))


def card_cohorts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Each card with indicators is ``Suspect`` (a flagged day) or ``Normal``."""
    valid = inputs.valid_once(spark, data_dir, "card-cohorts", *inputs.DAILY_INPUT)
    flagged = rules.suspicious_days(indicators.daily_card_indicators(valid))
    return cohorts.card_cohorts(indicators.card_indicators(valid), flagged)


def cohort_comparison(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Suspect against normal cards: activity, amount, cities and the owner's score, age and income."""
    valid = inputs.valid_once(spark, data_dir, "cohort-comparison", *inputs.DAILY_INPUT)
    lifetime = indicators.card_indicators(valid)
    flagged = rules.suspicious_days(indicators.daily_card_indicators(valid))
    return cohorts.cohort_comparison(
        cohorts.card_cohorts(lifetime, flagged),
        lifetime,
        inputs.cards(spark, data_dir),
        inputs.users(spark, data_dir),
    )
