"""Default thresholds and weights of the analysis, as frozen dataclasses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RuleLimits:
    """A card-day is suspicious when any daily value is strictly above its limit."""

    max_txn: int = 10
    max_cities: int = 3
    max_amount: str = "1000.00"


@dataclass(frozen=True)
class ScoreWeights:
    """Risk score = txn*n_txn + cities*n_cities + errors*n_errors + night*n_night + (amount_bonus if total > amount_limit)."""

    txn: int = 2
    cities: int = 5
    errors: int = 10
    night: int = 3
    amount_bonus: int = 15
    amount_limit: str = "1000.00"


# Night is from hour 0 (included) to hour 6 (excluded).
NIGHT_HOURS = (0, 6)
