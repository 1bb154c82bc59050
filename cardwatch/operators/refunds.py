"""Which purchase each refund pays back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["card_id", "merchant_id"]


class _OpenPurchases:
    """What is left to pay back of one card's purchases at one merchant, oldest first."""

    BLOCK = 1024

    def __init__(self):
        self.ids: list[int] = []
        self.left: list[int] = []
        # The largest open amount of each block, so that a search skips blocks without a match.
        self.most: list[int] = []

    def add(self, purchase: int, cents: int) -> None:
        if len(self.ids) % self.BLOCK == 0:
            self.most.append(0)
        self.ids.append(purchase)
        self.left.append(cents)
        self.most[-1] = max(self.most[-1], cents)

    def pay_back(self, cents: int) -> int | None:
        """The latest purchase with enough left, which is then reduced."""
        for block in range(len(self.most) - 1, -1, -1):
            if self.most[block] >= cents:
                start, end = block * self.BLOCK, min((block + 1) * self.BLOCK, len(self.ids))
                at = next(i for i in range(end - 1, start - 1, -1) if self.left[i] >= cents)
                self.left[at] -= cents
                self.most[block] = max(self.left[start:end])
                return self.ids[at]
        return None


def _tie(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair, purchases = None, _OpenPurchases()
    for batch in batches:
        tied = []
        for card, merchant, is_purchase, id, cents in zip(*[batch.column(c).to_pylist() for c in (*PAIR, "is_purchase", "id", "cents")], strict=True):
            if (card, merchant) != pair:
                pair, purchases = (card, merchant), _OpenPurchases()
            if is_purchase:
                purchases.add(id, cents)
            elif (purchase := purchases.pay_back(cents)) is not None:
                tied.append((id, purchase))
        yield pa.RecordBatch.from_arrays([pa.array([t[i] for t in tied], pa.int64()) for i in (0, 1)], ["id", "purchase_id"])


def match_refunds(valid: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per refund with ``purchase_id``, the purchase it pays back, or NULL.

    A refund goes whole to the latest earlier purchase of the same card at the
    same merchant that has enough left after earlier refunds; at equal times the
    one with the highest id.  Failed purchases took no money and undated rows
    have no order, so neither takes part.

    Each refund depends on those before it, so the rows of one card at one
    merchant pass through one task in their order, and only where there is a
    refund.  The task keeps a few numbers for each of that pair's purchases.
    """
    refunds = refunds.select("id", *PAIR, "ts", (-F.col("amount_value")).cast("decimal(18,2)").alias("refund_amount"))
    dated = refunds.filter(F.col("ts").isNotNull())
    wanted = dated.groupBy(PAIR).agg(F.max("ts").alias("_last"), F.min("refund_amount").alias("_least"))
    paid = valid.filter(~F.col("has_error")).join(wanted, PAIR).filter((F.col("ts") < F.col("_last")) & (F.col("amount_value") >= F.col("_least")))

    def moments(rows: DataFrame, amount: str, is_purchase: bool) -> DataFrame:
        return rows.select(*PAIR, "ts", F.lit(is_purchase).alias("is_purchase"), "id", (F.col(amount) * 100).cast("long").alias("cents"))

    # At equal times refunds come first, since a purchase must be earlier than its refund.
    every = moments(dated, "refund_amount", False).unionByName(moments(paid, "amount_value", True))
    ordered = every.repartition(*PAIR).sortWithinPartitions(*PAIR, "ts", "is_purchase", "id")
    return refunds.join(ordered.mapInArrow(_tie, "id long, purchase_id long"), "id", "left")
