"""Business defaults for score thresholds and misclassification costs."""

from dataclasses import dataclass

from pyspark.sql import Column

DECISION_THRESHOLD = 0.5
ALERT_THRESHOLD = 0.7
HIGH_AMOUNT = 500
DEFAULT_SEED = 42


@dataclass(frozen=True)
class MisclassificationCosts:
    """Cost in dollars per false negative (missed fraud) and false positive (blocked legitimate payment)."""

    missed_fraud: float = 100
    false_alarm: float = 1

    def total(self, false_negatives: Column, false_positives: Column) -> Column:
        return self.missed_fraud * false_negatives + self.false_alarm * false_positives


DEFAULT_COSTS = MisclassificationCosts()
