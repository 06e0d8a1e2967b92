"""Risk labels and scores.

The risk rule compares a rate with the mean and standard deviation of its
comparison group of rates: above mean + 2 sd is high, above mean + sd is
moderate, anything else (null rates included) is low.  Both tests need the
rate to exceed the threshold by ``MARGIN`` so that values equal to a threshold
up to float error land on the same side whatever the summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk labels, lowest to highest.
LOW, MODERATE, HIGH = "Low Risk", "Moderate Risk", "High Risk"
RISK_LABELS = [LOW, MODERATE, HIGH]

# Required excess over a threshold before a rate counts as above it.
MARGIN = 1e-12


def risk_label(rate, mean, sd) -> Column:
    """The three-level label of ``rate`` given its population's mean and sd."""
    r, m, s = (F.col(c) if isinstance(c, str) else c for c in (rate, mean, sd))
    s = F.coalesce(s, F.lit(0.0))
    return (F.when(r > m + 2 * s + MARGIN, F.lit(HIGH))
             .when(r > m + s + MARGIN, F.lit(MODERATE))
             .otherwise(F.lit(LOW)))


def risk_score(label) -> Column:
    """Trend score: Low 1, Moderate 2, High 3, anything else (null included) 0."""
    c = F.col(label) if isinstance(label, str) else label
    return (F.when(c == LOW, 1).when(c == MODERATE, 2).when(c == HIGH, 3).otherwise(0)).cast("int")
