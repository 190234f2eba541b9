"""Histogram buckets for session duration and depth."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col


class Bucket(NamedTuple):
    """An inclusive range of one session measure; ``high`` is None if there is no upper bound."""

    measure: str
    label: str
    low: int
    high: int | None

    @property
    def name(self) -> str:
        return f"{self.measure}_{self.label}"

    def holds(self) -> Column:
        value = col(self.measure)
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


# visit_length is in seconds and step_length in actions. Zero-second sessions match no duration bucket.
SESSION_BUCKETS = (
    Bucket("visit_length", "1s_3s", 1, 3),
    Bucket("visit_length", "4s_6s", 4, 6),
    Bucket("visit_length", "7s_9s", 7, 9),
    Bucket("visit_length", "10s_30s", 10, 30),
    Bucket("visit_length", "30s_60s", 31, 60),
    Bucket("visit_length", "1m_3m", 61, 180),
    Bucket("visit_length", "3m_10m", 181, 600),
    Bucket("visit_length", "10m_30m", 601, 1800),
    Bucket("visit_length", "30m", 1801, None),
    Bucket("step_length", "1_3", 1, 3),
    Bucket("step_length", "4_6", 4, 6),
    Bucket("step_length", "7_9", 7, 9),
    Bucket("step_length", "10_30", 10, 30),
    Bucket("step_length", "30_60", 31, 60),
    Bucket("step_length", "60", 61, None),
)
