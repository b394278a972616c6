"""A daily report of which hosts raised which alerts, over any set of detections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timefn import utc_day


@dataclass(frozen=True)
class Rule:
    """A detection's alerts, the columns that name the hosts concerned, and the column of the alert's time."""

    name: str
    alerts: DataFrame
    hosts: tuple[str, ...]
    time: str = "ts"


def daily_alert_digest(rules: list[Rule]) -> DataFrame:
    """Alerts and the time of the first per UTC day, host and rule.

    Alerts equal in all columns count once, and so does an alert that names a
    host at both ends. Every rule's alerts take one shape, and one aggregate
    counts them all, partly before the shuffle.
    """
    found = None
    for rule in rules:
        hosts = F.array_distinct(F.array(*[F.col(h) for h in rule.hosts]))
        rows = rule.alerts.distinct().select(F.col(rule.time).alias("ts"), F.lit(rule.name).alias("rule"), F.explode(hosts).alias("host"))
        found = rows if found is None else found.unionByName(rows)
    return (found.filter(F.col("host").isNotNull()).groupBy(utc_day().alias("day"), "host", "rule")
            .agg(F.count(F.lit(1)).alias("alerts"), F.min("ts").alias("first_alert")))
