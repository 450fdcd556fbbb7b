"""Reports from stored layers: nothing here parses the messages of a run that is already built."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts import schemas
from eventmarts.operators import fraud, reports
from eventmarts.plans import builds
from eventmarts.sources.layers import read_layer

_NUMBERS = (T.LongType, T.IntegerType, T.DoubleType)


def measures(report: DataFrame, name: str, item) -> DataFrame:
    """A report in long form: one row per row and numeric column."""
    numbers = [f.name for f in report.schema.fields if isinstance(f.dataType, _NUMBERS)]
    pairs = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])
    return report.select("run_id", F.lit(name).alias("report"), "event_date", item.alias("item"), F.inline(pairs))


def run_validation_report(spark: SparkSession, bronze: DataFrame, root: str, run_ids=None, as_of=None, k: int = 5,
                          profile: fraud.RuleProfile = fraud.RuleProfile()) -> DataFrame:
    """Latest funnel, alerts by rule, most suspicious users and alert coverage of the chosen runs.

    Runs that ``root`` does not hold yet are built first. ``as_of`` names a
    date for all four reports; without it each takes its own latest one.
    """
    run_ids = builds.ensure_runs(spark, bronze, root, run_ids, profile)
    events = read_layer(spark, root, builds.SILVER_TABLE, schemas.SILVER_SCHEMA, run_ids)
    funnel = read_layer(spark, root, builds.FUNNEL_TABLE, schemas.FUNNEL_SCHEMA, run_ids)
    alerts = read_layer(spark, root, builds.ALERT_TABLE, schemas.ALERT_SCHEMA, run_ids)
    parts = [
        measures(reports.latest_funnel_report(funnel, as_of), "funnel", F.col("step_name")),
        measures(reports.latest_rule_summary(alerts, as_of), "rules", F.col("rule_name")),
        measures(reports.latest_top_suspicious_users(alerts, k, as_of), "top_users", F.col("user_id")),
        measures(reports.alert_coverage(events, alerts, as_of), "coverage", F.lit("all")),
    ]
    return reduce(DataFrame.unionByName, parts)
