"""Spark-native analytics for online-shop click events.

The package lands broker records as bronze Parquet, cleans them into typed
silver events, builds a daily funnel mart and a rule-based fraud alert mart,
and reports on them per run and across runs. Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own functions, so
Catalyst plans the whole chain; only sinks and callers run actions.
"""

__version__ = "0.1.0"
