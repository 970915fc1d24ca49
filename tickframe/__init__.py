"""Spark-native analytics for market price bars.

The package turns raw OHLCV bar feeds into clean bar tables, technical
indicators, crossover labels, classifier training sets, model evaluations and
backtests, all as DataFrame plans that partition by instrument and by row
blocks so that one very long instrument still spreads over many tasks.

Layout:

- ``sources``: reading raw and reference tables, validation and de-duplication.
- ``functions``: small Column helpers shared by the operators.
- ``operators``: DataFrame -> DataFrame building blocks (row positions,
  blocked windows, recurrences, returns, profiling, metrics).
- ``plans``: end-to-end jobs that read tables from a folder and return or
  write results.
- ``streaming``: Structured Streaming jobs that keep tables current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
