"""aircast: many-series daily forecasting and threshold alerting on Apache Spark.

The package turns landed air-quality feeds into typed tables, backtests several
forecast families per ward series on the executors, picks a champion per ward,
bands forecasts on the UK Daily Air Quality Index, matches breaches to opted-in
subscribers, records each alert once and reports on delivery.

Layout:
  functions/  column expressions (DAQI bands, phone masks, alert keys, parsing)
  sources/    readers of landed tables and the table sinks (ledger, audit, snapshots)
  operators/  DataFrame -> DataFrame building blocks (quality, dedupe, series, alerts, reports, runs)
  families/   per-series forecast fits run inside grouped maps
  streaming/  incremental and continuous Structured Streaming jobs
  plans/      named jobs and reports that compose the operators over a table root
"""

__version__ = "0.1.0"
