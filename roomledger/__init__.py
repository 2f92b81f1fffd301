"""Revenue analytics for a hotel: bookings, extra services and the dashboard's request log.

Every job is a plain PySpark DataFrame plan. Modules:

- ``sources``: declared schemas, readers, conforming of text exports, the current-lines
  and daily service tables and the JSON report sink.
- ``functions``: column expressions shared by the reports (shares, month buckets, label
  clean-up, query-string parsing).
- ``operators``: the reports themselves (KPI summary, monthly measures, series, period
  aggregates, service ranking and series) and the sliding-window throttle.
- ``plans``: ready-made jobs that read a folder of tables and run one report with fixed
  parameters.
- ``streaming``: the same logic over Structured Streaming sources.
"""

__version__ = "0.1.0"
