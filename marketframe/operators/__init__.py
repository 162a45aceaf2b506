"""DataFrame -> DataFrame operators over long (symbol, date) tables.

Every per-series window is partitioned by the series key, so symbols never
affect each other and a series' rows are processed together. After the daily
dedupe a symbol holds at most one row per calendar day, which bounds each
window partition by the time span, not by the data size.
"""
