"""gridlens: electricity-meter analytics on Spark.

Meter ETL from cumulative readings, industry and customer serving queries, customer
table upkeep, load-curve segmentation, per-series forecasting and streaming totals.
"""
