"""Per-series model fits run inside Spark tasks (one group of rows per series)."""
