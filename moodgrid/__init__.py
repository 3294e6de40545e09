"""moodgrid: scored social and news posts turned into per-asset time series
and reports, as Spark DataFrame jobs."""

__version__ = "0.1.0"
