"""tidewater: a Spark-native lakehouse for market and alternative time-series data.

Raw feed payloads are landed as bronze tables, cleaned into insert-only silver
tables and rolled up into gold bar tables with features, in batch with
DataFrames and live with Structured Streaming.  Every operator is a plain
``DataFrame -> DataFrame`` function; jobs that read input tables and write
layer tables live in :mod:`tidewater.plans` and :mod:`tidewater.streaming`.
"""

from tidewater.session import build_session, prepare

__all__ = ["build_session", "prepare"]
