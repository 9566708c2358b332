"""tickstream: market-trade analytics on Spark SQL and Structured Streaming.

The library decodes raw feed frames and topic records into typed trades,
archives them as CSV, and computes per-symbol summaries (trade count, volume,
traded value, price and time statistics) per micro-batch, per interval and
over the full history. Batch and streaming jobs share one set of DataFrame
expressions; all heavy work runs inside Spark.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Pickle this package's functions by value when Spark ships them to
    Python workers, so executors need pandas but not this package."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
