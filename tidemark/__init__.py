"""tidemark: market time-series analytics on Spark.

Operators are plain functions that take and return DataFrames: indicators,
signals, backtests, risk measures, allocation, surveillance, models and
streams over many instruments, accounts and scenarios at once.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Serialise this package's functions by value into Python tasks.

    Executors then need no copy of the package on their path: the scan and
    grouped-map functions travel with each task like any closure.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
