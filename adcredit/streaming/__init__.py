"""Structured Streaming jobs: hourly counts, de-duplication, reports and feed ingestion."""

from __future__ import annotations


def ship_python_by_value() -> None:
    """Serialize this package's Python functions by value for Python workers.

    Stateful streaming operators run Python functions from this package on the
    executors. Registering the package with PySpark's cloudpickle sends those
    functions (and the helpers they call) with the task, so executors need no
    copy of the package on their import path.
    """
    import adcredit
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(adcredit)
