"""Support for the few NumPy and pandas steps that run inside Spark tasks."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_in_tasks[Function: Callable](function: Function) -> Function:
    """Register a function's module for pickling by value, so the function and its helpers ship with each task.

    Spark would otherwise pickle it by reference, and every executor would need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
