"""Ship Python code that runs inside tasks by value.

Pandas UDFs and ``mapInPandas`` functions are pickled on the driver and unpickled in Python
workers. Registering their module for pickling by value means workers do not need this package
installed: the function and the helpers it calls travel with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
