"""Make Python functions that run inside Spark tasks independent of how executors are set up.

Arrow-batched functions defined in this package are pickled by value, so executors run them
without importing ``tableprep`` (no ``--py-files`` needed). Call ``ship_with_tasks(__name__)``
in every module that defines code running inside tasks.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
