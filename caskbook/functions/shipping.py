"""Make library functions that run inside Python workers importable there.

Functions used in pandas UDFs and grouped maps are pickled together with their module's code,
so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
