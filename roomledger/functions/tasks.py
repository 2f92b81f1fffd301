"""Shipping of the library's own Python code to executors.

Operators that run Python inside tasks (``mapInPandas``, ``applyInPandasWithState``)
register their modules here, so their functions are serialised by value with the task
and executors need no installed copy of the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Serialise the functions and classes of ``module_name`` by value."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        # Already registered.
        pass
