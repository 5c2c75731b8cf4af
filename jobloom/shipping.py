"""Serialization support for running Python functions on executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value instead of by reference, so executors need not import the module.

    The functions may then use only their own module, the standard library, NumPy, pandas and Arrow.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
