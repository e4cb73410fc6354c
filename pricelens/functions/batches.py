"""Python steps that turn a column into another a few rows at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with the steps that use it, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def convert_rows(column: pa.Array, convert: Callable[[object], object], kind: pa.DataType, step: int = 64) -> pa.Array:
    """``convert`` applied to every value, with only ``step`` rows held as Python objects.

    A batch holds thousands of pages, which take many times their size as objects.
    """
    parts = [pa.array(map(convert, column.slice(k, step).to_pylist()), kind) for k in range(0, len(column), step)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
