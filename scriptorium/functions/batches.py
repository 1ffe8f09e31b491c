"""Arrow batches in small portions.

A batch can hold thousands of whole documents, and texts, pieces and ids take many times their
Arrow size as Python objects. Functions that convert a portion at a time and hand its result
on at once need memory for one portion, however large the batch or the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import TypeVar

import pyarrow as pa

PORTION_BYTES = 1 << 20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def portions(batches: Iterable[Batch], size: int = PORTION_BYTES) -> Iterator[Batch]:
    """The rows of the batches, in order, in slices of at most ``size`` bytes or one row."""
    for batch in batches:
        if len(batch) < 2 or batch.nbytes <= size:
            yield batch
        else:
            half = len(batch) // 2
            yield from portions((batch.slice(0, half), batch.slice(half)), size)


def mapped(batches: Iterable[pa.Array], rule: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """``rule`` applied to every value of the batches, a portion at a time."""
    for few in portions(batches):
        yield pa.array([rule(value) for value in few.to_pylist()], kind)


def list_array(lengths: Iterable[int], values: pa.Array) -> pa.Array:
    """Lists of these lengths over ``values``."""
    return pa.ListArray.from_arrays(pa.array(accumulate(lengths, initial=0), pa.int32()), values)
