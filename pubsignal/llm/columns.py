"""Run a numpy function over the text column of a table, with other columns carried along."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsignal.llm.words import Texts, slices


def field(name: str):
    """A column by its literal name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def return_memory() -> None:
    """Give freed memory back to the system, as Spark keeps a Python worker for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU library only
    if trim:
        trim(0)


def map_texts(docs: DataFrame, measure: Callable[[], Callable[[Texts], Iterable[pa.Array]]], schema: str,
              keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``keep`` columns as the struct ``doc``, then ``schema``.

    ``measure()`` runs once per task and returns the function that turns the
    texts of some hundred rows into one Arrow array per column of
    ``schema``.  Carrying the input columns in a struct keeps their names from
    clashing with the new ones.  ``keep`` defaults to all columns.
    """
    keep = docs.columns if keep is None else keep
    carried = F.struct(*[field(c) for c in keep]).alias("doc")
    # A text that is carried along is sent to the task once.
    place = keep.index(text) if text in keep else None
    packed = docs.select(carried, field(text).alias("text")) if place is None else docs.select(carried)
    added = T.StructType.fromDDL(schema)
    out = T.StructType([packed.schema["doc"], *added.fields])
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = measure()
        for batch in batches:
            column = batch.column(1) if place is None else pc.struct_field(batch.column(0), [place])
            for rows, texts in slices(batch, column):
                yield pa.RecordBatch.from_arrays([rows.column(0), *compute(texts)], names=names)
        del compute
        return_memory()

    return packed.mapInArrow(run, out)
