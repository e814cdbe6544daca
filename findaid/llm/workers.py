"""Helpers for broadcasting models and processing text batches on Python workers."""

import pickle
from collections.abc import Callable
from typing import Any, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from findaid.llm.batches import text_slices


class _PickledByValue:
    """Pickles a value with its class definitions, which a plain broadcast would require executors to import."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size so it is loaded once per worker rather than once per task."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
) -> Column:
    """Apply `func` to a text column in batches of a few megabytes, returning one value per text. No text is split."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in text_slices(texts):
                yield func(texts[chunk_slice])

    return apply_in_chunks(column)
