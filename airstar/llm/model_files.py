"""Save and load fitted models, so that all batches of documents are scored consistently.

A model is a dataclass of arrays and plain values, serialized as a NumPy archive that contains no executable code.
"""

from __future__ import annotations

import io
from dataclasses import asdict
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from airstar.sources.filesystem import FileSystem

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a toxicity, language or label model to ``path``, which must not already exist."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **asdict(model))
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a saved ``model_class`` instance from ``path``."""
    field_types = get_type_hints(model_class)
    with np.load(io.BytesIO(FileSystem(spark, path).read_bytes(path))) as archive:
        if set(archive) != set(field_types):
            raise ValueError(f"{path} holds no {model_class.__name__}.")
        return model_class(
            **{
                name: (
                    archive[name]
                    if field_types[name] is np.ndarray
                    else archive[name].tolist()
                )
                for name in field_types
            }
        )
