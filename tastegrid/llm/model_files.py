"""Save and load a fitted toxicity model or forest as JSON, so that later runs can score without the labels."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from tastegrid.llm.quality_classifier import Forest
from tastegrid.llm.toxicity import ToxicityModel
from tastegrid.sources import filesystem

_MODEL_CLASSES = {cls.__name__: cls for cls in (Forest, ToxicityModel)}


def save_classifier(
    spark: SparkSession, model: Forest | ToxicityModel, path: str
) -> None:
    """Write a model to a new file on any file system that Spark can access."""
    arrays = {name: np.asarray(value) for name, value in asdict(model).items()}
    serialized = {
        name: [array.dtype.name, array.shape, array.ravel().tolist()]
        for name, array in arrays.items()
    }
    filesystem.write_json(
        spark, path, {"kind": type(model).__name__, "arrays": serialized}
    )


def load_classifier(spark: SparkSession, path: str) -> Forest | ToxicityModel:
    """Load a saved model. It produces exactly the same scores as the original."""
    data = filesystem.read_json(spark, path)
    arrays = {
        name: np.array(values, dtype).reshape(shape)
        for name, (dtype, shape, values) in data["arrays"].items()
    }
    return _MODEL_CLASSES[data["kind"]](**arrays | {"bias": float(arrays["bias"])})
