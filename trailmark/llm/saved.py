"""Save and load fitted models, so that later crawls or shards are scored with the same model.

Each model is serialized as a single JSON file. Loading never executes code from the file.
"""

import json
from dataclasses import asdict, fields
from typing import get_origin

import numpy as np
from pyspark.sql import SparkSession

from trailmark.sources.files import Location

_DESERIALIZERS = {np.ndarray: np.array, tuple: tuple}


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a ``LanguageModel``, ``Ranker``, ``ToxicityModel`` or ``Extractor`` to ``path``, which must not exist yet."""
    payload = {"kind": type(model).__name__, "fields": asdict(model)}
    Location(spark, path).write_text(json.dumps(payload, default=np.ndarray.tolist))


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load a saved model without loss of precision. Raise ``ValueError`` if the file holds a different model type."""
    payload = json.loads(Location(spark, path).read_text())
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{path} holds a {payload['kind']}, not a {model_class.__name__}"
        )
    field_values = payload["fields"]
    for field in fields(model_class):
        if deserialize := _DESERIALIZERS.get(get_origin(field.type) or field.type):
            field_values[field.name] = deserialize(field_values[field.name])
    return model_class(**field_values)
