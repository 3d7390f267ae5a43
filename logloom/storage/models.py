"""Versioned storage for trained models, alongside a warehouse's tables."""

from __future__ import annotations

from itertools import count

from pyspark.ml import Model
from pyspark.ml.util import MLReadable

from logloom.storage.folders import Folder
from logloom.storage.tables import Warehouse


def save_model(warehouse: Warehouse, name: str, model: Model) -> str:
    """Save a model as the next version of ``name`` and return its path. Earlier versions are retained."""
    folder = Folder(warehouse.spark, f"{warehouse.path}/_models/{name}")
    path = f"{folder.path}/v{next(version for version in count(1) if not folder.has(f'v{version}'))}"
    model.save(path)
    return path


def save_and_reload_model(warehouse: Warehouse, name: str, model: Model) -> MLReadable:
    """Save and reload a model, so that scoring uses exactly the persisted version."""
    return type(model).load(save_model(warehouse, name, model))
