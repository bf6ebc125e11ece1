"""Persist trained market models and their metadata as JSON in shared storage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from formbook.errors import MissingOutputError
from formbook.functions.dates import format_utc_timestamp
from formbook.markets import Market
from formbook.models.ridge import LinearModel
from formbook.schema import LABEL
from formbook.sources import files
from formbook.sources.warehouse import Warehouse

_METADATA_FILE = "metadata.json"
_WEIGHT_FILES = ("weights-a.json", "weights-b.json")


@dataclass(frozen=True)
class MarketModel:
    """A market's ridge model, its error scale, and the imputation values for missing means."""

    market: Market
    linear: LinearModel
    sigma: float
    fills: Mapping[str, float]
    alpha: float
    rmse: float
    n_train: int
    n_test: int


@dataclass(frozen=True)
class ModelStore:
    """One folder per market, holding ``metadata.json`` and the file of weights that it names.

    New weights go to the file that the metadata does not name, and the metadata is replaced last.
    So a model and its metadata appear together, and the earlier pair serves until they do.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, warehouse: Warehouse, name: str = "models") -> ModelStore:
        return cls(warehouse.spark, warehouse.path(name))

    def save(self, model: MarketModel, built_at: datetime | None = None) -> None:
        self.publish(model, self.write_weights(model), built_at)

    def write_weights(self, model: MarketModel, stamp: str | None = None) -> str:
        """Stage the model in the inactive weights file. ``stamp`` identifies the training data."""
        active_file = (self._read(model.market, _METADATA_FILE) or {}).get(
            "weights_file"
        )
        inactive_file = next(name for name in _WEIGHT_FILES if name != active_file)
        payload = {
            "intercept": model.linear.intercept,
            "weights": list(model.linear.weights.values()),
            "fills": dict(model.fills),
            "fit": {
                name: getattr(model, name)
                for name in ("alpha", "rmse", "n_train", "n_test")
            },
            "stamp": stamp,
        }
        files.write_json(self.spark, self._path(model.market, inactive_file), payload)
        return inactive_file

    def publish(
        self, model: MarketModel, weights_file: str, built_at: datetime | None = None
    ) -> None:
        """Write the metadata, which activates the weights staged by :meth:`write_weights`."""
        metadata = {
            "features": list(model.linear.weights),
            "sigma": model.sigma,
            "built_at_utc": format_utc_timestamp(built_at or datetime.now(UTC)),
            "model": f"Ridge(alpha={float(model.alpha)})",
            "target": LABEL,
            "weights_file": weights_file,
        }
        files.write_json(self.spark, self._path(model.market, _METADATA_FILE), metadata)

    def metadata(self, market: Market) -> dict[str, Any]:
        metadata = self._read(market, _METADATA_FILE)
        if metadata is None:
            raise MissingOutputError(
                f"No model of {market.name} in {self.folder}; train it first"
            )
        return metadata

    def load(self, market: Market) -> MarketModel:
        """Load the published model, taking the feature order and sigma from its metadata."""
        metadata = self.metadata(market)
        payload = self._read(market, metadata["weights_file"])
        if payload is None:
            raise MissingOutputError(
                f"The weights of {market.name} are gone from {self.folder}"
            )
        weights = dict(zip(metadata["features"], payload["weights"], strict=True))
        linear = LinearModel(payload["intercept"], weights)
        return MarketModel(
            market, linear, metadata["sigma"], payload["fills"], **payload["fit"]
        )

    def stamp(self, market: Market) -> str | None:
        """Return the published model's training data stamp, or None if either is missing."""
        metadata = self._read(market, _METADATA_FILE)
        payload = metadata and self._read(market, metadata["weights_file"])
        return payload["stamp"] if payload else None

    def _path(self, market: Market, filename: str) -> str:
        return f"{self.folder}/{market.name}/{filename}"

    def _read(self, market: Market, filename: str) -> dict[str, Any] | None:
        return files.read_json(self.spark, self._path(market, filename))
