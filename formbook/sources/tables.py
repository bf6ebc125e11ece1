"""Parquet tables with atomic overwrite and append, for the whole table or by partition.

A partition consists of layers, each a plain Parquet directory in one of the table's numbered slots.
A write stores its rows once, in slots that the target partitions are not using, and then commits by
replacing the small manifest that lists the active layers. The previous version stays intact until
the commit, so an interrupted write has no effect and new rows can be derived from the existing
ones. Inactive slots are overwritten by later writes. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.errors import MissingOutputError
from formbook.sources import files
from formbook.sources.parquet import compact_writer

# Tiered compaction merges this many layers of one tier into a single layer of the next. After n
# appends, both write amplification and the number of layers per partition are O(log n).
LAYERS_PER_TIER = 4
_SLOT_COL = "slot"


class _Layer(NamedTuple):
    slot: int
    # None for a layer written by an overwrite; compaction skips these layers.
    tier: int | None


type _Layers = Mapping[str, Sequence[_Layer]]


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. Partition columns must be non-null integers.

    Every write returns the number of rows written and replaces the commit metadata (``notes``).
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    @property
    def partition(self) -> Column:
        """An expression for a row's partition name, such as ``season=2024/week=3``."""
        parts = [
            F.concat(F.lit(f"{name}="), _require_non_null(name))
            for name in self.partition_by
        ]
        return F.concat_ws("/", *parts)

    def partitions_at(self, partition_values: Iterable[Sequence[int]]) -> set[str]:
        """Return the partition names for the given partition values."""
        template = "/".join(f"{name}={{}}" for name in self.partition_by)
        return {template.format(*values) for values in partition_values}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows belong to."""
        return self.partitions_at(rows.select(*self.partition_by).distinct().collect())

    def partition_values(self) -> list[tuple[int, ...]]:
        """Return the sorted values of all non-empty partitions."""
        paths = (name.split("/") for name in self._layers() if name)
        return sorted(
            tuple(int(part.partition("=")[2]) for part in path) for path in paths
        )

    def exists(self) -> bool:
        return self._record() is not None

    def version(self) -> str | None:
        """Return an ID that changes on every write, or None if the table was never written."""
        return (self._record() or {}).get("version")

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata recorded by the last write."""
        return (self._record() or {}).get("notes", {})

    def annotate(self, **notes: Any) -> None:
        manifest = self._required_record()
        files.write_json(
            self.spark,
            self._record_path,
            manifest | {"notes": manifest["notes"] | notes},
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the whole table or of the given partitions.

        The DataFrame stays valid during and after the next write, but not the one after that.
        """
        layers = self._layers()
        selected = (
            layers.keys() if partitions is None else layers.keys() & set(partitions)
        )
        return self._read({name: layers[name] for name in selected})

    def overwrite(self, rows: DataFrame, **notes: Any) -> int:
        """Overwrite the whole table."""
        return self._write(rows, notes, kept={})

    def overwrite_partitions(
        self, rows: DataFrame, partitions: Collection[str] = (), **notes: Any
    ) -> int:
        """Overwrite the partitions present in ``rows`` and clear any others in ``partitions``."""
        kept = {
            name: active
            for name, active in self._layers().items()
            if name not in partitions
        }
        return self._write(rows, notes, kept)

    def append(self, rows: DataFrame, **notes: Any) -> int:
        """Append the rows as a new layer in each target partition, without rewriting any files."""
        return self._write(rows, notes, self._layers(), tier=0)

    def compact(self, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact the appended layers of each full tier, optionally reducing rows with ``merge``."""
        while to_compact := _lowest_full_tier(layers := self._layers()):
            rows = self._read(to_compact)
            kept = {
                name: set(active) - set(to_compact.get(name, ()))
                for name, active in layers.items()
            }
            next_tier = next(iter(to_compact.values()))[0].tier + 1
            self._write(merge(rows) if merge else rows, self.notes(), kept, next_tier)

    def _read(self, layers: _Layers) -> DataFrame:
        schema = StructType.fromJson(self._required_record()["schema"])
        paths = sorted(
            f"{self._data}/{_SLOT_COL}={layer.slot}/{name}"
            for name in layers
            for layer in layers[name]
        )
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*paths).select(*schema.names)

    def _write(
        self,
        rows: DataFrame,
        notes: dict[str, Any],
        kept: _Layers,
        tier: int | None = None,
    ) -> int:
        """Write to free slots and commit: append to ``kept`` if ``tier`` is set, else overwrite."""
        free_slots = {
            name: _next_free_slot(active) for name, active in self._layers().items()
        }
        default_slot = max(
            free_slots.values(), key=list(free_slots.values()).count, default=0
        )
        slot_expr = F.lit(default_slot)
        for slot in set(free_slots.values()) - {default_slot}:
            partitions = [name for name in free_slots if free_slots[name] == slot]
            slot_expr = F.when(self.partition.isin(partitions), slot).otherwise(
                slot_expr
            )

        # Observed metrics run outside codegen, so collect raw values and format the names later.
        metrics = Observation()
        partition_values = F.collect_set(
            F.array(*map(_require_non_null, self.partition_by))
        )
        observed_df = rows.observe(
            metrics, F.count("*").alias("rows"), partition_values.alias("places")
        )
        with compact_writer(observed_df.withColumn(_SLOT_COL, slot_expr)) as writer:
            # Parquet v2 stores row IDs compactly, using delta encoding with bit packing.
            writer.option("parquet.writer.version", "v2")
            writer.partitionBy(_SLOT_COL, *self.partition_by).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(self._data)

        layers = {name: list(active) for name, active in kept.items() if active}
        for name in self.partitions_at(metrics.get["places"]):
            existing_layers = [] if tier is None else layers.get(name, [])
            layers[name] = [
                *existing_layers,
                _Layer(free_slots.get(name, default_slot), tier),
            ]
        manifest = {
            "version": uuid4().hex,
            "notes": notes,
            "schema": rows.schema.jsonValue(),
        }
        files.write_json(self.spark, self._record_path, manifest | {"layers": layers})
        return metrics.get["rows"]

    @property
    def _data(self) -> str:
        """The data directory, hidden so that readers bypassing the manifest cannot mix versions."""
        return f"{self.path}/_data"

    @property
    def _record_path(self) -> str:
        return f"{self.path}/_table.json"

    def _record(self) -> dict[str, Any] | None:
        manifest = files.read_json(self.spark, self._record_path)
        return manifest if manifest and "layers" in manifest else None

    def _required_record(self) -> dict[str, Any]:
        manifest = self._record()
        if manifest is None:
            raise MissingOutputError(
                f"The table {self.path} is missing or half-written; run the job that writes it"
            )
        return manifest

    def _layers(self) -> dict[str, list[_Layer]]:
        raw_layers = (self._record() or {}).get("layers", {})
        return {
            name: [_Layer(*layer) for layer in active]
            for name, active in raw_layers.items()
        }


def _require_non_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.raise_error(f"A row has no {name}"))


def _next_free_slot(layers: Sequence[_Layer]) -> int:
    used_slots = {layer.slot for layer in layers}
    return next(slot for slot in count() if slot not in used_slots)


def _lowest_full_tier(layers: _Layers) -> _Layers:
    """Return the layers of the lowest full tier, for each partition in which that tier is full."""
    full_tiers = defaultdict(dict)
    for name, active in layers.items():
        for tier in {layer.tier for layer in active} - {None}:
            tier_layers = [layer for layer in active if layer.tier == tier]
            if len(tier_layers) >= LAYERS_PER_TIER:
                full_tiers[tier][name] = tier_layers
    return full_tiers[min(full_tiers)] if full_tiers else {}
