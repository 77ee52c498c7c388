"""Loading the named input tables of a deployment folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from strataforge.sources.tables import read_table


@dataclass
class Tables:
    """Lazy access to the Parquet tables under one folder, schema-checked."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def registries(self) -> dict[str, DataFrame]:
        return {"registry_a": self["registry_a"], "registry_b": self["registry_b"]}
