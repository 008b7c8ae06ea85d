"""Model registry with versioning, rollout history and rollback."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskloom.ml.linear import LinearModel, read_models
from riskloom.policy import ALERT_THRESHOLD
from riskloom.schema import TABLES
from riskloom.sources.files import Folder
from riskloom.sources.tables import create_local_df, read_or_empty

_ROLLOUT_SCHEMA = f"{TABLES['model_rollouts']}, replaces bigint"


@dataclass(frozen=True)
class ModelRegistry:
    """A directory with two append-only tables that follow the `saved_models` and `model_rollouts` schemas.

    Each rollout also references the rollout that a rollback would restore. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def models(self) -> DataFrame:
        return read_models(
            self.spark, Folder(self.spark, f"{self.path}/models").create().path
        )

    def rollouts(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/rollouts", _ROLLOUT_SCHEMA)

    def adopt(self, saved_models_df: DataFrame) -> None:
        """Import the model versions that are not yet in the registry."""
        new_models_df = saved_models_df.join(self.models(), "model_version", "anti")
        new_models_df.write.mode("append").parquet(f"{self.path}/models/adopted")

    def next_version(self) -> int:
        return (self.models().agg(F.max("model_version")).first()[0] or 0) + 1

    def add(self, model: LinearModel) -> None:
        """Save a model in its own directory. Raises `ValueError` if the version already exists."""
        if not self._version(model.version).isEmpty():
            raise ValueError(f"Version {model.version} is already in {self.path}.")
        model.save(self.spark, f"{self.path}/models/version-{model.version}")

    def load(self, version: int) -> LinearModel:
        row = self._version(version).first()
        if row is None:
            raise LookupError(f"Version {version} is not in {self.path}.")
        return LinearModel.from_row(row)

    def live_model(self) -> LinearModel | None:
        current = self._current_rollout()
        return self.load(current["model_version"]) if current else None

    def promote(
        self,
        version: int,
        threshold: float = ALERT_THRESHOLD,
        live_from: datetime | None = None,
    ) -> None:
        """Make a saved version live from `live_from`, which defaults to now."""
        self.load(version)
        current = self._current_rollout()
        self._record(
            current,
            (version, threshold, "promote", current["rollout_id"] if current else None),
            live_from,
        )

    def roll_back(self, live_from: datetime | None = None) -> None:
        """Revert the latest promotion not yet rolled back, restoring the previous model and threshold."""
        current = self._current_rollout()
        if current is None or current["replaces"] is None:
            raise LookupError(
                f"There is no earlier rollout in {self.path} to return to."
            )
        previous = (
            self.rollouts().filter(col("rollout_id") == current["replaces"]).first()
        )
        rollout_fields = (
            previous["model_version"],
            previous["threshold"],
            "rollback",
            previous["replaces"],
        )
        self._record(current, rollout_fields, live_from)

    def _version(self, version: int) -> DataFrame:
        return self.models().filter(col("model_version") == version)

    def _current_rollout(self) -> Row | None:
        return self.rollouts().orderBy(desc("rollout_id")).first()

    def _record(
        self,
        current: Row | None,
        rollout_fields: Sequence,
        live_from: datetime | None = None,
    ) -> None:
        rollout_id = current["rollout_id"] + 1 if current else 1
        rollout = (
            rollout_id,
            live_from or datetime.now(UTC).replace(tzinfo=None),
            *rollout_fields,
        )
        create_local_df(self.spark, [rollout], _ROLLOUT_SCHEMA).write.mode(
            "append"
        ).parquet(f"{self.path}/rollouts")
