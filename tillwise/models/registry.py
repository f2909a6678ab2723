"""File-based model registry with timestamped versions."""

from datetime import UTC, datetime, timedelta
from functools import partial
from typing import ClassVar, Protocol, Self

from pyspark.sql import SparkSession

from tillwise.errors import MissingModelError
from tillwise.plans.parallel import run_concurrently
from tillwise.sources import files
from tillwise.sources.versions import VersionedFolder

LATEST = "latest"
VERSION_FORMAT = "%Y%m%d_%H%M%S"


class Model(Protocol):
    """Interface a model must implement to be stored in the registry."""

    name: ClassVar[str]

    def save(self, folder: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self: ...


class ModelRegistry:
    """Publishes sets of models atomically and loads them by version.

    A version becomes visible only after all its models are saved, so an interrupted run leaves
    'latest' unchanged. Earlier versions stay loadable. An instance sees the versions that existed
    when it was opened, plus those it publishes itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = VersionedFolder(spark, root)

    def versions(self) -> list[str]:
        """Return all committed versions, newest first."""
        return [record["version"] for record in self._folder.history()]

    def resolve(self, version: str = LATEST) -> str | None:
        """Resolve ``version`` to a committed version name, or None if there is no match."""
        return self._record(version).get("version")

    def has(self, model_type: type[Model], version: str = LATEST) -> bool:
        path = self._record(version).get("models", {}).get(model_type.name)
        return path is not None and files.exists(self.spark, self._folder.path(path))

    def publish(self, *models: Model) -> str:
        """Save the models as a new version. Omitted model types carry over from the previous one."""
        folder = self._folder.new_name()
        paths = {model.name: f"{folder}/{model.name}" for model in models}
        run_concurrently(
            self.spark,
            *(partial(m.save, self._folder.path(paths[m.name])) for m in models),
        )
        version = self._next_version()
        previous_paths = self._folder.head.get("models", {})
        self._folder.commit({"version": version, "models": previous_paths | paths})
        return version

    def load(self, *model_types: type[Model], version: str = LATEST) -> list:
        """Load one model of each type from the same version.

        Raises ``MissingModelError`` listing any models that are missing.
        """
        if missing := [t.name for t in model_types if not self.has(t, version)]:
            location = f"version '{version}' of {self._folder.root}"
            raise MissingModelError(
                f"No finished save of {', '.join(missing)} in {location}"
            )
        paths = self._record(version)["models"]
        loaders = (
            partial(t.load, self.spark, self._folder.path(paths[t.name]))
            for t in model_types
        )
        return run_concurrently(self.spark, *loaders)

    def _record(self, version: str) -> dict:
        if version == LATEST:
            return self._folder.head
        return next((r for r in self._folder.history() if r["version"] == version), {})

    def _next_version(self) -> str:
        """Return the current UTC timestamp, advanced if needed so versions sort in publish order."""
        timestamp = datetime.now(UTC).replace(tzinfo=None)
        if latest := self.resolve():
            timestamp = max(
                timestamp,
                datetime.strptime(latest, VERSION_FORMAT) + timedelta(seconds=1),
            )
        return timestamp.strftime(VERSION_FORMAT)
