"""Store fitted models by name and version."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from wearwatch.sources.folders import children, read_json, write_json


class UnknownModelError(LookupError):
    """Raised when no committed model matches the requested name or version."""


@dataclass(frozen=True)
class ModelStore:
    """Model storage at ``<root>/<name>/<version>``. Versions are immutable, and the latest is the default."""

    spark: SparkSession
    root: str

    def save(
        self,
        name: str,
        model: PipelineModel,
        tags: dict | None = None,
        version: int | None = None,
    ) -> int:
        """Save a model with tags, such as its run, and return its version, which defaults to the next available.

        Saving an existing version is a no-op if the tags match, and raises ``FileExistsError`` otherwise.
        """
        version = (
            max(self._folders(name), default=0) + 1 if version is None else version
        )
        if (existing_tags := self.tags(name, version)) is not None:
            if existing_tags != (tags or {}):
                raise FileExistsError(
                    f"version {version} of model {name!r} is taken by {existing_tags}"
                )
            return version
        model.save(
            f"{self.root}/{name}/{version}/model/{self._attempts(name, version) + 1}"
        )
        # Write the tags last as a commit marker, so a partial save is never treated as a valid version.
        write_json(self.spark, self._tags_path(name, version), tags or {})
        return version

    def versions(self, name: str) -> list[int]:
        """List the committed versions of a model, oldest first."""
        return [
            version
            for version in self._folders(name)
            if self.tags(name, version) is not None
        ]

    def tags(self, name: str, version: int) -> dict | None:
        """Return a version's tags, or None if the version does not exist."""
        return read_json(self.spark, self._tags_path(name, version))

    def load(self, name: str, version: int | None = None) -> PipelineModel:
        """Load the given version of a model, defaulting to the latest."""
        available_versions = self.versions(name)
        if not available_versions:
            raise UnknownModelError(f"there is no model named {name!r} in {self.root}")
        if version is not None and version not in available_versions:
            raise UnknownModelError(
                f"model {name!r} has no version {version}; it has {available_versions}"
            )
        version = available_versions[-1] if version is None else version
        return PipelineModel.load(
            f"{self.root}/{name}/{version}/model/{self._attempts(name, version)}"
        )

    def _attempts(self, name: str, version: int) -> int:
        """Count the save attempts for a version. Any attempt before the last was interrupted."""
        return len(children(self.spark, f"{self.root}/{name}/{version}/model"))

    def _folders(self, name: str) -> list[int]:
        return sorted(
            int(child)
            for child in children(self.spark, f"{self.root}/{name}")
            if child.isdigit()
        )

    def _tags_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{version}/tags.json"
