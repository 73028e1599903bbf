"""A file-based model registry that tracks runs, saved models, registered versions and the serving version."""

import time
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import astuple, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from wearwatch.functions.columns import project, with_expressions
from wearwatch.ml.linear import LinearModel, has_weights
from wearwatch.ml.matrix import build_assembler
from wearwatch.ml.search import Trial, with_scores
from wearwatch.schema import FEATURES, TABLES
from wearwatch.sources.folders import exists, read_json, write_json
from wearwatch.sources.model_store import ModelStore
from wearwatch.sources.tables import (
    append_new_rows,
    read_table,
    create_small_dataframe,
    table_path,
)

# Model store names: run models are saved under EXPERIMENT by run id, and registered versions under MODEL_NAME.
EXPERIMENT = "component_1_failure"
MODEL_NAME = "failure_model"

_POINTER = "serving.json"
_SPARE_POINTER = "serving.spare.json"
_MODEL_TYPES = {
    LogisticRegressionModel: "logistic",
    DecisionTreeClassificationModel: "tree",
    RandomForestClassificationModel: "tree",
    GBTClassificationModel: "tree",
    MultilayerPerceptronClassificationModel: "network",
}
_UNUSABLE_REASON_SQL = (
    "CASE WHEN coalesce(array_size(weights), 0) = 0 THEN 'it has neither a saved model nor weights' "
    f"WHEN size(weights) != {len(FEATURES)} THEN concat('it has ', size(weights), ' weights, not {len(FEATURES)}') "
    "ELSE 'its intercept or a weight is not a finite number' END"
)


class NoModelError(LookupError):
    """Raised when the requested version is unknown or unusable, or when no usable version exists."""


@dataclass(frozen=True)
class StoredModel:
    """A saved MLlib model of any type, with the same scoring interface as ``LinearModel``."""

    pipeline: PipelineModel
    version: int | None = None

    @property
    def kind(self) -> str:
        """The model type: ``logistic``, ``tree``, ``network`` or ``other``."""
        return _MODEL_TYPES.get(type(self.pipeline.stages[-1]), "other")

    def score(
        self, df: DataFrame, feature_exprs: Iterable[str] = FEATURES
    ) -> DataFrame:
        """Add ``probability``, ``prediction`` and ``margin`` (probability - 0.5, so its sign gives the prediction)."""
        features = project(
            df,
            [],
            {"_row": "struct(*)", **dict(zip(FEATURES, feature_exprs, strict=True))},
        )
        scored = with_scores(self.pipeline, features)
        return scored.selectExpr(
            "_row.*", "probability - 0.5 AS margin", "probability", "prediction"
        )


ServingModel = LinearModel | StoredModel


@dataclass(frozen=True)
class Registry:
    """Manages the ``model_runs`` and ``model_registry`` tables, the ``models`` store and ``serving.json``.

    Any of these may be missing. A version is usable for scoring if its row has a full set of weights or the store has
    a model under its name and version number. Versions are append-only.
    """

    spark: SparkSession
    folder: str
    name: str = MODEL_NAME

    @property
    def store(self) -> ModelStore:
        """The store that holds this registry's saved models."""
        return ModelStore(self.spark, f"{self.folder}/models")

    def runs(self) -> DataFrame:
        """Return the logged runs of all searches."""
        return self._table("model_runs")

    def versions(self) -> DataFrame:
        """Return the registered versions."""
        return self._table("model_registry")

    def usable(self) -> DataFrame:
        """Return the versions usable for scoring. Pass a row to ``model_of`` to load its model."""
        return self._marked(self.versions()).filter("can_score")

    def unusable(self) -> DataFrame:
        """Return the versions that cannot be used for scoring, each with a ``reason``."""
        unusable_versions = self._marked(self.versions()).filter(
            "can_score IS NOT TRUE"
        )
        return project(
            unusable_versions,
            ["model_version", "run_id"],
            {"reason": _UNUSABLE_REASON_SQL},
        )

    def copy_to(self, target_dir: str) -> "Registry":
        """Copy missing runs, versions and models to the registry in ``target_dir`` and return that registry.

        The serving pointer is copied only if it has changed in the source since the last copy. Rollbacks therefore
        propagate, but repeating the copy does not undo a release made in the target.
        """
        target = Registry(self.spark, target_dir, self.name)
        for name in (EXPERIMENT, self.name):
            for version in sorted(
                set(self.store.versions(name)) - set(target.store.versions(name))
            ):
                target.store.save(
                    name,
                    self.store.load(name, version),
                    self.store.tags(name, version),
                    version,
                )
        append_new_rows(self.runs(), table_path(target_dir, "model_runs"), ["run_id"])
        append_new_rows(
            self._marked(self.versions()),
            table_path(target_dir, "model_registry"),
            ["model_version"],
        )
        pointer = self._pointer()
        inherited_path = f"{target_dir}/inherited_serving.json"
        if pointer and pointer != read_json(self.spark, inherited_path):
            target._write_pointer(pointer)
            write_json(self.spark, inherited_path, pointer)
        return target

    def new_run_id(self) -> int:
        """Return a run id above all existing ones. It is time-based to avoid collisions with other registries."""
        existing_ids = (
            self.runs().select("run_id").union(self.versions().select("run_id"))
        )
        return (
            max(
                existing_ids.agg(F.max("run_id")).first()[0] or 0,
                time.time_ns() // 1000,
            )
            + 1
        )

    def save_run(
        self,
        run_id: int,
        classifier: Model,
        tags: dict,
        preprocessing: Sequence[Transformer] = (),
    ) -> None:
        """Save a run's fitted classifier and any preprocessing stages so that it can be registered."""
        self.store.save(
            EXPERIMENT,
            PipelineModel([*preprocessing, build_assembler(), classifier]),
            tags,
            run_id,
        )

    def log_search(self, first_run_id: int, trials: Sequence[Trial]) -> None:
        """Idempotently log trials as one new search, with a finish time later than every version's creation time."""
        records = [
            (run_id, *astuple(trial))
            for run_id, trial in enumerate(trials, first_run_id)
        ]
        schema = "run_id bigint, candidate_no int, learner string, auc_weighted double, accuracy double"
        (search_id,) = self.runs().selectExpr("coalesce(max(search_id), 0) + 1").first()
        finished_at_expr = f"string(greatest(max(created_at) + INTERVAL 1 SECOND, {_current_timestamp_literal()}))"
        (finished_at,) = self.versions().selectExpr(finished_at_expr).first()
        search_exprs = {
            "search_id": f"{search_id}L",
            "finished_at": f"TIMESTAMP_NTZ '{finished_at}'",
        }
        runs = with_expressions(
            create_small_dataframe(self.spark, records, schema), search_exprs
        ).select(*self.runs().columns)
        append_new_rows(
            runs.coalesce(1), table_path(self.folder, "model_runs"), ["run_id"]
        )

    def register(self, versions: DataFrame) -> None:
        """Register versions given by ``model_version``, ``created_at`` and ``run_id``, skipping registered runs.

        Each run's saved model is stored under its version; logistic weights are also written to the row. A version with
        no model gets a NaN intercept, empty weights and ``can_score`` false. ``model.json`` records the latest version.
        """
        pending = versions.join(self.versions(), "run_id", "left_anti")
        saved = pending.filter(
            col("run_id").isin(self.store.versions(EXPERIMENT))
        ).select("model_version", "run_id")
        weight_rows = []
        for version, run_id in saved.collect():
            model = self.store.load(EXPERIMENT, run_id)
            self.store.save(self.name, model, {"run_id": run_id}, version)
            if linear := _as_linear(model):
                weight_rows.append((run_id, linear.intercept, linear.weights))
        weights = create_small_dataframe(
            self.spark,
            weight_rows,
            "run_id bigint, intercept double, weights array<double>",
        )
        fill_exprs = {
            "intercept": "coalesce(intercept, double('NaN'))",
            "weights": "coalesce(weights, array())",
        }
        rows = project(
            pending.join(weights, "run_id", "left"),
            ["model_version", "created_at", "run_id"],
            fill_exprs,
        )
        registered = append_new_rows(
            self._marked(rows), table_path(self.folder, "model_registry"), ["run_id"]
        )
        if (
            latest := registered.orderBy(desc("model_version"))
            .select("model_version", "run_id")
            .first()
        ):
            write_json(
                self.spark,
                f"{self.folder}/model.json",
                {"model_name": self.name, **latest.asDict()},
            )

    def register_run(self, run_id: int, created_at: str | None = None) -> int:
        """Return a run's version, registering it as the next version if it has none.

        ``created_at`` defaults to the latest of the current time, the run's finish time and all version creation times.
        """
        finished_at = (
            self.runs().filter(col("run_id") == run_id).selectExpr("finished_at AS at")
        )
        timestamps = (
            self.versions()
            .selectExpr("model_version", "created_at AS at")
            .unionByName(finished_at, True)
        )
        version_exprs = {
            "model_version": "coalesce(max(model_version), 0) + 1",
            "created_at": (
                f"TIMESTAMP_NTZ '{created_at}'"
                if created_at
                else f"greatest(max(at), {_current_timestamp_literal()})"
            ),
            "run_id": f"{run_id}L",
        }
        self.register(project(timestamps, [], version_exprs))
        return self.versions().filter(col("run_id") == run_id).first().model_version

    def announce(self, version: int | None = None) -> None:
        """Set the serving version, defaulting to the highest usable version that has not been withdrawn.

        Setting an earlier version is a rollback. It withdraws the previous serving version and all versions in between.
        Each stays withdrawn until it is explicitly passed as ``version``.
        """
        row = self._scoring_row(version)
        previous = self._serving_version()
        selected = {
            name: row[name] if row else None for name in ("model_version", "run_id")
        }
        withdrawn = set(self._pointer().get("withdrawn", ())) - {
            selected["model_version"]
        }
        if row and previous is not None and row.model_version < previous:
            rolled_back = self.versions().filter(
                col("model_version").between(row.model_version + 1, previous)
            )
            withdrawn.update(
                model_version
                for (model_version,) in rolled_back.select("model_version").collect()
            )
        self._write_pointer(
            {"model_name": self.name, **selected, "withdrawn": sorted(withdrawn)}
        )

    def find(self, version: int | None = None) -> ServingModel | None:
        """Load the pinned version, defaulting to the serving version, then the highest usable one, then None."""
        return self.model_of(
            self._scoring_row(
                self._pointer().get("model_version") if version is None else version
            )
        )

    def find_rival(self, run_id: int | None) -> ServingModel | None:
        """Load the champion a run must beat: the serving version, or the highest other one if this run is serving."""
        serving = self.find()
        run_version = self.versions().filter(col("run_id") == lit(run_id)).first()
        if not (
            run_version and serving and run_version.model_version == serving.version
        ):
            return serving
        return self.model_of(self._highest_row(serving.version))

    def release_run(self, run_id: int) -> None:
        """Register a run and promote it to serving, unless its version was withdrawn or a later one is serving."""
        version = self.register_run(run_id)
        serving = self._serving_version()
        if (
            serving is None or version >= serving
        ) and version not in self._pointer().get("withdrawn", ()):
            self.announce(version)

    def load_run(self, run_id: int) -> ServingModel:
        """Load a run's saved model, whether or not it is registered."""
        pipeline = self.store.load(EXPERIMENT, run_id)
        return _as_linear(pipeline) or StoredModel(pipeline)

    def load(self, version: int | None = None) -> ServingModel:
        """Load a model like ``find``, but raise ``NoModelError`` if none is available."""
        if (model := self.find(version)) is None:
            raise NoModelError(
                f"no version of {self.name} has a saved model or {len(FEATURES)} finite weights"
            )
        return model

    def model_of(self, row: Row | None) -> ServingModel | None:
        """Build the model for a row of ``usable`` from its weights, falling back to the model store."""
        if row and row.has_weights:
            return LinearModel(row.intercept, tuple(row.weights), row.model_version)
        return (
            StoredModel(
                self.store.load(self.name, row.model_version), row.model_version
            )
            if row
            else None
        )

    def _pointer(self) -> dict:
        """Read the serving pointer, if any. Never treat an unreadable one as missing, which would undo a rollback."""
        if not exists(self.spark, f"{self.folder}/{_POINTER}"):
            return {}
        for name in (_POINTER, _SPARE_POINTER):
            with suppress(Py4JJavaError):
                if pointer := read_json(self.spark, f"{self.folder}/{name}"):
                    return pointer
        raise NoModelError(
            f"{self.folder}/{_POINTER} cannot be read; restore it, or remove it and announce a version"
        )

    def _write_pointer(self, pointer: dict) -> None:
        # Write the backup first, so a complete copy exists during the primary write or if that write is interrupted.
        for name in (_SPARE_POINTER, _POINTER):
            write_json(self.spark, f"{self.folder}/{name}", pointer)

    def _serving_version(self) -> int | None:
        if (version := self._pointer().get("model_version")) is not None:
            return version
        return highest.model_version if (highest := self._highest_row()) else None

    def _highest_row(self, *excluded_versions: int) -> Row | None:
        is_excluded = col("model_version").isin(
            [*excluded_versions, *self._pointer().get("withdrawn", ())]
        )
        return self.usable().filter(~is_excluded).orderBy(desc("model_version")).first()

    def _scoring_row(self, version: int | None) -> Row | None:
        if version is None:
            return self._highest_row()
        row = (
            self._marked(self.versions())
            .filter(col("model_version") == version)
            .first()
        )
        if not (row and row.can_score):
            raise NoModelError(
                f"version {version} of {self.name} {'cannot score' if row else 'is not registered'}"
            )
        return row

    def _marked(self, versions: DataFrame) -> DataFrame:
        is_stored = col("model_version").isin(self.store.versions(self.name))
        return versions.withColumns(
            {"has_weights": has_weights(), "can_score": has_weights() | is_stored}
        )

    def _table(self, name: str) -> DataFrame:
        if exists(self.spark, table_path(self.folder, name)):
            return read_table(self.spark, self.folder, name)
        return create_small_dataframe(self.spark, [], TABLES[name])


def _as_linear(pipeline: PipelineModel) -> LinearModel | None:
    """Convert a logistic regression pipeline without preprocessing to a ``LinearModel``; otherwise return None."""
    *preprocessing, _, model = pipeline.stages
    return (
        LinearModel.from_fitted(model)
        if isinstance(model, LogisticRegressionModel) and not preprocessing
        else None
    )


def _current_timestamp_literal() -> str:
    return time.strftime("TIMESTAMP_NTZ '%Y-%m-%d %H:%M:%S'", time.gmtime())
