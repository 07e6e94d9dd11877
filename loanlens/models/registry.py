"""Registry that versions the loan default model and tracks the active version."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from loanlens.models.default_model import DefaultModel
from loanlens.sources import storage
from loanlens.sources.frames import create_local_df
from loanlens.sources.stored import VersionedTable

_DECISION_SCHEMA = (
    "model_version bigint, n_train bigint, n_test bigint, n_test_defaults bigint,"
    " mean_probability double, brier double, auc double, is_active boolean"
)


@dataclass(frozen=True)
class ModelEvaluation:
    """A model version's metrics on the held-out loans, and whether it is active."""

    model_version: int
    n_train: int
    n_test: int = 0
    n_test_defaults: int = 0
    mean_probability: float | None = None
    brier: float | None = None
    auc: float | None = None
    is_active: bool = False


class ModelRegistry:
    """Stores immutable models in ``models/version=N`` and an append-only ``decisions`` log.

    A model becomes active only when a decision is committed. If a job fails before that, even
    mid-write, the previous model stays active.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.decisions = VersionedTable(spark, f"{path}/decisions", _DECISION_SCHEMA)

    def add(self, model: DefaultModel) -> int:
        """Save a model and its category index without activating it, and return its version."""
        version_dirs = storage.list_entries(
            self.spark, f"{self.path}/models", "version=*"
        )
        version = (
            max(
                (int(name.removeprefix("version=")) for name in version_dirs),
                default=-1,
            )
            + 1
        )
        model.save(self._folder(version))
        return version

    def load(self, version: int) -> DefaultModel:
        """Load a model version saved by ``add``."""
        return DefaultModel.load(self.spark, self._folder(version))

    def decide(self, evaluations: Sequence[ModelEvaluation]) -> DataFrame:
        """Commit the evaluations and return the stored rows. Exactly one must be active."""
        if sum(evaluation.is_active for evaluation in evaluations) != 1:
            raise ValueError("exactly one model must be active")
        decision_df = create_local_df(
            self.spark, map(astuple, evaluations), _DECISION_SCHEMA
        )
        return self.decisions.commit(
            decision_df.coalesce(1), self.decisions.next_version()
        )

    def active(self) -> ModelEvaluation | None:
        """Return the active model's evaluation, or ``None`` before the first decision."""
        row = self.decisions.read_latest().where("is_active").first()
        return ModelEvaluation(*row) if row else None

    def load_active(self) -> DefaultModel:
        """Load the active model."""
        if (evaluation := self.active()) is None:
            raise FileNotFoundError(f"{self.path} holds no active model")
        return self.load(evaluation.model_version)

    def _folder(self, version: int) -> str:
        return f"{self.path}/models/version={version}"
