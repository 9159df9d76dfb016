"""Configuration for an imputation run."""

from dataclasses import dataclass

from methweave.learning.candidates import CANDIDATE_CONFIGS, ModelConfig

METHODS = ("fast", "learned")
NO_LIMIT = 0


@dataclass(frozen=True)
class Settings:
    """Options for filtering calls and imputing missing values.

    Attributes:
        min_coverage: Minimum number of reads for a site to count as observed.
        max_distance: Maximum distance, in bases, from an imputed site to either neighbour. 0 or less means no limit.
        merge_strands: Whether to merge the calls on both strands of a site before filtering.
        method: ``"fast"`` interpolates linearly; ``"learned"`` selects and trains a regression model per sample.
        max_runtime_secs: Training time budget per sample. No new candidate model is started once it is exceeded.
        max_models: Maximum candidate models per sample, excluding the stacked ensemble. ``None`` tries them all.
        candidates: The models to try, in order: any number of ``LinearConfig``, ``RandomForestConfig`` and
            ``GBTConfig`` instances.
        coverage_quantile: Sites at or above this quantile of their sample's coverage are dropped as pile-ups.
        error_quantile: Sites at or above this quantile of their sample's interpolation error are excluded from
            training.
        seed: Random seed for the cross-validation folds and the random forests.
    """

    min_coverage: int = 10
    max_distance: int = 1000
    merge_strands: bool = True
    method: str = "fast"
    max_runtime_secs: float = 3600
    max_models: int | None = None
    candidates: tuple[ModelConfig, ...] = CANDIDATE_CONFIGS
    coverage_quantile: float = 0.999
    error_quantile: float = 0.99
    seed: int = 1

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(f"method must be one of {METHODS}, not {self.method!r}")
        if self.max_models is not None and self.max_models < 1:
            raise ValueError("max_models must be at least 1, or None for no limit")
        if (
            not 0
            < len({model.model_id for model in self.candidates})
            == len(self.candidates)
        ):
            raise ValueError("candidates must hold at least one model, and none twice")
        if self.max_runtime_secs <= 0:
            raise ValueError("max_runtime_secs must be positive")
        if not (0 <= self.coverage_quantile <= 1 and 0 <= self.error_quantile <= 1):
            raise ValueError("quantiles must lie between 0 and 1")


DEFAULTS = Settings()
