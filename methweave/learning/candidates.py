"""Candidate model configurations for model selection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LinearConfig:
    """Least-squares regression config. A ridge ``penalty`` inflates each predictor's variance by that fraction."""

    penalty: float = 0.0
    family = "linear"

    @property
    def model_id(self) -> str:
        return (
            f"ridge_{self.penalty:f}".rstrip("0").rstrip(".").replace(".", "_")
            if self.penalty
            else "linear"
        )


@dataclass(frozen=True)
class RandomForestConfig:
    """Random forest config."""

    depth: int = 6
    trees: int = 10
    family = "forest"

    @property
    def model_id(self) -> str:
        return f"forest_depth_{self.depth}_trees_{self.trees}"


@dataclass(frozen=True)
class GBTConfig:
    """Gradient-boosted trees config. The final model stops before ``rounds`` if cross-validation stops improving."""

    depth: int = 3
    rounds: int = 6
    learning_rate: float = 0.6
    family = "boosted"

    @property
    def model_id(self) -> str:
        return f"boosted_depth_{self.depth}_rounds_{self.rounds}_rate_{round(100 * self.learning_rate)}"


ModelConfig = LinearConfig | RandomForestConfig | GBTConfig

# Default candidates in search order. One of each family comes first, so a small budget still compares families.
# Each tree level costs one Spark job per sample and fold, so the trees are few and shallow.
CANDIDATE_CONFIGS = (
    LinearConfig(),
    RandomForestConfig(),
    GBTConfig(),
    LinearConfig(penalty=0.01),
    RandomForestConfig(depth=4, trees=20),
    LinearConfig(penalty=0.1),
    RandomForestConfig(depth=8),
    LinearConfig(penalty=1.0),
)
