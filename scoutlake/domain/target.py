"""Target cohort and scoring configuration for the gold tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Weights = Mapping[str, Mapping[str, float]]

# Maps each composite score input to its column in the normalized DataFrame.
SCORE_INPUTS = {
    "rating": "rating",
    "goals": "normalized_goals",
    "assists": "normalized_assists",
    "saves": "normalized_saves",
    "shot_accuracy": "shot_accuracy_percent",
    "pass_accuracy": "pass_accuracy_percent",
    "duel_win": "duel_win_rate",
    "dribble_success": "dribble_success_rate",
}

# Default weights by position, in SCORE_INPUTS order. Each row sums to 1.
_STANDARD_WEIGHT_ROWS = {
    "attacker": (0.20, 0.35, 0.10, 0.00, 0.15, 0.05, 0.05, 0.10),
    "midfielder": (0.20, 0.15, 0.25, 0.00, 0.05, 0.20, 0.10, 0.05),
    "defender": (0.25, 0.00, 0.05, 0.00, 0.00, 0.30, 0.40, 0.00),
    "goalkeeper": (0.40, 0.00, 0.00, 0.35, 0.00, 0.15, 0.10, 0.00),
}
STANDARD_WEIGHTS: Weights = {
    position: dict(zip(SCORE_INPUTS, row, strict=True))
    for position, row in _STANDARD_WEIGHT_ROWS.items()
}
POSITIONS = tuple(STANDARD_WEIGHTS)

# Ten full matches. Below this, the sample is too small for rates and ratings to be reliable.
MIN_MINUTES = 900


@dataclass(frozen=True)
class Target:
    """The target league and nationality, the minimum minutes required for ranking, and the score weights."""

    league_id: int = 135
    nationality: str = "colombia"
    min_minutes: int = MIN_MINUTES
    weights: Weights = field(default_factory=lambda: STANDARD_WEIGHTS)

    def __post_init__(self) -> None:
        unknown = {
            metric
            for metric_weights in self.weights.values()
            for metric in metric_weights
        }.difference(SCORE_INPUTS)
        if unknown:
            raise ValueError(
                f"Unknown score inputs {sorted(unknown)}; choose from {list(SCORE_INPUTS)}."
            )


DEFAULT_TARGET = Target()
