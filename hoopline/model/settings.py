"""Configurable settings and fixed hyperparameters for the playoff model."""

import math
from dataclasses import dataclass
from fractions import Fraction

from hoopline.schemas import WIDE_STATS

# Limits for the decision tree, which splits on Gini impurity.
MAX_DEPTH = 5
MAX_BINS = 32


@dataclass(frozen=True)
class ModelSettings:
    """Experiment parameters. Without ``shuffle``, the test set is the last entries in name order."""

    test_share: float = 0.2
    seed: int = 42
    shuffle: bool = True
    n_components: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie between 0 and 1")
        if not 1 <= self.n_components <= len(WIDE_STATS):
            raise ValueError(f"n_components must be from 1 to {len(WIDE_STATS)}")

    def held_out_size(self, n_entries: int) -> int:
        """Return the test set size, computed exactly because floats round 7% of 100 up to 8."""
        return math.ceil(Fraction(str(self.test_share)) * n_entries)


DEFAULT_SETTINGS = ModelSettings()
