"""Hyperparameters for gradient-boosted trees."""

import math
from dataclasses import dataclass

from staycast.errors import OptionError


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters, validated on construction.

    A ``held_back_share`` of the rows is used for validation, and training stops early once their loss has not improved
    for ``patience`` consecutive rounds. Trees grow level by level. On the last level, the nodes with the largest gains
    are split until ``max_leaves`` is reached.
    """

    learning_rate: float = 0.05
    max_rounds: int = 250
    max_leaves: int = 31
    min_leaf_rows: int = 20
    l2: float = 0.05
    max_bins: int = 255
    held_back_share: float = 0.1
    patience: int = 10

    def __post_init__(self) -> None:
        range_checks = {
            "learning_rate": self.learning_rate > 0,
            "max_rounds": self.max_rounds >= 1,
            "max_leaves": 2 <= self.max_leaves <= 256,
            "min_leaf_rows": self.min_leaf_rows >= 1,
            "l2": self.l2 >= 0,
            "max_bins": 2 <= self.max_bins <= 255,
            "held_back_share": 0 <= self.held_back_share < 1,
            "patience": self.patience >= 1,
        }
        if invalid := [
            f"{name}={getattr(self, name)}"
            for name, ok in range_checks.items()
            if not ok
        ]:
            raise OptionError(f"Boosting settings out of range: {', '.join(invalid)}")

    @property
    def depth(self) -> int:
        """The minimum tree depth that can hold ``max_leaves`` leaves."""
        return math.ceil(math.log2(self.max_leaves))
