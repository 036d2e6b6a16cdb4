"""Deterministic hash-based random sampling.

``rand(seed)`` depends on partitioning and on row order, which can change when a task is retried. These samplers
hash the seed, a label and the row key instead, so a given row always gets the same value.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lastleg.functions.text import quote, to_sql_literals

_RESOLUTION = 2**52


@dataclass(frozen=True)
class HashSampler:
    """Deterministic sampler keyed on the column ``key``. Samples with different labels are independent."""

    key: str
    seed: int = 42

    def uniform(self, label: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return expr(self._uniform(label))

    def weighted(self, label: str, weights: Mapping[str, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        total = sum(weights.values())
        if total <= 0 or min(weights.values()) < 0:
            raise ValueError("weights must not be negative, and one must be positive")
        uniform = self._uniform(label)
        cumulative_weights = list(accumulate(weights.values()))[:-1]
        offset_sql = "".join(
            f" + int({uniform} >= {bound / total}D)" for bound in cumulative_weights
        )
        return expr(f"element_at(array({to_sql_literals(weights)}), 1{offset_sql})")

    def exponential(self, label: str, mean: float) -> Column:
        """Sample from an exponential distribution with the given mean."""
        return expr(f"-ln({self._uniform(label)}) * {mean}D")

    def normal(self, label: str, mean: float, deviation: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = f"sqrt(-2 * ln({self._uniform(f'{label}/radius')}))"
        angle = f"2 * pi() * {self._uniform(f'{label}/angle')}"
        return expr(f"{mean}D + {deviation}D * {radius} * cos({angle})")

    def _uniform(self, label: str) -> str:
        hash_sql = (
            f"pmod(xxhash64({self.seed}L, {quote(label)}, {self.key}), {_RESOLUTION})"
        )
        return f"(({hash_sql} + 0.5D) / {_RESOLUTION})"
