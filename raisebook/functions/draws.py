"""Deterministic pseudo-random column expressions.

`rand(seed)` varies with partitioning and task retries. These expressions hash the seed, a name and
the row ID instead, so each row gets the same values across partitionings, retries and reruns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    exp,
    get,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from raisebook.functions.labels import build_case_when


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generate per-row random values. Samples with different names are independent."""

    seed: int
    id_column: str

    def ticket(self, name: str) -> Column:
        """Return a uniform 64-bit hash. It is injective on longs, so distinct IDs never collide."""
        return xxhash64(lit(f"{self.seed}:{name}"), col(self.id_column).cast("long"))

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (shiftrightunsigned(self.ticket(name), 12) + 0.5) / float(2**52)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer between `low` and `high`, inclusive."""
        return pmod(self.ticket(name), lit(high - low + 1)) + low

    def normal(self, name: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(log(self.uniform(f"{name}.radius")) * -2.0)
        return radius * cos(self.uniform(f"{name}.angle") * math.tau)

    def log_normal(
        self, name: str, mu: Column | float, sigma: Column | float
    ) -> Column:
        return exp(self.normal(name) * sigma + mu)

    def beta(self, name: str, a: float, b: float) -> Column:
        """Sample from a beta distribution. Both shapes must be positive multiples of 0.5."""
        return 1.0 / (1.0 + self._gamma(f"{name}.b", b) / self._gamma(f"{name}.a", a))

    def one_of(self, name: str, values: Sequence[str]) -> Column:
        """Sample uniformly from `values`."""
        return get(
            lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def weighted(self, name: str, weights: Mapping[object, float]) -> Column:
        """Sample a key from `weights` with probability proportional to its weight."""
        sample = self.uniform(name) * sum(weights.values())
        cases = [
            (sample < bound, key)
            for bound, key in zip(accumulate(weights.values()), weights)
        ]
        return build_case_when(cases).otherwise(cases[-1][1])

    def _gamma(self, name: str, shape: float) -> Column:
        """Sample a gamma as floor(shape) exponentials, plus Z^2 / 2 for a half-integer shape."""
        int_part, frac_part = divmod(shape, 1)
        if shape <= 0 or frac_part not in (0, 0.5):
            raise ValueError(f"shape must be a positive multiple of 0.5, not {shape}")
        terms = [-log(self.uniform(f"{name}.{i}")) for i in range(int(int_part))]
        if frac_part:
            terms.append(F.pow(self.normal(name), 2) / 2)
        return sum(terms[1:], terms[0])
