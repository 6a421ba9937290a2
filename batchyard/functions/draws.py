"""Deterministic random values derived from a seed and a row key.

Unlike ``rand(seed)``, they do not depend on partitioning, so generated data is reproducible
across clusters and task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchyard.functions.columns import array_literal

SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"]


class RowRandomGenerator:
    """Per-row random generator keyed by ``identity``. Distinct labels give independent samples."""

    def __init__(self, seed: int, *identity: Column | str):
        self._row = F.xxhash64(F.lit(seed), *identity)

    def below(self, label: str, upper_bound: Column | int) -> Column:
        """Sample an integer uniformly from ``[0, upper_bound)``."""
        return F.pmod(F.xxhash64(self._row, F.lit(label)), F.lit(upper_bound))

    def uniform(self, label: str) -> Column:
        """Sample a double uniformly from the open interval (0, 1)."""
        return (self.below(label, 2**52) + 0.5) / float(2**52)

    def normal(self, label: str) -> Column:
        """Sample a standard normal double using the Box-Muller transform."""
        radius = F.sqrt(F.log(self.uniform(f"{label} radius")) * -2)
        return radius * F.cos(self.uniform(f"{label} angle") * math.tau)

    def choice(self, label: str, options: Column) -> Column:
        """Sample one element uniformly from a non-empty array."""
        return F.get(options, self.below(label, F.size(options)).cast("int"))

    def name(self, label: str, num_syllables: int) -> Column:
        """Generate a synthetic, pronounceable lowercase name."""
        options = array_literal(SYLLABLES)
        return F.concat(
            *(self.choice(f"{label} {i}", options) for i in range(num_syllables))
        )
