"""Exact-size random splits that don't depend on row order or partitioning.

Each district gets a collision-free hash of the seed and its code (see ``ticket``). Subsets cover
consecutive hash ranges, so a split is defined by each subset's maximum hash. These thresholds are
exact order statistics and are applied in a projection: the districts are never sorted or shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from staffgauge.domain import SEED
from staffgauge.functions.draws import ticket
from staffgauge.functions.expressions import is_in, with_columns
from staffgauge.operators.quantiles import OrderStatistics, compute_order_statistics

# Fractions apply in order, each to the districts not yet assigned, with sizes rounded up.
# The remainder is the training set.
SplitFractions = Mapping[str, Fraction]
STANDARD_FRACTIONS = {"test": Fraction(1, 5), "validation": Fraction(1, 10)}
HOLDOUT_FRACTIONS = {"test": Fraction(1, 5), "validation": Fraction(1, 8)}
NESTED_FRACTIONS = {"external": Fraction(1, 5), **HOLDOUT_FRACTIONS}


@dataclass(frozen=True)
class Split:
    """A fitted split that assigns districts reproducibly and is small enough to save with a model.

    ``last_tickets`` holds the inclusive hash thresholds and ``sizes`` the sizes of the random
    subsets. Districts in ``held_out`` provinces are assigned to ``external``.
    """

    seed: int
    last_tickets: Mapping[str, int]
    sizes: Mapping[str, int]
    held_out: Sequence[str] = ()

    @property
    def expression(self) -> str:
        """The SQL expression for a row's subset name."""
        hash_expr = _split_hash_expr(self.seed)
        cases = [f"WHEN {is_held_out(self.held_out)} THEN 'external'"]
        cases += [
            f"WHEN {hash_expr} <= {threshold}L THEN '{subset}'"
            for subset, threshold in self.last_tickets.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 'train' END"

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``split`` column."""
        return with_columns(rows, split=self.expression)


# For models that are fitted to all districts.
ALL_TRAIN = Split(SEED, last_tickets={}, sizes={})


def is_held_out(provinces: Sequence[str]) -> str:
    """Return a SQL predicate for an exact name match in ``provinces``. Null names yield false."""
    return f"coalesce({is_in('il_adi', provinces)}, false)"


def compute_split_sizes(
    districts: int, shares: SplitFractions = STANDARD_FRACTIONS
) -> dict[str, int]:
    """Return the size of each subset, with ``train`` last."""
    sizes = {}
    for subset, fraction in shares.items():
        sizes[subset] = math.ceil(fraction * (districts - sum(sizes.values())))
    return {**sizes, "train": districts - sum(sizes.values())}


def split_size_exprs(
    districts: str, shares: SplitFractions = STANDARD_FRACTIONS
) -> dict[str, str]:
    """Return the SQL equivalent of :func:`compute_split_sizes` for a district count expression."""
    sizes, remaining = {}, districts
    for subset, fraction in shares.items():
        numerator, denominator = fraction.as_integer_ratio()
        sizes[subset] = (
            f"(({remaining}) * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        remaining = f"{remaining} - {sizes[subset]}"
    return {**sizes, "train": remaining}


def fit_split(
    districts: DataFrame,
    shares: SplitFractions = STANDARD_FRACTIONS,
    seed: int = SEED,
    held_out: Sequence[str] = (),
) -> Split:
    """Compute the split thresholds for ``districts``, which must have one row per ``ilce_kod``."""
    eligible = districts.filter(f"NOT {is_held_out(held_out)}")
    hashes = eligible.selectExpr("0 AS series", f"{_split_hash_expr(seed)} AS value")
    sizes = split_size_exprs("count", shares)
    cumulative_sizes = accumulate(
        (sizes[subset] for subset in shares), lambda acc, size: f"{acc} + {size}"
    )
    order_stats = compute_order_statistics(
        hashes, [f"{size} - 1" for size in cumulative_sizes]
    )
    count, _, thresholds = order_stats.get(0, OrderStatistics(0, 0, []))
    return Split(
        seed,
        dict(zip(shares, thresholds)),
        compute_split_sizes(count, shares),
        list(held_out),
    )


def _split_hash_expr(seed: int) -> str:
    return ticket(seed, "split", "bigint(ilce_kod)")
