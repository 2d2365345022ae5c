"""Deterministic, hash-based random sampling.

Spark's ``rand`` depends on partitioning, so its values can change with a task retry or a different
cluster size. These expressions hash a seed together with the row's keys instead.
"""

from staffgauge.functions.expressions import literal

# An integer or SQL expression. Draws with different ids from the same row hash are independent.
DrawId = int | str


def ticket(seed: int, salt: str, *keys: str) -> str:
    """Return a seeded 64-bit row hash. It is collision-free for a single ``BIGINT`` key."""
    return f"xxhash64({seed}L, {literal(salt)}, {', '.join(keys)})"


def uniform(row_hash: str, draw_id: DrawId) -> str:
    """Sample uniformly from the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({row_hash}, {draw_id}), 12) + 0.5D) * {2.0**-52}D)"


def between(row_hash: str, draw_id: DrawId, low: float, high: float) -> str:
    """Sample uniformly between ``low`` and ``high``."""
    return f"({low}D + {high - low}D * {uniform(row_hash, draw_id)})"


def position(row_hash: str, draw_id: DrawId, count: str) -> str:
    """Sample an integer uniformly from 1 to ``count``, inclusive."""
    return f"(1 + pmod(xxhash64({row_hash}, {draw_id}), {count}))"


def normal(row_hash: str, draw_id: DrawId) -> str:
    """Sample from the standard normal distribution (Box and Muller, 1958)."""
    return f"(sqrt(-2 * ln({uniform(row_hash, draw_id)})) * {_random_cosine(row_hash, draw_id)})"


def symmetric_beta(row_hash: str, draw_id: DrawId, shape: float) -> str:
    """Sample from Beta(shape, shape) without rejection sampling.

    See Devroye, "Random variate generation in one line of code", 1996.
    """
    radius = f"sqrt(pow({uniform(row_hash, draw_id)}, {-1 / shape}D) - 1)"
    return f"((1 + sin(atan({radius} * {_random_cosine(row_hash, draw_id)}))) / 2)"


def _random_cosine(row_hash: str, draw_id: DrawId) -> str:
    """Return the cosine of a random angle, independent of :func:`uniform` for the same draw id."""
    return f"cos(pi() * {uniform(f'~{row_hash}', draw_id)})"
