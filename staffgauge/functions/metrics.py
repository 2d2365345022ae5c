"""Regression metrics as expressions that support partial aggregation before the shuffle."""


def error_metrics(*names: str, observed: str, predicted: str) -> dict[str, str]:
    """Build aggregates for any of ``num_samples``, ``mae``, ``mse``, ``rmse``, ``r2`` and ``mape``.

    R² compares the MSE with the variance of the observations, so it can be negative; it is 0
    when they are all equal. MAPE excludes zero-valued observations and is 0 if none remain.
    """
    error = f"({observed} - {predicted})"
    mse = f"avg({error} * {error})"
    r2 = f"1 - try_divide({mse}, var_pop({observed}))"
    metrics = {
        "num_samples": f"count({error})",
        "mae": f"avg(abs({error}))",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "r2": f"if(min({observed}) = max({observed}), 0D, {r2})",
        "mape": f"coalesce(100 * avg(abs(try_divide({error}, {observed}))), 0D)",
    }
    return {name: metrics[name] for name in names or metrics}


def headcount_metrics(*names: str) -> dict[str, str]:
    """Return :func:`error_metrics` for the ``headcount`` and ``prediction`` columns."""
    return error_metrics(*names, observed="headcount", predicted="prediction")
