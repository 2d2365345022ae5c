"""Expressions that derive staffing norms, statuses and report labels from predictions."""

from staffgauge.domain import BALANCED, DEFICIT, PROFESSIONS, STATUSES, SURPLUS, UNCLEAR
from staffgauge.functions.expressions import map_labels

# Report display strings: short labels, full descriptions and placeholders for unknown values.
STATUS_LABELS = {
    BALANCED: "Dengede",
    DEFICIT: "Eksik",
    SURPLUS: "Fazla",
    UNCLEAR: "Belirsiz",
}
STATUS_DESCRIPTIONS = {
    BALANCED: "Personel sayısı ideal seviyede",
    DEFICIT: "Personel eksikliği var",
    SURPLUS: "Personel fazlalığı var",
    UNCLEAR: "Durum belirsiz",
}
UNKNOWN_STATUS = "Bilinmeyen durum"
UNKNOWN_NAME = "Bilinmiyor"

# Minimum R² for each band. Lower or null values are rated poor.
R2_BANDS = {"excellent": 0.9, "good": 0.7, "moderate": 0.5}


def rounded_norm(prediction: str, minimum: int = 1) -> str:
    """Round a prediction to a whole headcount (half to even), with a lower bound of ``minimum``."""
    return f"if({prediction} IS NULL, NULL, greatest(rint({prediction}), {minimum}D))"


def relative_status(headcount: str, prediction: str, tolerance: float = 0.2) -> str:
    """Classify staffing by the gap relative to the unrounded prediction, clamped to at least 1."""
    difference = f"({headcount} - {prediction})"
    return f"""CASE
        WHEN {difference} IS NULL THEN '{UNCLEAR}'
        WHEN abs({difference}) / greatest({prediction}, 1D) < {tolerance}D THEN '{BALANCED}'
        WHEN {difference} > 0 THEN '{SURPLUS}'
        ELSE '{DEFICIT}'
    END"""


def absolute_status(difference: str, tolerance: float = 0.5) -> str:
    """Classify staffing by headcount gap. Gaps within ``tolerance`` (inclusive) are balanced."""
    return f"""CASE
        WHEN {difference} IS NULL THEN '{UNCLEAR}'
        WHEN {difference} > {tolerance}D THEN '{SURPLUS}'
        WHEN {difference} < -{tolerance}D THEN '{DEFICIT}'
        ELSE '{BALANCED}'
    END"""


def assessment(
    headcount: str = "headcount", prediction: str = "prediction"
) -> dict[str, str]:
    """Build ``norm``, ``gap`` and ``status`` columns. A positive gap means staff above the norm."""
    norm = rounded_norm(prediction)
    return {
        "norm": norm,
        "gap": f"{headcount} - {norm}",
        "status": relative_status(headcount, prediction),
    }


def status_counts(*names: str, status: str = "status") -> dict[str, str]:
    """Build count aggregates for the named statuses, defaulting to all four."""
    return {
        name: f"count_if({status} = '{STATUSES[name]}')" for name in names or STATUSES
    }


def r2_band(r2: str) -> str:
    """Bucket ``r2`` into a goodness-of-fit band."""
    cases = " ".join(
        f"WHEN {r2} >= {min_r2}D THEN '{band}'" for band, min_r2 in R2_BANDS.items()
    )
    return f"CASE {cases} ELSE 'poor' END"


def status_label(status: str) -> str:
    """Map a status code to its short display label."""
    return map_labels(status, STATUS_LABELS, STATUS_LABELS[UNCLEAR])


def status_description(status: str) -> str:
    """Map a status code to its full description."""
    return map_labels(status, STATUS_DESCRIPTIONS, UNKNOWN_STATUS)


def profession_label(profession: str) -> str:
    """Map a profession code to its job title."""
    return map_labels(
        profession, {name: spec.label for name, spec in PROFESSIONS.items()}
    )


def display_name(name: str) -> str:
    """Return the place name, or a placeholder if it is null or empty."""
    return f"coalesce(nullif({name}, ''), '{UNKNOWN_NAME}')"
