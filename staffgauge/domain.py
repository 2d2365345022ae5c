"""Domain definitions shared by all jobs: districts, professions, features and statuses."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

# A district is identified by its province code and its district code.
DISTRICT_KEYS = ["il_kod", "ilce_kod"]
# Key order for grouping and joins. Spark sorts fastest with the higher-cardinality key first.
JOIN_KEYS = ["ilce_kod", "il_kod"]
NAME_COLUMNS = ["il_adi", "ilce_adi"]

YEARS = (2020, 2021, 2022, 2023, 2024)
SEED = 42

# Stored status codes, keyed in STATUSES by the English names used for count columns.
BALANCED = "dengede"
DEFICIT = "norm_eksigi"
SURPLUS = "norm_fazlasi"
UNCLEAR = "belirsiz"
STATUSES = {
    "balanced": BALANCED,
    "deficit": DEFICIT,
    "surplus": SURPLUS,
    "unclear": UNCLEAR,
}

# Model names used in estimate logs and result files, in tie-break order.
LOGGED_MODELS = ("mlp", "resnet", "attention")

# Holdout strategies: entire provinces, or a random sample of districts.
HOLDOUT_METHODS = ("province_based", "holdout")

# Default provinces excluded from training by the province-based holdout.
HELD_OUT_PROVINCES = (
    "Avşelova",
    "Büzrant",
    "Çelvant",
    "Çelvura",
    "Doğvilya",
    "Ersülüne",
    "Gömrığa",
    "İlvekent",
    "Kışvomar",
    "Şovreşir",
)

# All features used by at least one profession, in column order.
FEATURES = (
    "area",
    "central_flag",
    "population",
    "population_density",
    *(f"livestock_{year}" for year in YEARS[1:]),
    "livestock_mean",
    "livestock_per_population",
    "livestock_per_area",
    *(f"farmland_{year}" for year in YEARS),
    "farmland_mean",
    "farmland_trend",
    "farmland_per_area",
    *(f"production_{year}" for year in YEARS[1:]),
    "production_mean",
    "inspections",
    "inspections_per_population",
    "inspections_per_livestock",
    "work_count",
    "work_duration",
    "work_per_population",
    "work_per_livestock",
    "work_per_area",
    "work_per_farmland",
    "work_per_production",
    "staff_age",
    "staff_efficiency",
)

# District-level features shared by all professions.
COMMON_FEATURES = tuple(
    f for f in FEATURES if not f.startswith(("production_", "work_", "staff_"))
)

# Features that leak the target (headcount) because they are 0 for districts with no staff.
LEAKAGE_FEATURES = ("staff_age", "staff_efficiency")

# Feature groups used to explain a norm, in tie-break order.
FEATURE_GROUPS = (
    *("geography", "population", "livestock", "farmland"),
    *("production", "inspections", "work", "staff"),
)


def group_of(feature: str) -> str:
    """Return a feature's group by name prefix. Area and central flag fall back to geography."""
    return next(
        (group for group in FEATURE_GROUPS if feature.startswith(group)), "geography"
    )


def _features_without(*prefixes: str) -> tuple[str, ...]:
    return tuple(feature for feature in FEATURES if not feature.startswith(prefixes))


@dataclass(frozen=True)
class Profession:
    """A profession's display label, staff register column mapping and model features."""

    label: str
    staff_columns: dict[str, str]
    features: tuple[str, ...]


STAFF_MEASURES = ("headcount", "staff_age", "staff_efficiency")

PROFESSIONS = {
    "veteriner": Profession(
        label="Veteriner Hekim",
        staff_columns={
            "headcount": "veteriner_hekim",
            "staff_age": "veteriner_hekim_yas_ortalam",
            "staff_efficiency": "veteriner_hekim_yas_verimi",
        },
        features=_features_without(
            "production_",
            "work_per_farmland",
            "work_per_production",
            "staff_efficiency",
        ),
    ),
    "gida": Profession(
        label="Gıda Mühendisi",
        staff_columns={
            "headcount": "gida_muhendisi",
            "staff_age": "gida_muhendisi_yas_ortalam",
            "staff_efficiency": "gida_muhendisi_verimi",
        },
        features=_features_without("work_per_farmland"),
    ),
    "ziraat": Profession(
        label="Ziraat Mühendisi",
        staff_columns={
            "headcount": "ziraat_muhendisi",
            "staff_age": "ziraat_muhendisi_yas_ortalam",
            "staff_efficiency": "ziraat_muhendisi_yas_verimi",
        },
        features=_features_without("staff_efficiency"),
    ),
}

ALL_PROFESSIONS = tuple(PROFESSIONS)
STAFF_COLUMNS = tuple(
    c for spec in PROFESSIONS.values() for c in spec.staff_columns.values()
)


def select_features(
    professions: Collection[str] = ALL_PROFESSIONS, strict: bool = False
) -> dict[str, list[str]]:
    """Return each profession's features, excluding those that leak the target if ``strict``."""
    validate_choices("profession", professions, PROFESSIONS)
    excluded = LEAKAGE_FEATURES if strict else ()
    return {
        p: [f for f in PROFESSIONS[p].features if f not in excluded]
        for p in professions
    }


def validate_choices(
    label: str, names: Iterable[str], choices: Collection[str]
) -> None:
    """Raise a ``ValueError`` that lists the choices if any of ``names`` isn't among them."""
    for name in names:
        if name not in choices:
            raise ValueError(
                f"Unknown {label} {name!r}; choose from {', '.join(choices)}"
            )


def validate_range(label: str, value: int, min_value: int, max_value: int) -> None:
    """Raise a ``ValueError`` if ``value`` is outside the inclusive range."""
    if not min_value <= value <= max_value:
        raise ValueError(
            f"{label} must lie between {min_value} and {max_value}, not {value}"
        )
