"""The codes and time limits that define a study. Override them to support another hospital."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

HOUR_MS = 3_600_000

# The source system marks open stays and current rows with a sentinel end time above this value.
STILL_OPEN_MS = 4_000_000_000_000


@dataclass(frozen=True)
class ChartRule:
    """Matches chart rows by event code and, if ``values`` is given, by their exact result."""

    codes: tuple[str, ...]
    values: tuple[str, ...] = ()


# Event codes of the vital signs that the model uses.
MODELED_VITALS = {
    "dbp": "703516",
    "sbp": "703501",
    "map": "703306",
    "temp": "703558",
    "spo2": "3623994",
    "rr": "703540",
    "pulse": "703511",
}

# Event codes of the vital signs that are charted too rarely to be modeled.
SPARSE_VITALS = {"hr": "2700541", "gcs": "703565", "co2": "4690633"}

# Event codes of the other measurements reported alongside the vitals.
OTHER_MEASURES = {
    "o2_flow": "703569",
    "height": "2700653",
    "weight": "4674677",
    "sedation": "4686698",
}

# Event codes of the treatments whose prevalence is reported.
TREATMENTS = {
    "on_iv": "679984",
    "bu_nal": "2797130",
    "buprenorphine": "2797129",
    "naloxone": "2798305",
    "dialysis": "186470117",
}

# Event codes and result values that set each history flag.
HISTORY_RULES = {
    "obese": ChartRule(("49810672",), ("Yes",)),
    "smoker": ChartRule(
        ("75144985",),
        (
            "Heavy tobacco smoker",
            "Light tobacco smoker",
            "Current every day smoker",
            "Current some day smoker",
            "Smoker, current status unknown",
        ),
    ),
    "prev_rrt": ChartRule(("54411998",)),
    "on_iv": ChartRule(("679984",)),
    "bu_nal": ChartRule(("2797129", "2797130", "2798305")),
    "dialysis": ChartRule(("186470117",)),
}

# Drug category ids that make up each drug group.
DRUG_GROUPS = {
    "anticoagulants": ("261", "262", "283", "285"),
    "narcotics": ("60",),
    "narc_ans": ("191",),
    "antipsychotics": ("77", "210", "251", "341"),
    "chemo": ("20", "21", "22", "23", "24", "25", "26"),
}

MEDICATION_FORMS = ("count", "flag")
OBESITY_FORMS = ("charted", "bmi")


@dataclass(frozen=True)
class Study:
    """Configuration for row filtering and feature extraction.

    ``medications`` chooses between orders counted inside the window ("count") and a flag for any
    earlier order ("flag"). ``obesity`` chooses between the charted value and body mass index.
    ``as_of_ms`` replaces the current time, so that results do not depend on when a job runs.
    """

    main_facility: str = "633867"
    satellite_facilities: tuple[str, ...] = ("4382264", "4382273")
    inpatient_class: str = "391"
    unset_code: str = "0"
    withdrawn_statuses: tuple[str, ...] = ("31", "36")
    withdrawn_class: str = "654645"
    dose_class: str = "232"
    call_code: str = "54411998"
    reason_code: str = "54408578"
    female_code: str = "362"
    inches_code: str = "267"
    other_reading_codes: tuple[str, ...] = ("703960",)

    modeled_vitals: Mapping[str, str] = field(default_factory=MODELED_VITALS.copy)
    sparse_vitals: Mapping[str, str] = field(default_factory=SPARSE_VITALS.copy)
    other_measures: Mapping[str, str] = field(default_factory=OTHER_MEASURES.copy)
    treatments: Mapping[str, str] = field(default_factory=TREATMENTS.copy)
    history_rules: Mapping[str, ChartRule] = field(default_factory=HISTORY_RULES.copy)
    drug_groups: Mapping[str, tuple[str, ...]] = field(default_factory=DRUG_GROUPS.copy)

    lookback_h: int = 13
    gap_h: int = 1
    control_min_stay_h: int = 26
    scoring_window_h: int = 12
    scoring_windows: int = 3
    medications: str = "count"
    obesity: str = "charted"
    as_of_ms: int = 1_472_688_000_000  # 2016-09-01 00:00 UTC

    def __post_init__(self) -> None:
        if not 0 <= self.gap_h < self.lookback_h:
            raise ValueError("gap_h must be at least 0 and below lookback_h")
        if self.scoring_window_h < 1 or self.scoring_windows < 1:
            raise ValueError("scoring needs at least one window of at least one hour")
        if self.medications not in MEDICATION_FORMS:
            raise ValueError(f"medications must be one of {MEDICATION_FORMS}")
        if self.obesity not in OBESITY_FORMS:
            raise ValueError(f"obesity must be one of {OBESITY_FORMS}")

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Any]) -> Study:
        """Build a study from parsed JSON, using defaults for omitted settings."""
        settings = _lists_to_tuples(overrides)
        if "history_rules" in settings:
            rules = settings["history_rules"]
            settings["history_rules"] = {
                name: ChartRule(**rule) for name, rule in rules.items()
            }
        return cls(**settings)

    @property
    def facilities(self) -> tuple[str, ...]:
        return (self.main_facility, *self.satellite_facilities)

    @property
    def vitals(self) -> dict[str, str]:
        return {**self.modeled_vitals, **self.sparse_vitals}

    @property
    def measures(self) -> dict[str, str]:
        return {**self.vitals, **self.other_measures}

    @property
    def training_window_ms(self) -> int:
        return (self.lookback_h - self.gap_h) * HOUR_MS

    @property
    def scoring_window_ms(self) -> int:
        return self.scoring_window_h * HOUR_MS

    @property
    def scoring_min_stay_h(self) -> int:
        return self.scoring_window_h * self.scoring_windows

    @property
    def modeled_vital_columns(self) -> list[str]:
        return vital_columns(*self.modeled_vitals)

    @property
    def vital_columns(self) -> list[str]:
        return vital_columns(*self.vitals)

    @property
    def model_features(self) -> list[str]:
        """The model's feature columns, in the order used by every table."""
        return [
            "age",
            "is_male",
            *self.history_rules,
            *self.modeled_vital_columns,
            *self.drug_groups,
        ]

    @property
    def all_features(self) -> list[str]:
        return [*self.model_features, *vital_columns(*self.sparse_vitals)]


def vital_columns(*vitals: str) -> list[str]:
    """Return the mean and latest-value feature column names for each vital."""
    return [f"{vital}_{suffix}" for vital in vitals for suffix in ("mean", "recent")]


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(value) if isinstance(value, list) else value


DEFAULT_STUDY = Study()
