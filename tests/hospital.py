"""Small medical record datasets for tests. All patients, values and texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardsignal.config import DEFAULT_STUDY as STUDY
from wardsignal.config import HOUR_MS, STILL_OPEN_MS
from wardsignal.functions.clock import instant_ms
from wardsignal.sources.schemas import SCHEMAS

START_MS = instant_ms("2016:7:30")
OPEN_MS = STILL_OPEN_MS + 1
PULSE = STUDY.vitals["pulse"]
WITHDRAWN = {"result_status_cd": "31"}


def hours_to_epoch_ms(hours: float | None) -> int | None:
    """Convert an offset in hours from ``START_MS`` to epoch milliseconds."""
    return None if hours is None else START_MS + round(hours * HOUR_MS)


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


class HospitalBuilder:
    """Build test rows, valid and eligible by default, and write them as source tables."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.rows: dict[str, list[dict]] = {table: [] for table in SCHEMAS}

    def add(self, table: str, **columns: object) -> dict:
        self.rows[table].append(columns)
        return columns

    def stay(self, stay_id: str, hours: float | None = 100, **columns: object) -> dict:
        self.add(
            "person",
            person_id=f"p{stay_id}",
            name_first=f"Name {stay_id}",
            birth_dt_tm=0,
        )
        defaults = {
            "person_id": f"p{stay_id}",
            "reg_dt_tm": hours_to_epoch_ms(0),
            "encntr_complete_dt_tm": hours_to_epoch_ms(999),
        }
        return self.add(
            "encounter", **_make_stay_state(stay_id, 0, hours) | defaults | columns
        )

    def past_state(
        self,
        stay_id: str,
        arrive_hour: float | None,
        depart_hour: float,
        **columns: object,
    ) -> dict:
        defaults = {"encntr_loc_hist_id": self._next_id("encntr_loc_hist")}
        defaults |= {"location_status_cd": "1", "transfer_reason_cd": "1"}
        return self.add(
            "encntr_loc_hist",
            **_make_stay_state(stay_id, arrive_hour, depart_hour) | defaults | columns,
        )

    def event(
        self,
        stay_id: str | None,
        code: str,
        hours: float | None,
        value: object = None,
        **columns,
    ) -> dict:
        row_id = self._next_id("clinical_event")
        row = {
            "clinical_event_id": row_id,
            "event_id": f"e{row_id}",
            "encntr_id": stay_id,
            "person_id": f"p{stay_id}",
            "event_cd": code,
            "event_class_cd": "1",
            "result_val": None if value is None else str(value),
            "result_status_cd": "1",
            "event_end_dt_tm": hours_to_epoch_ms(hours),
            "performed_dt_tm": hours_to_epoch_ms(hours),
            "valid_from_dt_tm": hours_to_epoch_ms(hours),
            "valid_until_dt_tm": OPEN_MS,
        }
        return self.add("clinical_event", **row | columns)

    def call(self, stay_id: str | None, hours: float | None, **columns: object) -> dict:
        return self.event(stay_id, STUDY.call_code, hours, **columns)

    def reason(self, stay_id: str, hours: float | None, text: str | None) -> dict:
        return self.event(stay_id, STUDY.reason_code, hours, event_tag=text)

    def dose(self, stay_id: str, hours: float | None, drug: str | None) -> dict:
        dose_columns = {"event_class_cd": STUDY.dose_class, "event_title_text": drug}
        return self.event(stay_id, "2", hours, **dose_columns)

    def drug(self, drug: str, *categories: str) -> None:
        for category in categories:
            self.add(
                "mltm_category_drug_xref",
                drug_identifier=drug,
                multum_category_id=category,
            )

    def order(self, stay_id: str | None, hours: float | None, drug: str) -> dict:
        row = {"order_id": self._next_id("med_orders"), "encntr_id": stay_id}
        return self.add(
            "med_orders",
            **row,
            cki=f"CATALOG!{drug}",
            orig_order_dt_tm=hours_to_epoch_ms(hours),
        )

    def codes(self, *codes: str) -> None:
        for code in codes:
            self.add(
                "code_value",
                code_value=code,
                display=f"<{code}>",
                description=f"Code {code}",
            )

    def write(self) -> str:
        for table, rows in self.rows.items():
            write_rows(table, rows, self.folder / f"{table}.parquet")
        return str(self.folder)

    def _next_id(self, table: str) -> str:
        return str(len(self.rows[table]) + 1)


def add_duplicate_row(
    hospital: HospitalBuilder, row: dict, table: str = "clinical_event"
) -> dict:
    return hospital.add(table, **row)


def add_check_ins(
    hospital: HospitalBuilder, stay_id: str, *hours: float | None
) -> None:
    hospital.add("tracking_item", tracking_id=stay_id, encntr_id=stay_id)
    for hour in hours:
        hospital.add(
            "tracking_checkin",
            tracking_id=stay_id,
            checkin_dt_tm=hours_to_epoch_ms(hour),
        )


def _make_stay_state(
    stay_id: str, arrive_hour: float | None, depart_hour: float | None
) -> dict:
    shared_columns = set(SCHEMAS["encounter"].names) & set(
        SCHEMAS["encntr_loc_hist"].names
    )
    return {
        column: "1" for column in sorted(shared_columns) if column.endswith("_cd")
    } | {
        "encntr_id": stay_id,
        "arrive_dt_tm": hours_to_epoch_ms(arrive_hour),
        "depart_dt_tm": hours_to_epoch_ms(depart_hour),
        "loc_facility_cd": STUDY.main_facility,
        "encntr_type_class_cd": STUDY.inpatient_class,
        "active_ind": "1",
        "end_effective_dt_tm": OPEN_MS,
    }


# Deliberately malformed result values and reason texts.
_RESULT_VALUES = [
    " 88 ",
    "+72",
    "064",
    "37.",
    ".5",
    "80",
    "80.0",
    "0",
    "-0",
    "-5",
    "36.85",
    "0.0000004",
]
_RESULT_VALUES += [
    "",
    " ",
    ".",
    "NaN",
    "Infinity",
    "12d",
    "1e2",
    "36,8",
    "７２",
    "80\n",
    "\t80",
    "Yes",
]
_REASON_TEXTS = [
    "",
    " ",
    "NA",
    "b",
    "a",
    "A",
    "Other:",
    "other: ",
    'Other: "x, y" other: z',
    "mother",
]
_REASON_TEXTS += [
    '"Low BP,, low bp ,"',
    "Staff concern for patient, Fell",
    "staff concern",
    "É\r\nè\\",
]


def build_edge_case_hospital(folder: Path, seed: int = 1) -> HospitalBuilder:
    """Generate random records with ties, boundary values, nulls, duplicates and one skewed stay."""
    rng = random.Random(seed)
    hospital = HospitalBuilder(folder)
    _add_lookup_tables(hospital, rng)
    stay_ids = [str(number) for number in range(80, 140)]
    for stay_id in stay_ids:
        _add_stay(hospital, rng, stay_id)
    for stay_id in [*stay_ids, "unknown"]:
        _add_chart_events(hospital, rng, stay_id, calls=rng.choice([0, 0, 0, 1, 2, 4]))
    _inject_dirty_data(hospital, rng)
    hospital.stay("crowded")
    _add_chart_events(hospital, rng, "crowded", calls=150)
    return hospital


def _random_hour(rng: random.Random) -> float:
    return rng.randrange(-3, 62) + rng.choice(
        [0, 0, 0, 0, 0.5, 1 / HOUR_MS, -1 / HOUR_MS]
    )


def _add_lookup_tables(hospital: HospitalBuilder, rng: random.Random) -> None:
    hospital.codes(
        "1", "2", STUDY.inpatient_class, STUDY.inches_code, PULSE, *STUDY.facilities
    )
    hospital.add(
        "code_value", code_value="3", display="<2>", description='Shares "a name",\n'
    )
    hospital.add("code_value", code_value=STUDY.unset_code)
    categories = [c for group in STUDY.drug_groups.values() for c in group[:2]] + [
        "82",
        "999",
    ]
    for category in categories[1:]:
        hospital.add(
            "mltm_drug_categories", multum_category_id=category, category_name=category
        )
    for i in range(12):
        hospital.drug(f"d{i}", *rng.sample(categories, i % 4))
        name = rng.choice(["NALOXONE", "x-naloxone y", "nal oxone", None])
        synonym_key = {"drug_synonym_id": str(i)}
        hospital.add(
            "mltm_drug_name",
            **synonym_key,
            drug_name=name,
            is_obsolete=rng.choice("FFFfT"),
        )
        for drug in rng.sample(range(12), i % 3):
            hospital.add("mltm_drug_id", **synonym_key, drug_identifier=f"d{drug}")


def _add_stay(hospital: HospitalBuilder, rng: random.Random, stay_id: str) -> None:
    hours = rng.choice(
        [-2, 0, 6, 12, 26, 26 + 1 / HOUR_MS, 36, 38, 40, 40, 50, 64, 80, 118]
    )
    hospital.stay(
        stay_id,
        hours,
        loc_facility_cd=rng.choice(
            [STUDY.main_facility] * 8 + [*STUDY.satellite_facilities]
        ),
        admit_type_cd=rng.choice("1111112220"),
        encntr_type_class_cd=rng.choice([STUDY.inpatient_class] * 12 + ["2"]),
        encntr_complete_dt_tm=rng.choice(
            [hours_to_epoch_ms(200)] * 20 + [STILL_OPEN_MS, OPEN_MS]
        ),
    )
    hospital.rows["person"][-1].update(
        birth_dt_tm=rng.choice(
            [
                -1,
                -1_000_000_000_001,
                0,
                instant_ms("1997:1:1") - 1,
                hours_to_epoch_ms(0),
            ]
        ),
        sex_cd=rng.choice([STUDY.female_code, "1"]),
        race_cd=rng.choice("01239"),
    )
    for i in range(rng.randrange(3)):
        tracking_key = {"tracking_id": f"{stay_id}-{i}"}
        hospital.add("tracking_item", **tracking_key, encntr_id=stay_id)
        for _ in range(rng.randrange(3)):
            hospital.add(
                "tracking_checkin",
                **tracking_key,
                checkin_dt_tm=hours_to_epoch_ms(rng.choice([-2, 0, 1.5])),
            )
    for _ in range(rng.randrange(7)):
        transfer_columns = (
            "location_cd",
            "med_service_cd",
            "alt_lvl_care_cd",
            "loc_bed_cd",
        )
        codes = {column: rng.choice("1111112222330009") for column in transfer_columns}
        expiry_ms = rng.choice([OPEN_MS] * 10 + [STUDY.as_of_ms])
        arrive_hour = rng.choice([None, 0, 5, 5, 20])
        hospital.past_state(
            stay_id,
            arrive_hour,
            _random_hour(rng),
            **codes,
            end_effective_dt_tm=expiry_ms,
        )


def _add_chart_events(
    hospital: HospitalBuilder, rng: random.Random, stay_id: str, calls: int
) -> None:
    for _ in range(calls):
        hours = _random_hour(rng)
        hospital.call(
            stay_id, hours, event_tag=rng.choice(_REASON_TEXTS), event_title_text="Call"
        )
        for _ in range(rng.randrange(4)):
            hospital.reason(stay_id, hours, rng.choice(_REASON_TEXTS))
    for _ in range(25 if calls > 4 else rng.choice([0, 25, 25, 25, 25])):
        hours = _random_hour(rng)
        for code in rng.choices(
            [*STUDY.measures.values(), *STUDY.modeled_vitals.values()], k=12
        ):
            value = (
                rng.choice(_RESULT_VALUES)
                if rng.random() < 0.3
                else rng.randrange(300, 1900) / 10
            )
            hospital.event(stay_id, code, hours, value).update(
                performed_dt_tm=hours_to_epoch_ms(
                    hours + rng.choice([0, 0, 0, 0.0001, -9])
                ),
                result_units_cd=rng.choice([STUDY.inches_code, "1", "9"]),
            )
    for rule in rng.sample(list(STUDY.history_rules.values()), 4):
        if STUDY.call_code not in rule.codes:
            answer = rng.choice([*rule.values, "yes", "No"])
            hospital.event(stay_id, rng.choice(rule.codes), _random_hour(rng), answer)
    for _ in range(rng.randrange(30)):
        hospital.dose(
            stay_id, _random_hour(rng), rng.choice(["Drug A", "drug a", "Drug B", None])
        )
        hospital.order(
            stay_id, _random_hour(rng), rng.choice("dddddD") + str(rng.randrange(13))
        )


def _inject_dirty_data(hospital: HospitalBuilder, rng: random.Random) -> None:
    """Randomly withdraw or supersede events, set values to null and duplicate rows."""
    events = hospital.rows["clinical_event"]
    invalidations = [
        {"valid_until_dt_tm": until}
        for until in (
            STILL_OPEN_MS,
            hours_to_epoch_ms(10),
            hours_to_epoch_ms(48),
            hours_to_epoch_ms(70),
        )
    ]
    invalidations += [
        {"result_status_cd": "31"},
        {"event_class_cd": STUDY.withdrawn_class},
    ]
    for event in rng.sample(events, len(events) // 8):
        event.update(rng.choice(invalidations), event_id=rng.choice(events)["event_id"])
    for table in (
        "clinical_event",
        "encounter",
        "person",
        "med_orders",
        "encntr_loc_hist",
    ):
        rows = hospital.rows[table]
        for row in rng.sample(rows, len(rows) // 4):
            row[rng.choice(SCHEMAS[table].names[1:])] = None
    for stay, column in zip(
        hospital.rows["encounter"], ["arrive_dt_tm", "depart_dt_tm"] * 3
    ):
        stay[column] = None
    for table in (
        "clinical_event",
        "med_orders",
        "encntr_loc_hist",
        "tracking_checkin",
    ):
        rows = hospital.rows[table]
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
