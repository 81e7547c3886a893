"""Declared schemas of the twelve source tables.

Timestamps are epoch milliseconds in UTC. IDs and codes are strings, although they look numeric.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Location and level-of-care columns shared by a stay's current record and its history records.
_STATE_COLUMNS = """
    arrive_dt_tm depart_dt_tm active_ind active_status_cd beg_effective_dt_tm end_effective_dt_tm
    updt_cnt updt_dt_tm location_cd loc_facility_cd loc_building_cd loc_nurse_unit_cd loc_room_cd
    loc_bed_cd encntr_type_cd encntr_type_class_cd admit_type_cd med_service_cd program_service_cd
    service_category_cd specialty_unit_cd accommodation_cd accommodation_reason_cd
    accommodation_request_cd alt_lvl_care_cd alt_lvl_care_dt_tm alc_decomp_dt_tm alc_reason_cd
    isolation_cd security_access_cd
"""

_TABLE_COLUMNS = {
    "clinical_event": """
        clinical_event_id event_id encntr_id person_id event_cd event_class_cd event_tag
        event_title_text result_val result_status_cd result_units_cd result_time_units_cd
        catalog_cd event_end_dt_tm performed_dt_tm valid_from_dt_tm valid_until_dt_tm
    """,
    "encounter": f"""
        encntr_id person_id reg_dt_tm encntr_complete_dt_tm admit_src_cd reason_for_visit
        {_STATE_COLUMNS}
    """,
    "encntr_loc_hist": f"""
        encntr_loc_hist_id encntr_id location_status_cd transfer_reason_cd location_temp_ind
        chart_comment_ind comment_text transaction_dt_tm activity_dt_tm change_bit tracking_bit
        {_STATE_COLUMNS}
    """,
    "person": """
        person_id name_first birth_dt_tm sex_cd race_cd ethnic_grp_cd marital_type_cd deceased_cd
        deceased_dt_tm cause_of_death military_service_cd vet_military_status_cd
    """,
    "med_orders": "order_id encntr_id cki orig_order_dt_tm",
    "tracking_item": "tracking_id encntr_id",
    "tracking_checkin": "tracking_id checkin_dt_tm",
    "code_value": "code_value display description definition",
    "mltm_category_drug_xref": "drug_identifier multum_category_id",
    "mltm_drug_categories": "multum_category_id category_name",
    "mltm_drug_name": "drug_synonym_id drug_name is_obsolete",
    "mltm_drug_id": "drug_synonym_id drug_identifier",
}


def _build_struct_field(name: str) -> StructField:
    is_numeric = name.endswith("_dt_tm") or name == "updt_cnt"
    return StructField(name, LongType() if is_numeric else StringType())


SCHEMAS = {
    table_name: StructType([_build_struct_field(name) for name in column_names.split()])
    for table_name, column_names in _TABLE_COLUMNS.items()
}

# Maps each child table to its foreign key column and parent table.
FOREIGN_KEYS = {
    "clinical_event": ("encntr_id", "encounter"),
    "encounter": ("person_id", "person"),
    "encntr_loc_hist": ("encntr_id", "encounter"),
    "med_orders": ("encntr_id", "encounter"),
    "tracking_item": ("encntr_id", "encounter"),
    "tracking_checkin": ("tracking_id", "tracking_item"),
    "mltm_category_drug_xref": ("multum_category_id", "mltm_drug_categories"),
    "mltm_drug_id": ("drug_synonym_id", "mltm_drug_name"),
}

# Rows with the same values in these columns are duplicates.
PRIMARY_KEYS = {
    "clinical_event": ("clinical_event_id",),
    "encounter": ("encntr_id",),
    "encntr_loc_hist": ("encntr_loc_hist_id",),
    "person": ("person_id",),
    "med_orders": ("order_id",),
    "tracking_item": ("tracking_id",),
    "tracking_checkin": ("tracking_id", "checkin_dt_tm"),
    "code_value": ("code_value",),
    "mltm_category_drug_xref": ("drug_identifier", "multum_category_id"),
    "mltm_drug_categories": ("multum_category_id",),
    "mltm_drug_name": ("drug_synonym_id",),
    "mltm_drug_id": ("drug_synonym_id", "drug_identifier"),
}
