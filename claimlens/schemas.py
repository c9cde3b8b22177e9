"""Declared schemas of the claim extracts, feeds and dictionaries.

Every reader in the package applies these at the read boundary, so a drifted
file is conformed once instead of leaking new types into the analyses.
Money is ``decimal(18,4)``; ids are strings except member ids, which are
``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S = T.StringType()
D = T.DateType()

MEDICAL_COST = _struct(
    ("claim_line_id", S),
    ("claim_id", S),
    ("eg_nid", S),
    ("person_id", T.LongType()),
    ("claim_status", S),
    ("benifit_amount", MONEY),
    ("total_paid_amount", MONEY),
    ("service_period_start_date", D),
    ("service_period_end_date", D),
    ("date_of_birth", D),
    ("gender_source_value", S),
    ("relationship_desc", S),
    ("pos_desc", S),
    ("admission_flag", S),
    ("surgical_flag", S),
    ("ingested_at", T.TimestampType()),
    ("service_year", T.IntegerType()),
)

MEDICAL_DIAGNOSIS = _struct(
    ("claim_line_id", S),
    ("claim_status", S),
    ("service_period_start_date", D),
    ("condition_1_level1_desc", S),
    ("condition_1_level2_desc", S),
    ("chronic_disease__1", S),
    ("trigger_level2_1", S),
    ("condition_1_source_value", S),
    ("condition_2_source_value", S),
    ("condition_3_source_value", S),
    ("condition_4_source_value", S),
)

MEDICAL_PROCEDURE = _struct(
    ("claim_line_id", S),
    ("claim_status", S),
    ("service_period_start_date", D),
    ("type_of_service", S),
)

MEDICAL_PROVIDER = _struct(
    ("claim_id", S),
    ("provider_name", S),
    ("provider_speciality_desc", S),
)

RX_DRUG_AND_COST = _struct(
    ("claim_id", S),
    ("eg_nid", S),
    ("person_id", T.LongType()),
    ("paid_amount", MONEY),
    ("total_paid_amount", MONEY),
    ("paid_date", D),
    ("fill_date", D),
    ("service_year", T.IntegerType()),
    ("ingested_at", T.TimestampType()),
)

RX_DIAGNOSIS = _struct(
    ("claim_id", S),
    ("claim_status", S),
    ("atc_level2_name", S),
)

RX_PROVIDER = _struct(
    ("claim_id", S),
    ("claim_status", S),
    ("prescriber_name", S),
)

ADHERENCE_FEED = _struct(
    ("person_id", T.LongType()),
    ("service_date", D),
    ("adherence_ratio", S),
)

CAREGAP_FEED = _struct(
    ("eg_nid", S),
    ("plan_year", S),
    ("member_unique_id", T.LongType()),
    ("member_gender", S),
    ("rule_id", S),
    ("flag", S),
    ("pcp_met", S),
    ("provider_met", S),
    ("admission_met", S),
)

ICD_DICTIONARY = _struct(
    ("code", S),
    ("desc", S),
    ("chronic_disease_1", S),
    ("group_name1", S),
    ("chronic_disease_2", S),
    ("group_name2", S),
    ("chronic_disease_3", S),
    ("group_name3", S),
    ("level1_desc", S),
    ("level2_desc", S),
)

TRIGGER_LOOKUP = _struct(
    ("codes", S),
    ("level1", S),
    ("level2", S),
)

CAREGAP_RULES = _struct(
    ("rule_id", S),
    ("measure", S),
    ("sub_measure", S),
    ("icd10_desc", S),
    ("individual_measures", S),
    ("url", S),
    ("chronic_disease", S),
    ("self_imposed_flag", S),
)

GUIDELINE_PAGES = _struct(
    ("doc_id", S),
    ("page", T.LongType()),
    ("text", S),
)

DOCUMENTS = _struct(
    ("doc_id", S),
    ("text", S),
)

TABLES: dict[str, T.StructType] = {
    "medical_cost": MEDICAL_COST,
    "medical_diagnosis": MEDICAL_DIAGNOSIS,
    "medical_procedure": MEDICAL_PROCEDURE,
    "medical_provider": MEDICAL_PROVIDER,
    "rx_drug_and_cost": RX_DRUG_AND_COST,
    "rx_diagnosis": RX_DIAGNOSIS,
    "rx_provider": RX_PROVIDER,
    "adherence_feed": ADHERENCE_FEED,
    "caregap_feed": CAREGAP_FEED,
    "icd_dictionary": ICD_DICTIONARY,
    "trigger_lookup": TRIGGER_LOOKUP,
    "caregap_rules": CAREGAP_RULES,
    "guideline_pages": GUIDELINE_PAGES,
}

# Claim files as delivered, one row per file with its bytes.
CLAIM_FILES = _struct(("file_path", S), ("content", T.BinaryType()))

# Cohort claims: the contract between the cohort builders and the spend analyses.
COHORT_CLAIMS = _struct(
    ("eg_nid", S),
    ("dimension", S),
    ("cohort_name", S),
    ("claim_date", D),
    ("claim_amount", MONEY),
)
