"""Declared schemas of the input tables and the shared column vocabularies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Screening rules and recency features are evaluated as of this date unless a
# caller passes another one.
DEFAULT_AS_OF = dt.date(2024, 2, 1)

LABEL_ELIGIBLE = "Eligible"
LABEL_TEMPORARY = "Temporairement Non-eligible"
LABEL_PERMANENT = "Definitivement Non-eligible"
# Class order of every probability vector: permanent, eligible, temporary.
CLASS_ORDER = [LABEL_PERMANENT, LABEL_ELIGIBLE, LABEL_TEMPORARY]

# The ten "total" (chronic or body-art) reason flags, in form order.
TOTAL_FLAGS = [
    "total_ineligible_transfusion_history",
    "total_ineligible_hiv_hbs_hcv",
    "total_ineligible_surgery",
    "total_ineligible_sickle_cell",
    "total_ineligible_diabetes",
    "total_ineligible_hypertension",
    "total_ineligible_asthma",
    "total_ineligible_heart_disease",
    "total_ineligible_tattoo",
    "total_ineligible_scarification",
]
# The five reasons that apply to women only.
FEMALE_FLAGS = [
    "female_ineligible_menstrual",
    "female_ineligible_breastfeeding",
    "female_ineligible_postpartum",
    "female_ineligible_miscarriage",
    "female_ineligible_pregnant",
]
# The four temporary reasons recorded by the screening staff.
TEMPORARY_FLAGS = [
    "ineligible_antibiotics",
    "ineligible_low_hemoglobin",
    "ineligible_recent_donation",
    "ineligible_recent_sti",
]
# All nineteen recorded reason flags, in the order of the candidate table.
REASON_FLAGS = TEMPORARY_FLAGS + FEMALE_FLAGS + TOTAL_FLAGS
# The seventeen answer flags used as model features.
FEATURE_FLAGS = TOTAL_FLAGS + FEMALE_FLAGS + ["ineligible_antibiotics", "ineligible_recent_sti"]

_S, _D, _L, _I, _F, _DT, _TS, _B = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                                     T.DoubleType(), T.DateType(), T.TimestampNTZType(),
                                     T.BooleanType())


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CANDIDATE_FIELDS = [
    ("candidate_id", _L), ("form_fill_date", _DT), ("birth_date", _DT), ("age", _I),
    ("education_level", _S), ("gender", _S), ("height", _D), ("weight", _D),
    ("marital_status", _S), ("profession", _S), ("residence_district", _S),
    ("residence_neighborhood", _S), ("nationality", _S), ("religion", _S),
    ("has_donated_before", _S), ("last_donation_date", _DT), ("hemoglobin_level", _D),
    ("eligibility", _S), ("ineligible_antibiotics", _S), ("ineligible_low_hemoglobin", _S),
    ("ineligible_recent_donation", _S), ("ineligible_recent_sti", _S),
    ("last_menstrual_date", _DT), ("female_ineligible_menstrual", _S),
    ("female_ineligible_breastfeeding", _S), ("female_ineligible_postpartum", _S),
    ("female_ineligible_miscarriage", _S), ("female_ineligible_pregnant", _S),
    ("other_reasons", _S), ("submission_status", _S),
] + [(name, _S) for name in TOTAL_FLAGS] + [("other_total_ineligible_reasons", _S)]

SCREENINGS = _struct(CANDIDATE_FIELDS)
CLEAN_CANDIDATE_COLUMNS = [name for name, _ in CANDIDATE_FIELDS] + ["is_eligible"]

DONATIONS = _struct([
    ("donation_id", _L), ("donor_id", _L), ("entry_time", _S), ("gender", _S), ("age", _D),
    ("donation_type", _S), ("blood_group", _S), ("phenotype", _S),
])

SCREENING_REQUESTS = _struct([
    ("request_id", _L), ("sent_at", _TS), ("received_at", _TS), ("body", _S),
])

REGISTRATION_CONDITIONS = [
    "transfusion_history", "hiv_hbs_hcv", "recent_surgery", "sickle_cell", "diabetes",
    "hypertension", "asthma", "heart_disease", "recent_tattoo", "scarification",
]
REGISTRATIONS = _struct([
    ("registration_id", _L), ("submitted_at", _TS), ("received_at", _TS), ("firstname", _S),
    ("name", _S), ("birth_date", _DT), ("gender", _S), ("weight", _I), ("height", _I),
    ("education", _S), ("marital_status", _S), ("profession", _S), ("nationality", _S),
    ("district", _S), ("quater", _S), ("religion", _S), ("previous_donation", _S),
    ("last_donation_date", _DT),
] + [(c, _B) for c in REGISTRATION_CONDITIONS] + [
    ("last_menstrual_date", _DT), ("pregnant", _B), ("breastfeeding", _B),
    ("recent_childbirth", _B), ("miscarriage", _B), ("other_medical_reasons", _S),
    ("comments", _S),
])

DONATION_ENTRIES = _struct([
    ("entry_id", _L), ("submitted_at", _TS), ("received_at", _TS), ("donor_code", _S),
    ("donation_date", _DT), ("birth_date", _DT), ("gender", _S), ("donation_type", _S),
    ("hemoglobin", _D), ("under_antibiotics", _B), ("recent_sti", _B), ("blood_group", _S),
    ("phenotype", _S), ("notes", _S),
])

CAMPAIGN_STATS = _struct([
    ("stat_id", _L), ("report_date", _DT), ("channel", _S), ("campaign_name", _S),
    ("impressions", _L), ("conversions", _L), ("cost", _D),
])

PROFESSION_GROUPS = _struct([("profession", _S), ("profession_group", _S), ("list_position", _I)])

LEXICON = _struct([("token", _S), ("valence", _D)])

BOUNDARIES = T.StructType([
    T.StructField("feature_index", _I, True),
    T.StructField("properties", _struct([("shapeName", _S), ("shapeLevel", _S)]), True),
    T.StructField("geometry", _struct([("type", _S), ("coordinates", _S)]), True),
])

UPLOADS = _struct([("upload_id", _L), ("uploaded_at", _TS), ("file_name", _S), ("content", T.BinaryType())])

UPLOAD_HEADERS = _struct([("header_no", _L), ("kind", _S), ("header", _S), ("column_name", _S)])

TABLE_SCHEMAS = {
    "screenings": SCREENINGS,
    "donations": DONATIONS,
    "screening_requests": SCREENING_REQUESTS,
    "registrations": REGISTRATIONS,
    "donation_entries": DONATION_ENTRIES,
    "campaign_stats": CAMPAIGN_STATS,
    "profession_groups": PROFESSION_GROUPS,
    "lexicon": LEXICON,
    "boundaries": BOUNDARIES,
    "uploads": UPLOADS,
    "upload_headers": UPLOAD_HEADERS,
}
