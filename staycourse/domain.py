"""Domain constants for the programme: outcomes, features, risk tiers and costs."""

from decimal import Decimal

SEED = 42
LABEL = "dropout_label"
SCORE = "risk_score"
UNKNOWN = "Unknown"

# Treatment outcomes. A course with an open or null outcome is not yet part of the cohort.
DROPOUT_OUTCOME = "Defaulted"
SUCCESS_OUTCOMES = ("Cured", "Treatment Completed")
OPEN_OUTCOMES = ("Still on Treatment", "Transferred Out")

# Programme targets and alert levels, in percent.
DROPOUT_TARGET_PCT = 15
SUCCESS_TARGET_PCT = 85
RED_ALERT_PCT = 18
ORANGE_ALERT_PCT = 14
LOW_ATTENDANCE_PCT = 70

EARLY_VISIT_MONTHS = 2
INTERRUPTION_MONTHS = 2
FAR_KM = 20
VERY_FAR_KM = 40

# Age groups with inclusive (min, max) bounds.
AGE_GROUPS = {
    "<25": (1, 25),
    "25-35": (26, 35),
    "35-50": (36, 50),
    "50-65": (51, 65),
    ">65": (66, 120),
}

# Planned treatment duration in months, with overrides for non-standard regimens.
STANDARD_MONTHS = 6
REGIMEN_MONTHS = {"HRZE/HRE": 8, "BPaL": 18, "BDQ/DLM/LZD": 24, "Other": 9}

# Distance multipliers for the accessibility score, by dosing method and supporter type.
DOSING_PENALTY = {"In-person": 1.0, "Video DOT": 1.3, "Self-administered": 1.7}
DEFAULT_DOSING_PENALTY = 1.5
SUPPORTER_FACTOR = {"CHW": 0.7, "Family": 0.85, "Clinic": 1.0, "None": 1.3}
DEFAULT_SUPPORTER_FACTOR = 1.0

# Points that make up the social support score.
SUPPORTER_POINTS = {"CHW": 3, "Family": 2, "Clinic": 1}
IN_PERSON_POINTS = 2

# Model features in vector order. All are known at enrollment: visits, labs and end dates
# would cause target leakage.
NUMERIC_FEATURES = (
    "age",
    "distance_km",
    "household_contacts",
    "expected_months",
    "accessibility_score",
)
BINARY_FEATURES = (
    "diabetes",
    "previous_tb",
    "hiv_positive",
    "far_from_clinic",
    "very_far",
    "hiv_and_far",
    "heavy_alcohol",
    "current_smoker",
    "unemployed",
    "no_education",
    "mdr_xdr",
)
CATEGORICAL_FEATURES = (
    "sex",
    "region",
    "education_level",
    "employment_status",
    "hiv_status",
    "alcohol_use",
    "smoking",
    "tb_type",
    "drug_resistance",
    "regimen",
    "supporter",
    "dot_method",
    "age_group",
)
ENCODED_FEATURES = tuple(f"{name}_enc" for name in CATEGORICAL_FEATURES)
MODEL_FEATURES = NUMERIC_FEATURES + BINARY_FEATURES + ENCODED_FEATURES

# Risk tier thresholds and the follow-up action for each tier.
HIGH_RISK_THRESHOLD = Decimal("0.7")
MEDIUM_RISK_THRESHOLD = Decimal("0.5")
TIER_ACTIONS = {
    "HIGH": "Immediate social worker contact",
    "MEDIUM": "Follow-up call within 1 week",
    "LOW": "Routine follow-up",
}

# Alert thresholds: the candidates evaluated for cost, the default without a tuned model, the one
# used for budget planning, and the score below which a completer counts as very low risk.
CANDIDATE_THRESHOLDS = tuple(
    Decimal(hundredths).scaleb(-2) for hundredths in range(10, 90, 5)
)
DEFAULT_THRESHOLD = Decimal("0.50")
PLANNING_THRESHOLD = Decimal("0.20")
VERY_LOW_RISK_THRESHOLD = Decimal("0.3")

# Dollar cost per false negative (missed dropout), false positive and true positive; a negative cost is a saving.
COST_FN = 5000
COST_FP = 50
COST_TP = -200
