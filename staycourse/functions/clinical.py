"""SQL predicates and feature expressions over patient, treatment and visit columns."""

from staycourse import domain
from staycourse.functions.sql import case_when, flag, literal, lookup, is_in

IS_CLOSED = f"NOT ({is_in('outcome', domain.OPEN_OUTCOMES)})"
IS_DROPOUT = f"outcome = {literal(domain.DROPOUT_OUTCOME)}"
IS_SUCCESS = is_in("outcome", domain.SUCCESS_OUTCOMES)
HAS_SERIOUS_SIDE_EFFECTS = is_in("side_effects", ("Moderate", "Severe"))
CLASS_NAME = f"IF({domain.LABEL} = 1, 'Dropout', 'Completer')"

RISK_CONDITIONS = {
    "far_from_clinic": f"distance_km > {domain.FAR_KM}",
    "very_far": f"distance_km > {domain.VERY_FAR_KM}",
    "hiv_positive": "hiv_status = 'Positive'",
    "hiv_and_far": f"hiv_status = 'Positive' AND distance_km > {domain.FAR_KM}",
    "heavy_alcohol": "alcohol_use = 'Heavy'",
    "current_smoker": "smoking = 'Current'",
    "unemployed": "employment_status = 'Unemployed'",
    "no_education": is_in("education_level", ("No Formal", "None")),
    "mdr_xdr": is_in("drug_resistance", ("MDR", "XDR")),
}

_PENALTY = lookup("dot_method", domain.DOSING_PENALTY, domain.DEFAULT_DOSING_PENALTY)
_FACTOR = lookup("supporter", domain.SUPPORTER_FACTOR, domain.DEFAULT_SUPPORTER_FACTOR)
_SUPPORTER_POINTS = lookup("supporter", domain.SUPPORTER_POINTS, 0)

# Features available at enrollment. Training data and new enrollment forms share these definitions.
ENROLLMENT_FEATURES = {
    "age_group": case_when(
        {
            f"age BETWEEN {low} AND {high}": group
            for group, (low, high) in domain.AGE_GROUPS.items()
        }
    ),
    **{name: flag(condition) for name, condition in RISK_CONDITIONS.items()},
    "expected_months": lookup("regimen", domain.REGIMEN_MONTHS, domain.STANDARD_MONTHS),
    "accessibility_score": f"rint(double(distance_km) * {_PENALTY} * {_FACTOR} * 100) / 100",
    "support_score": f"{_SUPPORTER_POINTS} + IF(dot_method = 'In-person', {domain.IN_PERSON_POINTS}, 0)",
}

# Columns derived from a treatment course's dates or outcome. Used in reports, never as model features.
COURSE_FEATURES = {
    domain.LABEL: flag(IS_DROPOUT),
    "days_on_treatment": "coalesce(datediff(end_date, start_date), 0)",
    "start_year": "year(start_date)",
    "start_quarter": "quarter(start_date)",
}


def coalesce_unknown(column: str) -> str:
    return f"coalesce({column}, {literal(domain.UNKNOWN)})"
