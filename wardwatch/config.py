"""Fixed clinical constants: feature order, valid ranges, disease names and bands.

These are the values the rules are defined with; operators take them as
defaults so that a deployment can override them per call.
"""

from __future__ import annotations

# Model feature order; scoring and training both use exactly this order.
VITALS: tuple[str, ...] = ("hr", "o2sat", "temp", "sbp", "map", "dbp", "resp", "wbc", "lactate")

# Inclusive valid range of each vital, in VITALS order.
VALID_RANGES: dict[str, tuple[float, float]] = {
    "hr": (20.0, 300.0),
    "o2sat": (50.0, 100.0),
    "temp": (25.0, 45.0),
    "sbp": (40.0, 300.0),
    "map": (20.0, 200.0),
    "dbp": (20.0, 200.0),
    "resp": (4.0, 60.0),
    "wbc": (0.5, 500.0),
    "lactate": (0.1, 30.0),
}

# Disease display names and the wide risk column that holds each one.
DISEASES: tuple[tuple[str, str], ...] = (
    ("Sepsis", "sepsis_risk"),
    ("Heart Failure", "heart_failure_risk"),
    ("Kidney Failure", "kidney_failure_risk"),
    ("Pneumonia", "pneumonia_risk"),
)
DISEASE_NAMES: tuple[str, ...] = tuple(name for name, _ in DISEASES)
RISK_COLUMNS: tuple[str, ...] = tuple(col for _, col in DISEASES)

# A case is a risk strictly above this percentage.
CASE_THRESHOLD = 80.0

# Wards that every tenant's ward-risk report lists even without cases.
DEFAULT_WARDS: tuple[str, ...] = ("Ward A", "Ward B", "ICU", "General Ward")
DEFAULT_WARD = "General Ward"
UNKNOWN_WARD = "Unknown Location"

# Alert roles and the name used when the staff roster has no row for a role.
ROLE_FALLBACKS: dict[str, str] = {
    "icu_team": "ICU Team",
    "doctor_on_call": "Doctor",
    "nurse_station": "Nurse Station",
}

# Sepsis treatment protocol per risk band: colour and ordered actions.
TREATMENT_PROTOCOLS: dict[str, tuple[str, tuple[str, ...]]] = {
    "LOW": ("Green", ("Continue routine monitoring.", "Check vital signs every 4 hours.")),
    "MODERATE": (
        "Yellow",
        ("Increase monitoring frequency.", "Perform infection screening.", "Check white blood cell count."),
    ),
    "HIGH": (
        "Orange",
        (
            "Start IV antibiotics.",
            "Monitor lactate levels.",
            "Administer fluid resuscitation.",
            "Notify attending physician.",
        ),
    ),
    "CRITICAL": (
        "Red",
        (
            "Immediate ICU intervention.",
            "Broad-spectrum IV antibiotics.",
            "Aggressive fluid therapy.",
            "Continuous vital monitoring.",
        ),
    ),
}

# Seconds an unacknowledged smart alert waits before it escalates.
ESCALATION_SECONDS = 120

# Default times of the surveillance jobs (UTC).
DEFAULT_AS_OF = "2026-03-29 00:00:00"
DEFAULT_TODAY = "2026-03-28"
DEFAULT_FIRST_DAY = "2026-03-02"
