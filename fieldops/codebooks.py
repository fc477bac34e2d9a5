"""Code lists of the two mobile forms: answer codes and the labels stored for them.

The codes and labels are the form's own vocabulary and must stay exactly as written here
(accents, spacing and the odd key spellings included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Department code -> label (collection form field `departement`).
DEPARTMENT_LABELS = {
    "dakar": "Dakar",
    "pikine": "Pikine",
    "guediawaye": "Guédiawaye",
    "rufisque": "Rufisque",
    "keur_massar": "Keur Massar",
}

# Department code -> payload key holding that department's commune answer.
COMMUNE_KEYS = {
    "dakar": "Communes_de_Dakar",
    "pikine": "Communes_de_Pikine",
    "guediawaye": "Communes_de_Gu_diawaye",
    "rufisque": "Communes_de_Rufisque",
    "keur_massar": "Communes_de_Keur_Massar",
}

# Collection mode code -> label.
MODE_LABELS = {
    "manuel": "Caisse polybenne 16 m³",
    "caisse_polybenne_m3": "Caisse polybenne 20 m³",
    "camion": "Camion BTP 16 m³",
    "camion_btp_16_m3": "Camion BTP 16 m³",
    "satellite": "Satellite",
    "tri": "Tricycle",
    "autre": "Autre",
}

# Transit-site state code -> label.
SITE_STATE_LABELS = {
    "normal": "Normal",
    "sature": "Saturé",
    "risque": "Risque",
}

# Problem type code -> label ("RAS" means nothing to report).
PROBLEM_LABELS = {
    "aucun": "RAS",
    "logistique": "Logistique",
    "securite": "Sécurité",
    "acces": "Accès difficile",
    "population": "Refus population",
    "epi": "EPI",
    "autre": "Autre",
}

# Delivery origin code -> label.
ORIGIN_LABELS = {
    "dakar": "Dakar",
    "guediawaye": "Guédiawaye",
    "pikine": "Pikine",
    "rufisque": "Rufisque",
    "keur_massar": "Keur Massar",
    "ctt": "CTT",
}

# Vehicle code -> label (multi-select; other codes are title-cased).
VEHICLE_LABELS = {
    "camion_20_m3": "Camion",
    "caisse_polybenne_20_m3": "Caisse polybenne",
}

# Declared capacity code -> label.
CAPACITY_LABELS = {
    "16m3": "16 m³",
    "20_m3": "20 m³",
    "25_m3": "25 m³",
}

# Fill level code -> label, listed from full to empty.
FILL_LABELS = {
    "plein": "Plein",
    "3_4_plein": "3/4 plein",
    "moiti__plein": "Moitié plein",
    "1_4_plein": "1/4 plein",
    "vide": "Vide",
}

# Fill level label -> loaded fraction, from full to empty.
FILL_COEFFICIENTS = {
    "Plein": 1.0,
    "3/4 plein": 0.75,
    "Moitié plein": 0.5,
    "1/4 plein": 0.25,
    "Vide": 0.0,
}

# Labels that count as a well-loaded truck (coefficient of at least 0.75).
WELL_LOADED_MIN = 0.75

SATURATED = "Saturé"
AT_RISK = "Risque"
NOTHING_TO_REPORT = "RAS"
SUPPORT_YES = "oui"

# Separator of multi-select labels in stored text.
SEP = " | "


def literal_map(mapping: dict) -> Column:
    """A literal MAP column, evaluated once per task and looked up in the JVM."""
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def fill_coefficient(label: Column) -> Column:
    """Loaded fraction of a fill label, null for labels outside the code list."""
    return F.try_element_at(literal_map(FILL_COEFFICIENTS), label)


def fill_order(label: Column) -> Column:
    """1 for a full truck through 5 for an empty one; null for unknown labels."""
    order = {label_: i + 1 for i, label_ in enumerate(FILL_COEFFICIENTS)}
    return F.try_element_at(literal_map(order), label).cast("int")
