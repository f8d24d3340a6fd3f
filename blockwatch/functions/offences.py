"""Offence-code dictionary and its decoding expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# FBI offence codes of the police exports: (code, category, violence class).
# Matching is exact; any other code, or none, is uncategorized and nonviolent.
OFFENCES = (
    ("01A", "homicide", "violent"),
    ("01B", "manslaughter", "violent"),
    ("02", "sexual_assault", "violent"),
    ("03", "robbery", "violent"),
    ("04A", "aggravated_assault", "violent"),
    ("04B", "aggravated_battery", "violent"),
    ("05", "burglary", "nonviolent"),
    ("06", "theft", "nonviolent"),
    ("07", "car_theft", "nonviolent"),
    ("08A", "simple_assault", "violent"),
    ("08B", "simple_battery", "violent"),
    ("10", "forgery", "nonviolent"),
    ("11", "fraud", "nonviolent"),
    ("12", "embezzlement", "nonviolent"),
    ("13", "stolen_property", "nonviolent"),
    ("14", "vandalism", "nonviolent"),
    ("15", "weapon_violation", "violent"),
    ("16", "prostitution", "nonviolent"),
    ("17", "sex_abuse", "nonviolent"),
    ("18", "drug_abuse", "nonviolent"),
    ("24", "disorderly_conduct", "nonviolent"),
)
UNCATEGORIZED = "uncategorized"
NONVIOLENT = "nonviolent"
VIOLENT = "violent"
CLASSES = (VIOLENT, NONVIOLENT)

OFFENCE_CODES = tuple(code for code, _, _ in OFFENCES)


def _offence_map() -> Column:
    pairs = []
    for code, category, violence in OFFENCES:
        pairs.append(F.lit(code))
        pairs.append(F.struct(F.lit(category).alias("category"), F.lit(violence).alias("violent")))
    return F.create_map(*pairs)


def decode_offence(code: Column) -> Column:
    """Struct ``<category, violent>`` for an offence code; exact, case-sensitive."""
    default = F.struct(F.lit(UNCATEGORIZED).alias("category"), F.lit(NONVIOLENT).alias("violent"))
    return F.coalesce(F.try_element_at(_offence_map(), code), default)


def is_known_code(code: Column) -> Column:
    """True when the code is one of the dictionary's codes (null stays false)."""
    return F.coalesce(code.isin(*OFFENCE_CODES), F.lit(False))
