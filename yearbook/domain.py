"""Warehouse domain constants. Stored labels are in Portuguese, matching analysts' terminology."""

from __future__ import annotations

from pyspark.sql import Column

from yearbook.functions import ColumnOrName
from yearbook.functions.measures import bucketize

# The grain of the panel.
COUNTRY_YEAR = ["country", "year"]

UNKNOWN_CONTINENT = "desconhecido"

# Conflict levels (low, medium, high) and the minimum annual deaths for medium and high.
CONFLICT_LEVELS = ("Baixo", "Médio", "Alto")
LOW_CONFLICT = CONFLICT_LEVELS[0]
MEDIUM_CONFLICT_DEATHS = 100
HIGH_CONFLICT_DEATHS = 1000

# Maps each count column of the religion source to its class. The order matches the source and
# determines religion dimension IDs and tie-breaking. Columns ending in '_all' are family totals.
RELIGION_CLASSES = {
    "christianity_protestant": "Cristão",
    "christianity_romancatholic": "Cristão",
    "christianity_easternorthodox": "Cristão",
    "christianity_anglican": "Cristão",
    "christianity_other": "Cristão",
    "christianity_all": "Cristão",
    "judaism_orthodox": "Judaico",
    "judaism_conservative": "Judaico",
    "judaism_reform": "Judaico",
    "judaism_other": "Judaico",
    "judaism_all": "Judaico",
    "islam_sunni": "Muçulmano",
    "islam_shia": "Muçulmano",
    "islam_ibadhi": "Muçulmano",
    "islam_nationofislam": "Muçulmano",
    "islam_alawite": "Muçulmano",
    "islam_ahmadiyya": "Muçulmano",
    "islam_other": "Muçulmano",
    "islam_all": "Muçulmano",
    "buddhism_mahayana": "Budista",
    "buddhism_theravada": "Budista",
    "buddhism_other": "Budista",
    "buddhism_all": "Budista",
    "zoroastrianism_all": "Outros",
    "hinduism_all": "Hindu",
    "sikhism_all": "Outros",
    "shinto_all": "Tradicionais",
    "bahai_all": "Outros",
    "taoism_all": "Tradicionais",
    "jainism_all": "Tradicionais",
    "confucianism_all": "Tradicionais",
    "syncretism_all": "Outros",
    "animism_all": "Tradicionais",
    "noreligion_all": "Secular/Não Religioso",
    "otherreligion_all": "Outros",
}
RELIGIONS = list(RELIGION_CLASSES)
RELIGION_FAMILY_TOTALS = [
    religion for religion in RELIGIONS if religion.endswith("_all")
]
UNREPORTED_RELIGION = "nao_informado"
UNREPORTED_RELIGION_CLASS = "Não Informado"

ALL_SEXES = "All"
ALL_AGES = "Age_all"
UNKNOWN_AGE = "Age_unknown"
# Standard population weight for each age band in the mortality feed.
STANDARD_POPULATION = {
    "Age00_04": 0.09,
    "Age05_14": 0.17,
    "Age15_34": 0.32,
    "Age35_54": 0.25,
    "Age55_74": 0.14,
    "Age75_over": 0.03,
}
AGE_BANDS = list(STANDARD_POPULATION)


def conflict_level(total_deaths: ColumnOrName) -> Column:
    """Map annual deaths to a conflict level. A null death count is classified as high."""
    bounds = (MEDIUM_CONFLICT_DEATHS, HIGH_CONFLICT_DEATHS)
    return bucketize(
        total_deaths, bounds, CONFLICT_LEVELS, null_label=CONFLICT_LEVELS[-1]
    )
