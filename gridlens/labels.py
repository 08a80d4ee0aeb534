"""Labels and calendar defaults of the electricity series.

The API sends Spanish labels with accents; they are kept exactly as sent and
compared ignoring case where a report says so.
"""

from __future__ import annotations

import datetime as _dt

# The six generation sources counted as renewable.
RENEWABLE_SOURCES = (
    "Eólica",
    "Hidráulica",
    "Solar térmica",
    "Solar fotovoltaica",
    "Otras renovables",
    "Residuos renovables",
)

# The pre-summed daily generation series, stored but left out of source sums.
GENERATION_TOTAL = "Generación total"

# Cross-border flow labels: exports are negative, imports positive, and the
# balance is their sum.
FLOW_EXPORT = "Exportación"
FLOW_IMPORT = "Importación"
FLOW_BALANCE = "saldo"

# Price series compared by the tariff spread report.
SERIES_PVPC = "PVPC"
SERIES_SPOT = "Spot"

# Country whose imports the exchange headlines single out.
FOCUS_IMPORT_COUNTRY = "Francia"

# Datasets fetched from the API, in load order, with their request window
# (calendar year for daily series, calendar month for prices).
DATASETS = ("generation", "demand", "emissions", "prices", "exchanges")
WINDOW_UNIT = {
    "generation": "year",
    "demand": "year",
    "emissions": "year",
    "prices": "month",
    "exchanges": "year",
}

# Month column names of the price matrices, January first.
MONTH_COLUMNS = ("jan", "feb", "mar", "apr", "may", "jun",
                 "jul", "aug", "sep", "oct", "nov", "dec")

# Time-of-day bands of the band price report: name and first hour, half-open
# up to the next band's first hour.
PRICE_BANDS = (
    ("h00_07", 0),
    ("h08_09", 8),
    ("h10_13", 10),
    ("h14_17", 14),
    ("h18_21", 18),
    ("h22_23", 22),
)

# Reporting calendar of the published figures: the as-of day of the data,
# the first day fetched when a table is empty, the base year, the price
# crisis year and the first year of the recent consumption mean.
AS_OF = _dt.date(2026, 3, 31)
EPOCH = _dt.date(2014, 1, 1)
BASE_YEAR = 2014
CRISIS_YEAR = 2022
RECENT_SINCE_YEAR = 2022
BACKFILL_START = _dt.date(2024, 1, 1)
LOAD_TIME = "06:00:00"
# Days, the as-of day included, that the daily run asks for again each time.
REFRESH_DAYS = 7
# The past day whose end state the restore job rebuilds.
RESTORE_DAY = _dt.date(2026, 3, 15)
