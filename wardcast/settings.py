"""Domain constants shared by the jobs.

Every job takes these as parameters with these values as defaults, so a caller can move a
cutoff or rename a segment without touching the code.
"""

from __future__ import annotations

import datetime as dt

# Run date of the nightly forecast job and the moment scores are stamped with.
AS_OF = dt.date(2026, 4, 15)
NOW = dt.datetime(2026, 4, 15, 4, 45, 0)

# Specialty retired from the emergency room, and the day the change took effect.
RETIRED_SPECIALTY = "Cardiologia"
CHANGE_DATE = dt.date(2026, 1, 21)

# Respiratory outbreak window flagged in the features (inclusive), and the wider zoom window
# used when measuring its impact.
OUTBREAK_START = dt.date(2023, 12, 15)
OUTBREAK_END = dt.date(2024, 4, 15)
OUTBREAK_ZOOM_START = dt.date(2023, 12, 1)
OUTBREAK_ZOOM_END = dt.date(2024, 5, 31)

# Years for which holidays are generated: the series' years padded by one on each side.
HOLIDAY_FIRST_YEAR = 2022
HOLIDAY_LAST_YEAR = 2027

# First day weather is fetched for when a location has no archive yet; forecast days ahead.
WEATHER_FIRST_DAY = dt.date(2023, 6, 1)
WEATHER_AHEAD_DAYS = 10

# Chronological split cutoffs (train end, validation end).
VOLUME_V1_CUTOFFS = (dt.date(2025, 12, 31), dt.date(2026, 2, 28))
VOLUME_V2_CUTOFFS = (dt.date(2026, 3, 20), dt.date(2026, 4, 3))
REVENUE_START = dt.date(2024, 1, 1)  # first day of the revenue models' training period
REVENUE_CUTOFFS = (dt.date(2026, 1, 20), dt.date(2026, 2, 20))

# Encounter types that are modelled, mapped to segment codes (compared exactly as stored).
SEGMENTS = {
    "Internado": "inpatient",
    "Pronto socorro": "er",
    "Atendimento Ambulatorial": "outpatient",
    "Externo": "external",
}

# The fourteen revenue groups of a billed item.
REVENUE_GROUPS = [
    "materiais", "medicamentos", "procedimentos", "diarias", "taxas", "honorarios",
    "laboratorio", "radiologia", "sadt", "opme", "gases", "dietas", "pacotes", "extras",
]

# Care units that mark intensive care (prefix), surgery and haemodynamics items.
ICU_PREFIX = "UTI"
SURGERY_UNIT = "Centro Cirúrgico"
HEMODYNAMICS_UNIT = "Hemodinâmica"

# Weather payload arrays and the measure names they become, in feature order.
WEATHER_ARRAYS = [
    ("temperature_2m_max", "temp_max"),
    ("temperature_2m_min", "temp_min"),
    ("temperature_2m_mean", "temp_mean"),
    ("precipitation_sum", "precip_mm"),
    ("rain_sum", "rain_mm"),
    ("precipitation_hours", "rain_hours"),
    ("relative_humidity_2m_mean", "humidity_mean"),
]
# Wind has two spellings across service versions; the newer one wins.
WIND_ARRAYS = ("wind_speed_10m_max", "windspeed_10m_max")
WEATHER_MEASURES = [name for _, name in WEATHER_ARRAYS] + ["wind_max"]

# English weekday names; index 0 is Monday.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Volume model features in model order (second version; the first lacks the step flag).
CALENDAR_FEATURES = [
    "year", "month", "day_of_month", "weekday", "day_of_year", "iso_week", "quarter",
    "is_monday", "is_weekend", "is_first_half_month",
    "weekday_sin", "weekday_cos", "month_sin", "month_cos",
]
HOLIDAY_FEATURES = ["is_holiday", "is_holiday_eve", "is_after_holiday"]
HISTORY_FEATURES = ["lag_1d", "lag_2d", "lag_7d", "lag_14d", "past_mean_7d", "past_mean_28d", "past_std_7d"]
VOLUME_FEATURES_V2 = (
    CALENDAR_FEATURES + HOLIDAY_FEATURES + ["flag_outbreak", "flag_specialty_retired"]
    + WEATHER_MEASURES + HISTORY_FEATURES
)
VOLUME_FEATURES_V1 = [c for c in VOLUME_FEATURES_V2 if c != "flag_specialty_retired"]
REVENUE_SHARED_FEATURES = CALENDAR_FEATURES + HOLIDAY_FEATURES + ["flag_specialty_retired"] + WEATHER_MEASURES

# Per-segment revenue history features: measure -> (lags, past-mean sizes), in days.
REVENUE_SEGMENT_SPECS = {
    "inpatient": {
        "total": ([1, 7], [7]),
        "icu_amount": ([1, 7, 14], [7, 14]),
        "icu_encounters": ([1, 7], [7]),
        "surgery_amount": ([1, 7], [7]),
        "hemodynamics_amount": ([7], [7]),
    },
    "er": {"total": ([1, 2, 7, 14, 21], [7, 14, 28]), "encounters": ([1, 7], [7])},
    "outpatient": {"total": ([7, 14], [7]), "encounters": ([7], [])},
    "external": {"total": ([1, 7, 14], [7])},
}
# Segments modelled on log1p(total), and those trained on days with revenue only.
LOG_SEGMENTS = {"inpatient", "er", "outpatient"}
ACTIVE_DAY_SEGMENTS = {"outpatient"}
