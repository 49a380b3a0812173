"""Parameter values for the built-in queries, chosen for a snapshot taken in early November 2024."""

import datetime as dt

from skyledger.functions.calendar import Period

AS_OF = dt.date(2024, 11, 1)
LAST_HISTORY_DATE = dt.date(2024, 10, 31)

LANDING_PERIOD = Period.ending(dt.date(2024, 11, 7), days=30)
RELOAD_PERIOD = Period.ending(AS_OF, days=7)
AUDITED_PERIOD = Period(dt.date(2024, 10, 1), LANDING_PERIOD.end)
FRESHNESS_DATE = dt.date(2024, 11, 22)
RETENTION_TIME = dt.datetime(2024, 11, 8)

DASHBOARD_PERIOD = Period(dt.date(2022, 10, 1), LAST_HISTORY_DATE)
INDICATOR_PERIOD = Period.ending(LAST_HISTORY_DATE, days=30)
HOURLY_PERIOD = Period.ending(LAST_HISTORY_DATE, days=90)
SEASON = "Autumn"
FOCUSED_WEATHER = "Mostly bright"

MODEL_CUTOFF = dt.date(2024, 10, 15)
ALERTS_SINCE = dt.date(2024, 1, 1)
# A replayed micro-batch spans months of readings, whereas a live one spans only a day or two.
REPLAY_PERIOD_DAYS = 32

DEGREE_DAY_BASE = 18
EXPORTED_CITY = "ostrevin"
REPORT_PARAMS = {
    "temperature_trend": {"as_of": AS_OF},
    "precipitation_monthly": {"as_of": AS_OF},
    "calendar_heatmap": {"as_of": AS_OF},
    "city_comparison": {
        "as_of": AS_OF,
        "cities": ("velmora", "ostrevin", "calvessa", "tirnovale"),
    },
    "weather_frequency": {"as_of": AS_OF},
    "temperature_anomalies": {"as_of": AS_OF},
    "hourly_detail": {
        "city": "velmora",
        "start_date": dt.date(2024, 1, 1),
        "end_date": LAST_HISTORY_DATE,
    },
    "extreme_events": {},
    "wind_distribution": {"as_of": AS_OF},
    "full_export": {"city": "velmora", "year": 2024},
}
