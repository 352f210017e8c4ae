"""The two fixed lookup tables of the weather domain.

Both are small literal maps evaluated inside the JVM (``element_at`` on a map
literal), so a lookup is a codegen'd expression, never a join or a UDF.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather codes of the forecast API and their labels; any other code is Unknown.
CONDITION_LABELS: dict[int, str] = {
    0: "Clear",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Foggy",
    48: "Rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Light rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Light snow",
    73: "Moderate snow",
    75: "Heavy snow",
    77: "Snow grains",
    80: "Light rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Light snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}
UNKNOWN_LABEL = "Unknown"

# US census-style regions by state code; states not listed (DC, PR) have no region.
REGION_STATES: dict[str, list[str]] = {
    "Northeast": ["ME", "NH", "VT", "MA", "RI", "CT", "NY", "NJ", "PA"],
    "Midwest": ["OH", "IN", "IL", "MI", "WI", "MN", "IA", "MO", "ND", "SD", "NE", "KS"],
    "South": ["DE", "MD", "VA", "WV", "NC", "SC", "GA", "FL", "KY", "TN", "AL", "MS", "AR", "LA"],
    "Southwest": ["MT", "ID", "WY", "NV", "UT", "CO", "AZ", "NM", "OK", "TX"],
    "West": ["WA", "OR", "CA", "AK", "HI"],
}


def _map_literal(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def condition_label(code: Column | str) -> Column:
    """Label of a weather code, ``Unknown`` for codes outside the dictionary or NULL."""
    code = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(_map_literal(CONDITION_LABELS.items()), code),
                      F.lit(UNKNOWN_LABEL))


def region_of(state: Column | str, regions: dict[str, list[str]] | None = None) -> Column:
    """Region name of an exact state code, NULL when the state has no region."""
    state = F.col(state) if isinstance(state, str) else state
    regions = REGION_STATES if regions is None else regions
    pairs = [(s, region) for region, states in regions.items() for s in states]
    return F.try_element_at(_map_literal(pairs), state)


def change_message(current_code: Column, forecast_code: Column,
                   current_summary: Column, forecast_summary: Column) -> Column:
    """The forecast's change message: continue when codes are equal, else name both labels."""
    return (F.when(current_code == forecast_code, F.lit("Expect conditions to continue"))
            .otherwise(F.concat(F.lit("Expect weather to change - "), current_summary,
                                F.lit(" to "), forecast_summary)))


# Full state names as the geocoder reports them in admin1, by state code.
STATE_NAMES: dict[str, str] = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California",
    "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois",
    "IN": "Indiana", "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana",
    "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada",
    "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York",
    "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon",
    "PA": "Pennsylvania", "PR": "Puerto Rico", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont",
    "VA": "Virginia", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin",
    "WY": "Wyoming",
}


def state_name(state: Column | str) -> Column:
    """Full name of a state code, NULL for an unknown code."""
    state = F.col(state) if isinstance(state, str) else state
    return F.try_element_at(_map_literal(STATE_NAMES.items()), state)


def label_conditions(df, code_col: str = "weather_code", out_col: str = "summary"):
    """Add the condition label of ``code_col`` as ``out_col``."""
    return df.withColumn(out_col, condition_label(code_col))


def describe_change(df, current_code: str = "current_weather_code",
                    forecast_code: str = "forecast_weather_code",
                    current_summary: str = "current_summary",
                    forecast_summary: str = "forecast_summary", out_col: str = "message"):
    """Add the forecast's change message computed from its codes and labels."""
    return df.withColumn(out_col, change_message(F.col(current_code), F.col(forecast_code),
                                                 F.col(current_summary), F.col(forecast_summary)))
