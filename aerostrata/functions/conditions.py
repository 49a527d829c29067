"""Classify observations into six weather flags and the six-digit weather type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Keywords in the present or recent weather columns that set each flag.
FLAG_WORDS = {
    "rain": ("rain",),
    "snow": ("snow",),
    "thunderstorm": ("thunderstorm",),
    "drizzle": ("drizzle",),
    "fog_mist": ("fog", "mist"),
}
# The flags in the order of their digits in ``weather_type_dk``.
FLAGS = ("cold", *FLAG_WORDS)
CLEAR_WEATHER = "0" * len(FLAGS)

# Default for files that specify no station. The airport directory lists it under its ICAO code.
DEFAULT_STATION = "LNK"
DEFAULT_STATION_ICAO = "KLNK"


def normalize_station_code(code_col: str = "icao_code") -> Column:
    """Normalize a station code to the form used in the airport directory."""
    return expr(
        f"IF({code_col} = '{DEFAULT_STATION}', '{DEFAULT_STATION_ICAO}', {code_col})"
    )


def weather_flags() -> dict[str, Column]:
    """Return the 0/1 flag columns for a raw observation. Keywords match as substrings, ignoring ASCII case."""
    conditions = {"cold": "t_air_temperature < 0"}
    for flag, keywords in FLAG_WORDS.items():
        pattern = "(?i)" + "|".join(keywords)
        conditions[flag] = (
            f"ww_present RLIKE '{pattern}' OR ww_recent RLIKE '{pattern}'"
        )
    return {
        flag: expr(f"IF({condition}, 1S, 0S)") for flag, condition in conditions.items()
    }


def has_flag(flag: str, weather_type_col: str = "weather_type_dk") -> Column:
    """Check whether the flag's digit is set in a weather type."""
    return expr(f"substring({weather_type_col}, {FLAGS.index(flag) + 1}, 1) = '1'")


def is_bad_weather(weather_type_col: str = "weather_type_dk") -> Column:
    """Check whether any flag other than cold is set in a weather type."""
    return expr(f"contains(substring({weather_type_col}, 2), '1')")
