"""Log levels, app event classes and sensor names in log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted log level names, most to least severe.  'SEVER' is an accepted
# spelling of SEVERE written by the app.
LOG_LEVELS = ["OFF", "SHOUT", "SEVERE", "WARNING", "INFO", "CONFIG", "FINE",
              "FINER", "FINEST"]
SEVERE_ALIAS = "SEVER"

# App event classes, tested on the raw log line in this order; the first
# matching regular expression (case-sensitive, unanchored) wins.
EVENT_CLASSES = [
    ("vibration", "VibrationTrigger, INFO, vibration:"),
    ("connection_loss", "disconnected from"),
    ("exercise", "saturation added: [1-9]"),
    ("fgbg", "FBGB"),
    ("vibration_level_change", "put: HiveKey.vibrationTriggerLevel"),
]

# Name of a sensor as the app logs it, e.g. FT3A9.
SENSOR_NAME_PATTERN = "FT[A-F0-9]{3}"

# Marker of a lost sensor connection in a log line.
DISCONNECT_MARKER = "disconnected from"
# Marker of a new sensor connection; lines with the one above don't count.
CONNECT_MARKER = "connected to"

# Entry that sets the level at which the app vibrates.
TRIGGER_LEVEL_PATTERN = r"put: HiveKey\.vibrationTriggerLevel -> ([0-9]+)"


# Levels of entries that report a problem.
PROBLEM_LEVELS = ["WARNING", "SEVERE", "SHOUT"]


def message_template(message: Column) -> Column:
    """A message without what varies: stack trace, sensor names and numbers.

    Stack traces hold a backslash and an n for each line break.
    """
    first_line = F.substring_index(message, "\\n", 1)
    named = F.regexp_replace(first_line, SENSOR_NAME_PATTERN, "<sensor>")
    return F.trim(F.regexp_replace(named, "[0-9]+", "#"))


def normalize_level(name: Column) -> Column:
    """Level name (exact case) -> accepted level, null when not accepted."""
    return (F.when(name == SEVERE_ALIAS, F.lit("SEVERE"))
            .when(name.isin(LOG_LEVELS), name))


def event_class(line: Column) -> Column:
    """First matching app event class of a raw log line, else null."""
    expr = None
    for name, pattern in EVENT_CLASSES:
        cond = line.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def sensor_after(message: Column, marker: str) -> Column:
    """First sensor name after the first ``marker`` in a message, else null."""
    return first_sensor_name(F.regexp_extract(message, f"(?s){marker}(.*)$", 1))


def first_sensor_name(text: Column) -> Column:
    """First sensor name in a text, null when there is none."""
    found = F.regexp_extract(text, SENSOR_NAME_PATTERN, 0)
    return F.when(found != "", found)
