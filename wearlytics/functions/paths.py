"""Paths of the upload store: folder, kind, file name, user and begin time.

A data path is ``<folder>/<kind>/<file name>``.  An upload folder is named
``<yyyy-mm-dd>_<HH:MM:SS.f>_<brand>_<model>_<maj.min.patch-build>_<uuid>``
(the time may use ``_`` for ``:``, the model may contain ``_``); its last
36 characters are the user's uuid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored pattern of a valid upload folder name.
UPLOAD_FOLDER_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}_\d{2}[:_]\d{2}[:_]\d{2}\.\d+_[^_]+_.+_"
    r"\d+\.\d+\.\d+-\d+_[0-9a-f-]{36}$"
)

# Same shape with groups: date, time, brand, model, major, minor, patch,
# build, uuid.  The model group is greedy, so extra '_' land in the model.
UPLOAD_FOLDER_PARTS = (
    r"^(\d{4}-\d{2}-\d{2})_(\d{2}[:_]\d{2}[:_]\d{2}\.\d+)_([^_]+)_(.+)_"
    r"(\d+)\.(\d+)\.(\d+)-(\d+)_([0-9a-f-]{36})$"
)

UUID_LENGTH = 36


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_of(path: str | Column) -> Column:
    """Text before the first '/'."""
    return F.substring_index(_col(path), "/", 1)


def kind_of(path: str | Column) -> Column:
    """Second '/'-segment of a path (``points``, ``raw``, ``logs``, ...)."""
    return F.split_part(_col(path), F.lit("/"), F.lit(2))


def file_name_of(path: str | Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_upload_folder(folder: str | Column) -> Column:
    return _col(folder).rlike(UPLOAD_FOLDER_PATTERN)


def user_of_folder(folder: str | Column) -> Column:
    """The user's uuid: the last 36 characters of an upload folder name."""
    return F.substring(_col(folder), -UUID_LENGTH, UUID_LENGTH)


def user_of_path(path: str | Column) -> Column:
    """uuid of the path's upload folder, null when the folder is not valid."""
    folder = folder_of(path)
    return F.when(is_upload_folder(folder), user_of_folder(folder))


def begin_ms_of_name(file_name: str | Column) -> Column:
    """Begin time (epoch ms) written before the first '-' of a file name.

    0 when the name has no '-' or the prefix is not a whole number.
    """
    name = _col(file_name)
    prefix = F.substring_index(name, "-", 1)
    parsed = F.when(prefix.rlike(r"^[0-9]+$"), prefix.try_cast("bigint"))
    return F.when(name.contains("-"), F.coalesce(parsed, F.lit(0))) \
        .otherwise(F.lit(0)).cast("bigint")
