"""Helpers for renaming and dropping columns when header casing is inconsistent."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns case-insensitively, even in a case-sensitive session. Ignore missing ones."""
    names_to_drop = {name.lower() for name in names}
    return df.drop(*(name for name in df.columns if name.lower() in names_to_drop))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns case-insensitively, even in a case-sensitive session. Ignore missing ones."""
    rename_map = {old.lower(): new for old, new in new_names.items()}
    return df.toDF(*(rename_map.get(name.lower(), name) for name in df.columns))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*map(str.lower, df.columns))
