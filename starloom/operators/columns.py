"""Column naming."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame


def to_snake_case(name: str) -> str:
    """``CustomerID`` -> ``customer_id``, ``HTTPStatus`` -> ``http_status``.

    A capital begins a new word if a lower-case letter follows it, or if a lower-case letter
    or a digit comes before it.
    """
    words = ""
    for before, letter, after in zip(" " + name, name, name[1:] + " "):
        begins = letter in ascii_uppercase and (after in ascii_lowercase or before in ascii_lowercase + digits)
        words += f"_{letter}" if begins and words else letter
    return words.lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Renames every column in one projection; raises if two names collide."""
    names = [to_snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"snake-cased column names collide: {names}")
    return df.toDF(*names)
