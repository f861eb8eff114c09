"""Text expressions that treat only the ASCII letters and white space."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\v\f\r"


def lower_ascii(text: str | Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    text = F.col(text) if isinstance(text, str) else text
    # Spark's lower() is much faster and does the same where all letters are ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
