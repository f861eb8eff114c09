"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.timecols import col_of

# Leading or trailing Unicode white space (tabs, CR, LF, no-break and wide spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(text) -> Column:
    """Remove leading and trailing Unicode white space; inner text is unchanged.

    Spark's ``trim`` only removes the space character, which leaves the tabs and
    CR/LF that log lines end with.
    """
    return F.regexp_replace(col_of(text), _EDGE_SPACE, "")


#: Longer words are taken for values, not for wording.
LONGEST_WORD = 64


def message_pattern(message) -> Column:
    """A log message with each word that holds a digit, or is very long, replaced by ``<*>``; words joined by single spaces."""
    words = F.filter(F.split(col_of(message), r"(?U)\s+"), lambda word: word != "")
    value = lambda word: word.rlike("[0-9]") | (F.length(word) > LONGEST_WORD)
    return F.array_join(F.transform(words, lambda word: F.when(value(word), "<*>").otherwise(word)), " ")
