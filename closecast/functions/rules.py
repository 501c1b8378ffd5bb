"""Row classification using ordered rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none matches."""
    labels = (F.when(condition, label) for label, condition in rules.items())
    return F.coalesce(*labels, F.lit(otherwise))
