"""Card-number masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Masked cards read "xxxx-xxxx-xxxx-" followed by the card's fourth dash group.
MASK_PREFIX = "xxxx-xxxx-xxxx-"
KEPT_GROUP = 4


def card_groups(card: Column) -> Column:
    """Dash-separated groups of a card number, trailing dashes ignored."""
    return F.split(F.regexp_replace(card, r"-+\z", ""), "-")


def mask_card(card: Column, prefix: str = MASK_PREFIX, kept_group: int = KEPT_GROUP) -> Column:
    """Replace a card number by ``prefix`` plus its ``kept_group``-th dash group.

    The kept group is positional, not "the last four characters":
    ``1-2-3-4-5`` keeps ``4``.  Cards without that group give null; decoders
    reject those records before anything is written.
    """
    group = F.try_element_at(card_groups(card), F.lit(kept_group))
    return F.concat(F.lit(prefix), group)
