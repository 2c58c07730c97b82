"""Relational operators the warehouse composes: as-of join, rule join, lookups, keys."""

from barrelhouse.operators.asof import asof_join, covers, validity_intervals
from barrelhouse.operators.classify import classify
from barrelhouse.operators.keys import assign_row_ids, assign_surrogate_keys
from barrelhouse.operators.lookups import UNKNOWN_KEY, lookup, repeat_as_listed
from barrelhouse.operators.ranks import share_below, shares_below
from barrelhouse.operators.rules import best_rule_by_day, rule_join, rules_by_day
from barrelhouse.operators.spine import date_spine

__all__ = [
    "UNKNOWN_KEY", "asof_join", "assign_row_ids", "assign_surrogate_keys", "best_rule_by_day",
    "classify", "covers", "date_spine", "lookup", "repeat_as_listed", "rule_join", "rules_by_day", "share_below",
    "shares_below", "validity_intervals",
]
