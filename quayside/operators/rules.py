"""Custom validation rules, each with a condition and the reason to record when it is violated."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when


@dataclass(frozen=True)
class Rule:
    """A validation rule. ``holds`` is a boolean Column or SQL expression; as in a CHECK constraint, null passes."""

    reason: str
    holds: Column | str

    def is_broken(self) -> Column:
        return ~(expr(self.holds) if isinstance(self.holds, str) else self.holds)


class ItemRule(Rule):
    """An item-level rule on ``sku`` and ``quantity``. An order fails if any of its items violates it."""


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return the reason for the first rule that a row violates, or null if all rules pass."""
    return coalesce(
        *(when(rule.is_broken(), rule.reason) for rule in rules),
        lit(None).cast("string")
    )
