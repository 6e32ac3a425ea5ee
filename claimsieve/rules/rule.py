"""Shared logic for fitted rules: join claims to a lookup table, then evaluate a flag expression."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from claimsieve.operators.lookup import attach_all, attach_rare
from claimsieve.rules.settings import COLUMNS, Columns


@dataclass(frozen=True)
class Rule:
    """A fitted rule.

    Attributes:
        table: the materialized statistics, one row per key. Its columns are appended to the claims.
        key: the join key between the claims and `table`.
        flag: the name of the output flag column.
        verdict: the flag expression, never null. It may reference columns of the claim and `table`,
            and `flag`, which at that point is true for matched claims and null otherwise.
        is_rare: whether few claims match a key in `table`. Such a rule is best applied last.
    """

    table: DataFrame
    key: str
    flag: str
    verdict: Column
    is_rare: bool = False


def select_canonical_columns(
    claims: DataFrame, columns: Columns, *roles: str
) -> DataFrame:
    """Select the columns for `roles` under canonical names, so fitting never sees custom names."""
    selected = claims.select(*[getattr(columns, role) for role in roles])
    return selected.toDF(*[getattr(COLUMNS, role) for role in roles])


def apply_rules(claims: DataFrame, *rules: Rule) -> DataFrame:
    """Append each rule's statistics and flag, replacing existing columns with the same names."""
    lookups = [
        (rule.table.withColumn(rule.flag, lit(True)), [rule.key]) for rule in rules
    ]
    if rules[-1].is_rare:
        joined = attach_rare(claims, lookups[-1], after=lookups[:-1])
    else:
        joined = attach_all(claims, *lookups)
    return joined.withColumns({rule.flag: rule.verdict for rule in rules})
