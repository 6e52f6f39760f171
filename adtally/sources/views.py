"""Merge-on-read views over the changes appended to a ``Table``, so that a micro-batch writes only its delta."""

from collections.abc import Sequence

# Retraction flag: a row with this column set cancels a previously appended row.
WITHDRAWN = "withdrawn"


def sum_per_key_sql(keys: Sequence[str], value_columns: Sequence[str]) -> str:
    """Build SQL that sums ``value_columns`` per key."""
    sums = ", ".join(f"sum({name}) AS {name}" for name in value_columns)
    return f"SELECT {', '.join(keys)}, {sums} FROM {{rows}} GROUP BY ALL"


def max_per_key_sql(keys: Sequence[str], value_column: str) -> str:
    """Build SQL that selects the maximum ``value_column`` per key."""
    return f"SELECT {', '.join(keys)}, max({value_column}) AS {value_column} FROM {{rows}} GROUP BY ALL"


def latest_per_key_sql(key: str) -> str:
    """Build SQL that selects the latest row per key by ``seq``. A null ``seq`` counts as the oldest."""
    return f"SELECT newest.* FROM (SELECT max_by(struct(*), struct(seq)) AS newest FROM {{rows}} GROUP BY {key})"


def latest_active_per_slot_sql(
    keys: Sequence[str], slot_expr: str, value_columns: Sequence[str]
) -> str:
    """Build SQL that selects the latest ``value_columns`` by ``seq`` per key and ``slot_expr``, unless retracted."""
    keys_sql = ", ".join(keys)
    values_sql = ", ".join(f"newest.{name}" for name in value_columns)
    subquery = f"SELECT {keys_sql}, max_by(struct(*), struct(seq)) AS newest FROM {{rows}} GROUP BY {keys_sql}, {slot_expr}"
    return f"SELECT {keys_sql}, {values_sql} FROM ({subquery}) WHERE newest.{WITHDRAWN} IS NOT TRUE"


def active_rows_sql(columns: Sequence[str]) -> str:
    """Build SQL that selects the rows that have not been retracted, preserving duplicates."""
    columns_sql = ", ".join(columns)
    subquery = f"SELECT {columns_sql}, sum(if({WITHDRAWN}, -1, 1)) AS copies FROM {{rows}} GROUP BY ALL"
    return f"SELECT {columns_sql} FROM ({subquery}) LATERAL VIEW explode(array_repeat(1, int(copies))) repeats"
