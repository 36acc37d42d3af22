"""Column masks that hide PII from unprivileged users. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

VISIBLE_CHARACTERS = 4

# Templates for each maskable PII category, written as SQL so view definitions can reuse them.
# An email value without an "@" has no domain, so it is masked to null.
MASKS = {
    "ssn": f"'XXX-XX-' || right({{value}}, {VISIBLE_CHARACTERS})",
    "email": "'***@' || get(split({value}, '@', 3), 1)",
    "phone": f"'XXX-XXX-' || right({{value}}, {VISIBLE_CHARACTERS})",
}


def mask_column_sql(mask_name: str, column_name: str) -> str:
    """Return the SQL expression that applies one of the `MASKS` to a column."""
    return MASKS[mask_name].format(value=f"`{column_name}`")


def mask_column(mask_name: str, column_name: str) -> Column:
    """Apply one of the `MASKS` to a column."""
    return expr(mask_column_sql(mask_name, column_name))
