"""Fraud rule that flags individual transactions by amount and country."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Values of flagged_reason, in descending order of severity.
HIGH_VALUE_FOREIGN = "High value + foreign country"
HIGH_VALUE = "High value transaction"
ELEVATED_FOREIGN = "Elevated foreign transaction"


@dataclass(frozen=True)
class FraudRule:
    """Flags any amount above `high_limit`, and foreign amounts above `foreign_limit`."""

    high_limit: int = 3000
    foreign_limit: int = 1000
    home_country: str = "USA"

    def flags(self) -> dict[str, Column]:
        """Return the four fraud columns, computed from `amount` and `country`.

        `is_flagged` is null when `country` is null and the outcome depends on it.
        """
        amount = col("amount")
        is_foreign = col("country") != self.home_country
        is_high_value = amount > self.high_limit
        is_elevated = is_foreign & (amount > self.foreign_limit)
        high_reason = when(is_foreign, HIGH_VALUE_FOREIGN).otherwise(HIGH_VALUE)
        return {
            "is_foreign": is_foreign,
            "is_high_value": is_high_value,
            "is_flagged": is_high_value | is_elevated,
            "flagged_reason": when(is_high_value, high_reason).when(
                is_elevated, ELEVATED_FOREIGN
            ),
        }


STANDARD_RULE = FraudRule()
