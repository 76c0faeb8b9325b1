"""Default parameters for named queries."""

from datetime import date

from pyspark.sql import SparkSession

from tillbook.periods import DateRange
from tillbook.sinks.store import Store
from tillbook.workspace import new_temp_path

SEASON = DateRange(date(2024, 10, 19), date(2024, 12, 15))
INTERIM_CLOSE = DateRange(date(2024, 10, 19), date(2024, 11, 30))
FOLLOW_UP_CLOSE = DateRange(date(2024, 11, 15), date(2024, 12, 15))
SHOP_ZONE = "+08:00"


def get_output_store(spark: SparkSession, output: str | None) -> Store:
    """Return the store at `output`, defaulting to a new temporary path in the workspace."""
    return Store(spark, output or new_temp_path(spark, "output"))
