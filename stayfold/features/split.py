"""Chronological train/test split of bookings with exact split sizes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from stayfold.functions.columns import alias_columns
from stayfold.operators.running import running_sum, with_window_columns
from stayfold.warehouse.catalog import Layers

TRAIN_FRACTION = 0.8

# Arrival date as days since the epoch. Nulls map to the maximum int so that they sort last.
_ARRIVAL_DAY_SQL = "coalesce(unix_date(booking_date), 2147483647)"


def split_name(bookings: DataFrame, train_share: float = TRAIN_FRACTION) -> Column:
    """Label the first ``train_share`` of ``bookings`` by arrival and ID 'train', the rest 'test'.

    To avoid a global sort, daily counts locate the cutoff day and only that day's IDs are ranked.
    The returned expression compares each row with the first test booking.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    daily_counts = sorted(
        bookings.groupBy(*alias_columns(day=_ARRIVAL_DAY_SQL)).count().collect()
    )
    remaining = int(
        Fraction(str(train_share)) * sum(count for _, count in daily_counts)
    )
    for day, count in daily_counts:
        if remaining < count:
            ids_df = bookings.filter(f"{_ARRIVAL_DAY_SQL} = {day}").select("booking_id")
            ranked_df = with_window_columns(
                ids_df, [], ["booking_id"], {"place": running_sum("1")}
            )
            first_test_id = (
                ranked_df.filter(f"place = {remaining + 1}").first().booking_id
            )
            is_same_day_train = expr(f"{_ARRIVAL_DAY_SQL} = {day}") & (
                col("booking_id") < first_test_id
            )
            return when(
                expr(f"{_ARRIVAL_DAY_SQL} < {day}") | is_same_day_train, "train"
            ).otherwise("test")
        remaining -= count
    return lit("train")


def chronological_split(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Split bookings by arrival date into train (the earliest 80% by default) and test sets."""
    bookings = Layers(spark, data_dir).stored(
        "silver_bookings", ["booking_id", "booking_date"]
    )
    return bookings.withColumn("split_name", split_name(bookings, train_share))
