"""Date spines and calendar dimensions for reporting activity without gaps."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.functions import times

# Names of the four six-hour blocks of a day, starting at midnight.
HOUR_BLOCKS = ("early", "morning", "afternoon", "night")


def day_range(
    spark: SparkSession, first_day: date, last_day: date, column_name: str
) -> DataFrame:
    """Return one row per day from ``first_day`` through ``last_day``, in the date column ``column_name``."""
    offsets = spark.range(0, (last_day - first_day).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias(column_name)
    )


def days_to_df(
    spark: SparkSession, days: Iterable[date], column_name: str
) -> DataFrame:
    """Return one row per given day, in the date column ``column_name``."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(days)).cast("array<date>")).alias(column_name)
    )


def hourly_calendar(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build a calendar dimension for reporting, with one row per UTC hour in the inclusive date range."""
    day = F.col("calendar_date")
    hour = F.col("hour_of_day")
    hour_start = F.timestamp_seconds(
        F.unix_date(day).cast("long") * times.SECONDS_PER_DAY
        + hour * times.SECONDS_PER_HOUR
    )
    return (
        day_range(spark, first_day, last_day, "calendar_date")
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            day,
            hour,
            F.year(day).alias("year_num"),
            F.month(day).alias("month_num"),
            F.dayofmonth(day).alias("day_num"),
            F.dayofweek(day).alias("day_of_week"),
            times.day_name(hour_start).alias("day_name"),
            F.date_format(day, "MMMM").alias("month_name"),
            F.weekofyear(day).alias("week_of_year"),
            (~times.on_business_day(hour_start)).alias("is_weekend"),
            times.in_business_hours(hour_start).alias("is_business_hours"),
            F.get(F.lit(list(HOUR_BLOCKS)), (hour / 6).cast("int")).alias("hour_block"),
        )
    )
