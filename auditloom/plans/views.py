"""Jobs that expose the analytical views."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditloom.analyses import views
from auditloom.functions.measures import count_as
from auditloom.plans.inputs import read_events, read_resolved_facts
from auditloom.sources.store import Store
from auditloom.sources.tables import FACTS


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five SQL views and return their row counts, querying each view by name."""
    counts = (
        spark.table(view_name).agg(
            F.lit(view_name).alias("view_name"), count_as("row_count")
        )
        for view_name in views.register_views(read_events(spark, data_dir))
    )
    return reduce(DataFrame.unionByName, counts)


def events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the normalised facts to their dimensions, excluding rows with no event name, region or caller.

    If the store has no fact table, the same view is built from the flat events table.
    """
    if not Store(spark, data_dir).has(FACTS):
        return views.events_enriched(read_events(spark, data_dir))
    return views.events_enriched(
        read_resolved_facts(spark, data_dir).filter("identity_known")
    )


def service_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by calling service, target service and operation."""
    return views.service_interactions(read_events(spark, data_dir))


def human_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List browser-based activity by human users."""
    return views.human_activity(read_events(spark, data_dir))


def credential_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event by credential type."""
    return views.credential_analysis(read_events(spark, data_dir))


def service_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each service by behaviour pattern and domain."""
    return views.service_classification(read_events(spark, data_dir))
