"""Reports on resource relationships: the containment hierarchy and the links between descriptions."""

from pyspark.sql import DataFrame, SparkSession

from quadflow.operators import containment, history, links
from quadflow.sources.inputs import read_log


def container_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Track the daily size of each container."""
    return history.container_growth(read_log(spark, tables))


def container_pages(spark: SparkSession, tables: str, page_size: int = 50) -> DataFrame:
    """Paginate each container's children into stable pages, so that very large containers can be served."""
    return containment.paginate_children(read_log(spark, tables), page_size)


def containment_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find resources whose containment is inconsistent with their existence, e.g. because records were lost."""
    return containment.audit_containment(read_log(spark, tables))


def containment_ancestors(spark: SparkSession, tables: str) -> DataFrame:
    """List all ancestors of each resource, for breadcrumbs and subtree lookups."""
    return containment.find_ancestors(read_log(spark, tables))


def subtree_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate totals over all descendants of each container, for quotas and per-collection reports."""
    return containment.subtree_totals(read_log(spark, tables))


def resource_depths(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each resource's depth from a partition root and identify resources unreachable from any root."""
    return containment.compute_depths(read_log(spark, tables))


def containment_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """Find the containers that directly or indirectly contain themselves."""
    return containment.find_cycles(read_log(spark, tables))


def broken_links(spark: SparkSession, tables: str) -> DataFrame:
    """List internal links whose target resource was deleted or never existed."""
    return links.find_broken_links(read_log(spark, tables))


def linked_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the link graph, each of which can be moved without breaking links."""
    return links.find_linked_components(read_log(spark, tables))


def link_rank(
    spark: SparkSession, tables: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank resources by their inbound links using PageRank."""
    return links.rank(read_log(spark, tables), iterations, damping)
