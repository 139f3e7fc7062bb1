"""Derive and repair membership quads, which a direct container adds to another resource for each of its children."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadflow.functions import keys, nquads, terms
from quadflow.operators import containment, state
from quadflow.vocabulary import MEMBERSHIP_ADD, MEMBERSHIP_DELETE, names

_MEMBER_COLUMNS = ("resource_key", "s", "p", "o")


def derive_expected_quads(entries: DataFrame) -> DataFrame:
    """Return the expected membership quads: one per membership resource, relation and child of a direct container."""

    def select_property(predicate: str, graph: str, alias: str) -> DataFrame:
        quads = state.replay(
            entries.filter(
                state.is_own_property(predicate, graph) & terms.is_iri(F.col("o"))
            )
        )
        return quads.select(
            F.col("resource_key").alias("source"), F.col("o").alias(alias)
        )

    direct_containers = select_property(
        names().type, names().server_graph, "model"
    ).filter(F.col("model") == names().direct_container)
    membership_resources = select_property(
        names().membership_resource, names().user_graph, "s"
    )
    relations = select_property(names().has_member_relation, names().user_graph, "p")
    rules = membership_resources.join(direct_containers, "source", "left_semi").join(
        relations, "source"
    )

    hot_groups = containment.hot_parents(entries)
    return hot_groups.join(containment.edges(entries), rules).select(
        terms.strip_brackets(F.col("s")).alias("resource_key"),
        "s",
        "p",
        keys.key_to_iri(F.col("target")).alias("o"),
    )


def find_repairs(entries: DataFrame) -> DataFrame:
    """Return missing and unexpected membership quads, each with the `topic` for its repair record."""
    actual = state.replay(entries.filter(F.col("g") == names().membership_graph))
    topic = F.when(F.col("expected"), MEMBERSHIP_ADD).otherwise(MEMBERSHIP_DELETE)
    return state.symmetric_difference(
        derive_expected_quads(entries), actual, _MEMBER_COLUMNS
    ).select(*_MEMBER_COLUMNS, topic.alias("topic"))


def build_repair_records(repairs: DataFrame) -> DataFrame:
    """Format the output of `find_repairs` as keyed N-Quads records."""
    statement = nquads.format_statement("s", "p", "o", F.lit(names().membership_graph))
    return repairs.select("topic", "resource_key", statement.alias("payload"))
