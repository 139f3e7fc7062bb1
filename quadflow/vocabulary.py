"""The store's vocabulary: its key scheme, graphs, predicates, topics and file names.

The scheme and namespaces are configured per deployment. Expressions use the vocabulary that is active when they are
built (see `names`). Functions that take settings activate that vocabulary themselves; call any other inside `using`.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

ADD = "A"
DELETE = "D"

CONTAINMENT_ADD = "containment.add"
CONTAINMENT_DELETE = "containment.delete"
MEMBERSHIP_ADD = "membership.add"
MEMBERSHIP_DELETE = "membership.delete"

# Maps each change topic to its operation.
CHANGE_TOPICS = {
    CONTAINMENT_ADD: ADD,
    CONTAINMENT_DELETE: DELETE,
    MEMBERSHIP_ADD: ADD,
    MEMBERSHIP_DELETE: DELETE,
}
AGGREGATE_TOPIC = "cache.aggregate"
CACHE_TOPIC = "cache"
EVENT_TOPIC = "event"

# The three files in each resource's directory in the file store.
JOURNAL_FILE = "resource.rdfp"
SNAPSHOT_FILE = "resource.nq"
SUMMARY_FILE = "resource.json"

NAMESPACES = ("activity", "dc", "ldp", "prov", "rdf", "rdfs", "srv", "xsd")
# Standard namespace IRIs of the vocabularies that describe a resource's structure.
STANDARD_NAMESPACES = {
    "dc": "http://purl.org/dc/terms/",
    "ldp": "http://www.w3.org/ns/ldp#",
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
}


def _term_property(namespace: str, name: str) -> property:
    return property(lambda self: self.term(namespace, name))


@dataclass(frozen=True)
class Vocabulary:
    """The key `scheme`, the JSON-LD `context` for summaries, the `NAMESPACES`, and the RDF terms derived from them."""

    scheme: str = "store"
    context: str = "http://vocab.example/context.jsonld"
    activity: str = "http://vocab.example/as#"
    dc: str = "http://vocab.example/dc#"
    ldp: str = "http://vocab.example/ldp#"
    prov: str = "http://vocab.example/prov#"
    rdf: str = "http://vocab.example/rdf#"
    rdfs: str = "http://vocab.example/rdfs#"
    srv: str = "http://vocab.example/srv#"
    xsd: str = "http://vocab.example/xsd#"

    containment_graph = _term_property("ldp", "PreferContainment")
    membership_graph = _term_property("ldp", "PreferMembership")
    server_graph = _term_property("srv", "PreferServerManaged")
    user_graph = _term_property("srv", "PreferUserManaged")
    audit_graph = _term_property("srv", "PreferAudit")

    type = _term_property("rdf", "type")
    contains = _term_property("ldp", "contains")
    inbox = _term_property("ldp", "inbox")
    direct_container = _term_property("ldp", "DirectContainer")
    membership_resource = _term_property("ldp", "membershipResource")
    has_member_relation = _term_property("ldp", "hasMemberRelation")
    modified = _term_property("dc", "modified")
    associated_with = _term_property("prov", "wasAssociatedWith")
    date_time = _term_property("xsd", "dateTime")
    date_time_stamp = _term_property("xsd", "dateTimeStamp")

    @property
    def key_prefix(self) -> str:
        """The prefix of keys that belong to this store."""
        return f"{self.scheme}:"

    def term(self, namespace: str, name: str) -> str:
        """Return `namespace:name` as an N-Quads IRI."""
        return f"<{getattr(self, namespace)}{name}>"

    def graph_of(self, topic: str) -> str:
        """Return the graph that a change topic is allowed to modify."""
        return (
            self.containment_graph
            if topic in (CONTAINMENT_ADD, CONTAINMENT_DELETE)
            else self.membership_graph
        )


_ACTIVE_VOCABULARY: ContextVar[Vocabulary] = ContextVar(
    "vocabulary", default=Vocabulary()
)


def names() -> Vocabulary:
    """Return the active vocabulary for the current thread."""
    return _ACTIVE_VOCABULARY.get()


@contextmanager
def using(vocabulary: Vocabulary) -> Iterator[None]:
    """Activate a vocabulary for the block. DataFrames and streaming queries created inside retain it after exit."""
    token = _ACTIVE_VOCABULARY.set(vocabulary)
    try:
        yield
    finally:
        _ACTIVE_VOCABULARY.reset(token)
