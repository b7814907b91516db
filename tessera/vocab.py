"""IRI namespaces and naming rules shared by the graph jobs."""

from __future__ import annotations

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"

RDF_TYPE = RDF + "type"
RDFS_LABEL = RDFS + "label"
OWL_SAME_AS = OWL + "sameAs"
XSD_DATETIME = XSD + "dateTime"

# Default base of every minted IRI; all jobs take it as a parameter.
BASE = "http://example.org/"


class Names:
    """IRIs derived from one resource base."""

    def __init__(self, base: str = BASE):
        self.base = base
        self.ont = base + "ontology#"
        self.resource = base + "resource/"
        self.category = base + "category/"
        self.graph = base + "graph/"
        self.mapped = self.graph + "mapped/"
        self.raw = self.graph + "raw/"
        self.links = self.graph + "links"
        self.meta = self.graph + "meta"
        self.place_class = self.ont + "POI"
        self.event_class = self.ont + "Event"

    def o(self, local: str) -> str:
        """Ontology term `local`."""
        return self.ont + local


DEFAULT = Names()

# Prefixes used to compact IRIs, as (prefix, namespace).
PREFIXES = [
    ("rdf", RDF),
    ("rdfs", RDFS),
    ("owl", OWL),
    ("xsd", XSD),
    ("ont", "http://example.org/ontology#"),
    ("res", "http://example.org/resource/"),
    ("graph", "http://example.org/graph/"),
    ("mapped", "http://example.org/graph/mapped/"),
]
