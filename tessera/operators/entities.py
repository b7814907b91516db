"""Merged entities: records joined by sameAs links, their members, fields and sources.

An entity is a connected component of place records under owl:sameAs links,
named by its smallest IRI.  Only the link edges go through the iterative
components job; every other record is a singleton and is labelled by a
plain left join, so the iterative part is as small as the link graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import ids
from tessera.operators.components import connected_components, label_nodes
from tessera.operators.graphs import in_mapped_graphs, places, same_as_links
from tessera.vocab import DEFAULT, RDF_TYPE, Names


def link_components(quads: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """`(node, component)` for every end of a sameAs link."""
    return connected_components(same_as_links(quads, names), "a", "b")


def resolve_entities(records: DataFrame, components: DataFrame, record_col: str = "record") -> DataFrame:
    """`(record, entity)` for distinct records: the smallest IRI of the record's component."""
    r = records.select(F.col(record_col).alias("record")).distinct()
    return label_nodes(r, "record", components).select("record", F.col("component").alias("entity"))


def place_entities(quads: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """`(record, entity)` for every place subject of the mapped graphs."""
    recs = places(quads, names).select(F.col("s").alias("record"))
    return resolve_entities(recs, link_components(quads, names))


def typed_record_entities(quads: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """`(record, entity)` for every typed subject of the mapped graphs."""
    recs = quads.where((F.col("p") == RDF_TYPE) & in_mapped_graphs(names)).select(F.col("s").alias("record"))
    return resolve_entities(recs, link_components(quads, names))


def graph_files(archive_files: DataFrame, datasets: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """Mapped graph name of each archive file: `(g, file_id, dataset_id, publisher_id, fetched)`."""
    d = datasets.select("dataset_id", "publisher_id")
    return archive_files.join(d, "dataset_id").select(
        ids.mapped_graph(ids.table_id("publisher_id", "dataset_id", "file_target"), names).alias("g"),
        "file_id",
        "dataset_id",
        "publisher_id",
        "fetched",
    )


def entity_member_graphs(quads: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """`(entity, record, g)`: each entity's place members and the mapped graphs typing them."""
    ent = place_entities(quads, names)
    pl = places(quads, names).withColumnRenamed("s", "record")
    return ent.join(pl, "record").select("entity", "record", "g").distinct()


def public_provenance(members: DataFrame, gfiles: DataFrame, publishers: DataFrame) -> DataFrame:
    """`(entity, provenance)`: sorted distinct names of public publishers of member graphs.

    `members` holds `(entity, g)`.  Unknown graphs and private publishers are
    omitted; an entity with none gets an empty array.
    """
    pubs = publishers.where(F.col("is_public")).select("publisher_id", F.col("name").alias("pub"))
    named = (
        members.select("entity", "g")
        .distinct()
        .join(gfiles.select("g", "publisher_id"), "g", "left")
        .join(pubs, "publisher_id", "left")
        .select("entity", "pub")
        .distinct()
    )
    return named.groupBy("entity").agg(
        F.sort_array(F.collect_list("pub")).alias("provenance")  # collect_list skips NULL
    )


def latest_value(members: DataFrame, quads: DataFrame, predicate: str, out: str, trim: bool = False,
                 record_tiebreak: bool = True) -> DataFrame:
    """Per entity, the `predicate` value of the member with the latest time.

    `members` holds `(entity, g, record, time)`.  Ties on time go to the
    greatest record IRI (when `record_tiebreak`), then the greatest value;
    NULL times rank last.  A partial `max` over a struct, so a huge entity is
    reduced map-side and never gathered in one place.
    """
    vals = quads.where(F.col("p") == predicate).select("g", F.col("s").alias("record"), F.col("o").alias("v"))
    joined = members.join(vals, ["g", "record"])
    order = [F.col("time").isNotNull().alias("has"), "time"] + (["record"] if record_tiebreak else []) + ["v"]
    best = joined.groupBy("entity").agg(F.max(F.struct(*order)).alias("b"))
    v = F.col("b.v")
    return best.select("entity", (F.trim(v) if trim else v).alias(out))
