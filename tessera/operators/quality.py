"""Graph audits: the quality report, inventory, profiles of classes and regions.

Every audit is written as one pass: quads are grouped by `(g, s)` into
per-subject flags, then the flags are counted per graph.  The per-subject
step shuffles on the subject, so a graph holding a large share of all quads
still spreads over many tasks; the per-graph step is a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graphs import in_mapped_graphs
from tessera.vocab import DEFAULT, RDF_TYPE, RDFS_LABEL, Names

# The checks of the quality report, in report order.
QUALITY_CHECKS = [
    "no_type",
    "no_key",
    "no_category",
    "legacy_category",
    "legacy_geometry",
    "no_geometry",
    "point_no_metadata",
    "complex_no_metadata",
    "no_label",
    "no_name",
    "no_region",
]


def subject_flags(quads: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """One row per `(g, s)` of the mapped graphs with a boolean per check."""
    o = names.o
    p, val = F.col("p"), F.col("o")

    def has(*preds):
        return F.max(p.isin(list(preds))).alias("has_" + preds[0].rsplit("#", 1)[-1])

    modern_category = val.rlike(names.resource.replace(".", "\\.") + "[0-9a-f]{40}")
    per_subject = (
        quads.where(in_mapped_graphs(names))
        .groupBy("g", "s")
        .agg(
            F.max(p == RDF_TYPE).alias("typed"),
            F.max((p == RDF_TYPE) & (val == names.place_class)).alias("place"),
            F.max(p == o("acheneID")).alias("key"),
            F.max(p == o("category")).alias("category"),
            F.max((p == o("category")) & ~modern_category).alias("legacy_cat"),
            F.max(p.isin(o("latitude"), o("longitude"), o("geometry"))).alias("legacy_geo"),
            F.max(p == o("geomPoint")).alias("point"),
            F.max(p == o("geomComplex")).alias("complex"),
            F.max(p.isin(o("geomPointProvenance"), o("geomPointAccuracy"))).alias("point_meta"),
            F.max(p.isin(o("geomComplexProvenance"), o("geomComplexAccuracy"))).alias("complex_meta"),
            F.max(p == RDFS_LABEL).alias("label"),
            F.max(p == o("name")).alias("name"),
            F.max(p == o("isInNUTS")).alias("region"),
        )
    )
    c = F.col
    return per_subject.select(
        "g",
        "s",
        (~c("typed")).alias("no_type"),
        (c("place") & ~c("key")).alias("no_key"),
        (c("place") & ~c("category")).alias("no_category"),
        c("legacy_cat").alias("legacy_category"),
        c("legacy_geo").alias("legacy_geometry"),
        (c("place") & ~c("point") & ~c("complex")).alias("no_geometry"),
        (c("point") & ~c("point_meta")).alias("point_no_metadata"),
        (c("complex") & ~c("complex_meta")).alias("complex_no_metadata"),
        (c("place") & ~c("label")).alias("no_label"),
        (c("place") & ~c("name")).alias("no_name"),
        (c("place") & ~c("region")).alias("no_region"),
    )


def graph_quality_report(quads: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """`(g, check, offenders)`: distinct offending subjects per mapped graph and check (0 if none)."""
    flags = subject_flags(quads, names)
    counts = flags.groupBy("g").agg(*[F.count_if(F.col(k)).alias(k) for k in QUALITY_CHECKS])
    return counts.unpivot("g", QUALITY_CHECKS, "check", "offenders")


def graph_inventory(quads: DataFrame) -> DataFrame:
    """Per graph: distinct triples, quad rows, distinct subjects and sorted distinct classes."""
    triple_cols = ["s", "p", "o", "o_kind", "datatype", "lang"]
    per_triple = quads.groupBy("g", *triple_cols).agg(F.count("*").alias("n"))
    per_subject = per_triple.groupBy("g", "s").agg(F.count("*").alias("t"), F.sum("n").alias("r"))
    counts = per_subject.groupBy("g").agg(
        F.sum("t").alias("triples"), F.sum("r").alias("rows"), F.count("*").alias("subjects")
    )
    classes = (
        quads.where(F.col("p") == RDF_TYPE)
        .select("g", "o")
        .distinct()
        .groupBy("g")
        .agg(F.sort_array(F.collect_list("o")).alias("classes"))
    )
    return counts.join(classes, "g", "left").select(
        "g",
        "triples",
        "rows",
        "subjects",
        F.coalesce(F.col("classes"), F.array().cast("array<string>")).alias("classes"),
    )


def triples_to_records(quads: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """One property record per `(g, s)` of the mapped graphs: `types` and `props` (predicate to sorted values).

    Quads are dealt out by record once.  Grouping them first where they are
    read would hold nearly all of a file's quads in memory, as few are repeated.
    """
    per_pred = (
        quads.where(in_mapped_graphs(names))
        .select("g", "s", "p", "o")
        .repartition("g", "s")
        .groupBy("g", "s", "p")
        .agg(F.sort_array(F.collect_set("o")).alias("vals"))
    )
    rec = per_pred.groupBy("g", "s").agg(F.map_from_entries(F.collect_list(F.struct("p", "vals"))).alias("props"))
    return rec.select(
        "g",
        "s",
        F.coalesce(F.col("props")[RDF_TYPE], F.array().cast("array<string>")).alias("types"),
        "props",
    )


def linked_type_counts(quads: DataFrame, place_rows: DataFrame, link_predicate: str) -> DataFrame:
    """Distinct places per (graph, class of the resource they link to); untyped targets give NULL.

    `place_rows (g, s)` are the places; the link and the target's type may sit in any graph.
    """
    links = quads.where(F.col("p") == link_predicate).select(F.col("s"), F.col("o").alias("target")).distinct()
    types = quads.where(F.col("p") == RDF_TYPE).select(F.col("s").alias("target"), F.col("o").alias("region_type")).distinct()
    return (
        place_rows.join(links, "s")
        .join(types, "target", "left")
        .groupBy("g", "region_type")
        .agg(F.count_distinct("s").alias("places"))
    )


def merge_stats(quads: DataFrame, record_entities: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """Per class: distinct records, distinct entities holding one, and their difference."""
    typed = (
        quads.where((F.col("p") == RDF_TYPE) & in_mapped_graphs(names))
        .select(F.col("s").alias("record"), F.col("o").alias("class"))
        .distinct()
    )
    per_class = typed.join(record_entities, "record").groupBy("class").agg(
        F.count_distinct("record").alias("records"), F.count_distinct("entity").alias("entities")
    )
    return per_class.withColumn("merged", F.col("records") - F.col("entities"))


def audit_labels(quads: DataFrame, names: Names = DEFAULT) -> DataFrame:
    """Distinct `(s, label, lang)` of mapped-graph rdfs:label values whose case is wrong.

    Valid means: the first character is an upper-case letter and the rest
    holds at least one cased letter and no upper-case or title-case letter.
    """
    labels = (
        quads.where((F.col("p") == RDFS_LABEL) & in_mapped_graphs(names))
        .select("s", F.col("o").alias("label"), "lang")
        .distinct()
    )
    return labels.where(~label_is_valid(F.col("label"))).select("s", "label", "lang")


def label_is_valid(label):
    rest = F.substring(label, 2, 1 << 30)
    return (
        label.rlike("^\\p{Lu}")
        & rest.rlike("[\\p{IsLowercase}\\p{IsUppercase}\\p{Lt}]")
        & ~rest.rlike("[\\p{IsUppercase}\\p{Lt}]")
    )


def missing_translations(members: DataFrame, quads: DataFrame, languages: list[str], names: Names = DEFAULT) -> DataFrame:
    """`(entity, missing, labels)`: the entities of `members (record, entity)` without a label in one of `languages`.

    Labels are those of the member records in mapped graphs.  Blank labels do
    not count, and language tags compare without case.
    """
    labels = quads.where((F.col("p") == RDFS_LABEL) & in_mapped_graphs(names) & (F.trim("o") != "")).select(
        F.col("s").alias("record"), F.col("o").alias("label"), F.lower("lang").alias("lang")
    )
    per_entity = members.distinct().join(labels.distinct(), "record", "left").groupBy("entity").agg(
        F.collect_set("lang").alias("langs"), F.sort_array(F.collect_set("label")).alias("labels")
    )
    needed = F.array(*[F.lit(x) for x in sorted(languages)])
    return per_entity.select("entity", F.array_except(needed, "langs").alias("missing"), "labels").where(F.size("missing") > 0)
