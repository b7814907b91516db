"""Jobs over the quad store: entities, slices, audits, patterns and graph maintenance.

Each job takes `(spark, tables_dir)`, reads the input tables it needs from
that folder and returns a DataFrame.  Jobs that must also write (a graph
store, GeoJSON, N-Quads) write under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import entities as ent
from tessera.operators import graphs as gr
from tessera.operators import quality as qa
from tessera.session import new_output_dir, read_table, staged
from tessera.sinks import geojson as gj
from tessera.sinks import rdf as rdf_sink
from tessera.functions import rdf as rdf_fn
from tessera.vocab import DEFAULT, OWL_SAME_AS, PREFIXES, RDF_TYPE, RDFS_LABEL

N = DEFAULT


def _quads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quads")


def resolve_sameas_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity id of every place record: the smallest IRI of its sameAs component."""
    return ent.place_entities(_quads(spark, tables_dir))


def entity_member_graphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk entity -> member place records -> the mapped graphs that hold them."""
    return ent.entity_member_graphs(_quads(spark, tables_dir))


def _member_times(spark: SparkSession, tables_dir: str, quads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`(entity, g, record, time)` of place members, and the graph-to-file table."""
    gfiles = ent.graph_files(read_table(spark, tables_dir, "archive_files"), read_table(spark, tables_dir, "datasets"))
    members = ent.entity_member_graphs(quads)
    timed = members.join(gfiles.select("g", F.col("fetched").alias("time")), "g", "left")
    return timed, gfiles


def fuse_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entity: newest name, any category, all labels."""
    quads = _quads(spark, tables_dir)
    members, _ = _member_times(spark, tables_dir, quads)
    members = staged(members, "fuse_entities")
    name = ent.latest_value(members, quads, N.o("name"), "name", record_tiebreak=False)
    cat_vals = quads.where(F.col("p") == N.o("category")).select("g", F.col("s").alias("record"), F.col("o").alias("v"))
    category = members.join(cat_vals, ["g", "record"]).groupBy("entity").agg(F.min("v").alias("category"))
    label_vals = quads.where(F.col("p") == RDFS_LABEL).select(F.col("s").alias("record"), F.col("o").alias("v"))
    labels = (
        members.select("entity", "record")
        .join(label_vals, "record")
        .select("entity", "v")
        .distinct()
        .groupBy("entity")
        .agg(F.sort_array(F.collect_list("v")).alias("labels"))
    )
    base = members.select("entity").distinct()
    return (
        base.join(name, "entity", "left")
        .join(category, "entity", "left")
        .join(labels, "entity", "left")
        .select(
            "entity", "name", "category", F.coalesce("labels", F.array().cast("array<string>")).alias("labels")
        )
    )


def clean_slice_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice rows cleaned for publishing: prefixed id, public provenance, category namespace."""
    quads = _quads(spark, tables_dir)
    members, gfiles = _member_times(spark, tables_dir, quads)
    prov = ent.public_provenance(members, gfiles, read_table(spark, tables_dir, "publishers"))
    cat_vals = quads.where(F.col("p") == N.o("category")).select("g", F.col("s").alias("record"), F.col("o").alias("v"))
    category = members.join(cat_vals, ["g", "record"]).groupBy("entity").agg(F.min("v").alias("cat"))
    return (
        members.select("entity")
        .distinct()
        .join(prov, "entity", "left")
        .join(category, "entity", "left")
        .select(
            F.concat(F.lit(N.resource), "entity").alias("id"),
            F.coalesce("provenance", F.array().cast("array<string>")).alias("provenance"),
            F.coalesce(F.replace("cat", F.lit(N.resource), F.lit(N.category)), F.lit(N.category + "Other")).alias(
                "category"
            ),
        )
    )


def slice_entity_range(spark: SparkSession, tables_dir: str, offset: int = 100, limit: int = 100) -> DataFrame:
    """Keyed, named place entities ordered by id; rows `offset` to `offset + limit - 1`."""
    quads = _quads(spark, tables_dir)
    members = ent.entity_member_graphs(quads)
    vals = quads.where(F.col("p").isin(N.o("name"), N.o("acheneID"))).select(
        "g", F.col("s").alias("record"), "p", "o"
    )
    fields = (
        members.join(vals, ["g", "record"])
        .groupBy("entity")
        .agg(
            F.min(F.when(F.col("p") == N.o("acheneID"), F.col("o"))).alias("achene"),
            F.min(F.when(F.col("p") == N.o("name"), F.col("o"))).alias("name"),
        )
        .dropna(subset=["achene", "name"])
    )
    return fields.orderBy("entity").offset(offset).limit(limit).select("entity", "achene", "name")


def slice_places_geojson(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Merged places as GeoJSON features; also writes a FeatureCollection."""
    quads = _quads(spark, tables_dir)
    members, gfiles = _member_times(spark, tables_dir, quads)
    keyed = members.join(
        quads.where(F.col("p") == N.o("acheneID")).select("g", F.col("s").alias("record")).distinct(), ["g", "record"]
    ).select("entity").distinct()
    members = staged(members.join(keyed, "entity", "left_semi"), "slice_places_geojson")
    name = ent.latest_value(members, quads, N.o("name"), "name", trim=True)
    category = ent.latest_value(members, quads, N.o("category"), "category", trim=True)
    point = ent.latest_value(members, quads, N.o("geomPoint"), "wkt", trim=True)
    prov = ent.public_provenance(members, gfiles, read_table(spark, tables_dir, "publishers"))
    out = (
        keyed.join(name, "entity", "left")
        .join(category, "entity", "left")
        .join(point, "entity", "left")
        .join(prov, "entity", "left")
        .select(
            F.concat(F.lit(N.resource), "entity").alias("id"),
            "name",
            F.coalesce("category", F.lit(N.o("Other"))).alias("category"),
            F.coalesce("provenance", F.array().cast("array<string>")).alias("provenance"),
            gj.point_geometry_from_wkt(F.col("wkt")).alias("geometry"),
        )
    )
    if write:
        out = staged(out, "slice_places_geojson")
        gj.write_feature_collection(out, new_output_dir(spark, "slice_places_geojson"), id_col="id")
    return out


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: records, entities and the duplicates merged."""
    quads = _quads(spark, tables_dir)
    return qa.merge_stats(quads, ent.typed_record_entities(quads)).select("class", "records", "entities", "merged")


def triples_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One property record per subject and mapped graph."""
    return qa.triples_to_records(_quads(spark, tables_dir))


def graph_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct offenders per mapped graph for each quality check."""
    return qa.graph_quality_report(_quads(spark, tables_dir))


def graph_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph: triple count, quad rows, subjects and classes."""
    return qa.graph_inventory(_quads(spark, tables_dir))


def region_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct places per class of the region they lie in."""
    quads = _quads(spark, tables_dir)
    return qa.linked_type_counts(quads, gr.places(quads), N.o("isInNUTS")).select("g", "region_type", "places")


def match_event_place_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with the names and regions of the places they are located at."""
    quads = _quads(spark, tables_dir)
    local = gr.match_patterns(
        quads,
        [("?event", RDF_TYPE, N.event_class), ("?event", N.o("location"), "?place"), ("?place", N.o("name"), "?place_name")],
        same_graph=True,
    )
    region = gr.match_patterns(quads, [("?place", N.o("isInNUTS"), "?region")], same_graph=False)
    return local.join(region, "place").select("event", "place", "place_name", "region").distinct()


def places_with_optional_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places with their name and, where present, their phone numbers."""
    quads = _quads(spark, tables_dir)
    named = gr.places(quads).join(gr.values(quads, N.o("name")), ["g", "s"]).select(
        "g", F.col("s").alias("place"), F.col("o").alias("name")
    )
    return gr.optional_pattern(named, quads, "place", N.o("phone"), "phone").select("g", "place", "name", "phone").distinct()


def places_missing_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places with no point, complex geometry or legacy latitude in their graph."""
    quads = _quads(spark, tables_dir)
    missing = gr.missing_property(quads, gr.places(quads), [N.o("geomPoint"), N.o("geomComplex"), N.o("latitude")])
    return missing.select("g", F.col("s").alias("place"))


def describe_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing and incoming edges of the resources that sameAs links point to."""
    quads = _quads(spark, tables_dir)
    targets = gr.same_as_links(quads).select(F.col("b").alias("resource"))
    return gr.describe_resources(quads, targets)


def union_legacy_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the legacy latitude, longitude and geometry patterns of the mapped graphs."""
    quads = _quads(spark, tables_dir).where(gr.in_mapped_graphs())

    def pattern(pred: str, var: str) -> DataFrame:
        return quads.where(F.col("p") == N.o(pred)).select("g", F.col("s").alias("r"), F.col("o").alias(var))

    return gr.union_patterns(pattern("latitude", "lat"), pattern("longitude", "lon"), pattern("geometry", "geom")).select(
        "g", "r", "lat", "lon", "geom"
    )


def preview_graph(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first `n` distinct triples, in (s, p, o) order, of the graph with the most quads."""
    quads = _quads(spark, tables_dir)
    # One row: the graph with the most quad rows, ties to the smallest name.
    biggest = quads.groupBy("g").count().orderBy(F.desc("count"), "g").limit(1).select("g")
    top = quads.join(biggest, "g", "left_semi").select("s", "p", "o").distinct().orderBy("s", "p", "o").limit(n)
    # The window runs over at most `n` rows left by the limit.
    return top.select(F.row_number().over(Window.orderBy("s", "p", "o")).alias("pos"), "s", "p", "o")


def compact_iris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct IRI of the store with its prefix:name form."""
    quads = _quads(spark, tables_dir)
    iris = (
        quads.select(F.col("g").alias("iri"))
        .unionByName(quads.where(~F.col("s").startswith("_:")).select(F.col("s").alias("iri")))
        .unionByName(quads.select(F.col("p").alias("iri")))
        .unionByName(quads.where(F.col("o_kind") == "iri").select(F.col("o").alias("iri")))
        .distinct()
    )
    return iris.select("iri", rdf_fn.compact_iri(F.col("iri"), PREFIXES).alias("compact"))


def missing_translations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged places that lack an Italian or an English label: a work list for translators."""
    quads = _quads(spark, tables_dir)
    return qa.missing_translations(ent.place_entities(quads), quads, ["en", "it"])


def audit_label_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the mapped graphs whose letter case is wrong."""
    return qa.audit_labels(_quads(spark, tables_dir))


def drop_graphs_by_pattern(spark: SparkSession, tables_dir: str, pattern: str = "^http://example\\.org/graph/mapped/[0-3]",
                           write: bool = True) -> DataFrame:
    """Remove graphs whose name matches `pattern`, write the rest, and count what went."""
    remaining, report = gr.drop_graphs(_quads(spark, tables_dir), pattern)
    if write:
        gr.write_store(remaining, new_output_dir(spark, "drop_graphs_by_pattern"))
    return report


def export_graphs_nquads(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Every distinct quad as one N-Quads line; also written as text, one folder per graph."""
    quads = _quads(spark, tables_dir).distinct()
    lines = quads.select("g", rdf_fn.nquad_line().alias("line"))
    if write:
        lines = staged(lines, "export_graphs_nquads")
        rdf_sink.write_lines_by_graph(lines, new_output_dir(spark, "export_graphs_nquads"))
    return lines.select("line")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (registered as views by name) that
# state what each job above returns; the tests compare the jobs with them.

_RDF_TYPE = RDF_TYPE
_POI = N.place_class
_MAPPED = N.mapped

PLACES_CTE = f"""places AS (
  SELECT DISTINCT g, s FROM quads
  WHERE p = '{_RDF_TYPE}' AND o = '{_POI}' AND starts_with(g, '{_MAPPED}'))"""

# Connected components over sameAs links plus the nodes of `seeds (s)`.
COMPONENTS_CTE = f"""links AS (
  SELECT DISTINCT s AS a, o AS b FROM quads WHERE g = '{N.links}' AND p = '{OWL_SAME_AS}'),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
nodes AS (SELECT s AS n FROM seeds UNION SELECT a FROM edges),
reach(n, m) AS (SELECT n, n FROM nodes UNION SELECT r.n, e.b FROM reach r JOIN edges e ON r.m = e.a),
comp AS (SELECT n, min(m) AS entity FROM reach GROUP BY n)"""

FILE_GRAPHS_CTE = f"""files AS (
  SELECT '{_MAPPED}' || md5(CAST(d.publisher_id AS VARCHAR) || '-' || CAST(d.dataset_id AS VARCHAR) || '-' || f.file_target) AS g,
         f.fetched AS t, d.publisher_id
  FROM archive_files f JOIN datasets d USING (dataset_id))"""

PLACE_ENTITIES_SQL = f"""WITH RECURSIVE {PLACES_CTE},
seeds AS (SELECT DISTINCT s FROM places),
{COMPONENTS_CTE}
SELECT s AS record, entity FROM seeds JOIN comp ON comp.n = seeds.s"""

ENTITY_MEMBER_GRAPHS_SQL = f"""WITH RECURSIVE {PLACES_CTE},
seeds AS (SELECT DISTINCT s FROM places),
{COMPONENTS_CTE}
SELECT DISTINCT comp.entity, places.s AS record, places.g FROM places JOIN comp ON comp.n = places.s"""

FUSED_ENTITIES_SQL = f"""WITH RECURSIVE {PLACES_CTE},
seeds AS (SELECT DISTINCT s FROM places),
{COMPONENTS_CTE},
{FILE_GRAPHS_CTE},
members AS (
  SELECT comp.entity, places.g, places.s AS record, files.t
  FROM places JOIN comp ON comp.n = places.s LEFT JOIN files ON files.g = places.g),
named AS (
  SELECT m.entity, q.o AS v,
         row_number() OVER (PARTITION BY m.entity ORDER BY m.t DESC NULLS LAST, q.o DESC) AS rn
  FROM members m JOIN quads q ON q.g = m.g AND q.s = m.record AND q.p = '{N.o("name")}'),
cats AS (
  SELECT m.entity, min(q.o) AS category
  FROM members m JOIN quads q ON q.g = m.g AND q.s = m.record AND q.p = '{N.o("category")}' GROUP BY m.entity),
labs AS (
  SELECT e.entity, list_sort(list_distinct(list(q.o))) AS labels
  FROM (SELECT DISTINCT entity, record FROM members) e JOIN quads q ON q.s = e.record AND q.p = '{RDFS_LABEL}'
  GROUP BY e.entity)
SELECT e.entity, named.v AS name, cats.category, coalesce(labs.labels, []::VARCHAR[]) AS labels
FROM (SELECT DISTINCT entity FROM members) e
LEFT JOIN named ON named.entity = e.entity AND named.rn = 1
LEFT JOIN cats ON cats.entity = e.entity
LEFT JOIN labs ON labs.entity = e.entity"""

CLEAN_SLICE_ROWS_SQL = f"""WITH RECURSIVE {PLACES_CTE},
seeds AS (SELECT DISTINCT s FROM places),
{COMPONENTS_CTE},
{FILE_GRAPHS_CTE},
members AS (SELECT comp.entity, places.g, places.s AS record FROM places JOIN comp ON comp.n = places.s),
prov AS (
  SELECT m.entity, list_sort(list_distinct(list(pub.name))) AS provenance
  FROM members m JOIN files ON files.g = m.g JOIN publishers pub ON pub.publisher_id = files.publisher_id AND pub.is_public
  GROUP BY m.entity),
cats AS (
  SELECT m.entity, min(q.o) AS category
  FROM members m JOIN quads q ON q.g = m.g AND q.s = m.record AND q.p = '{N.o("category")}' GROUP BY m.entity)
SELECT '{N.resource}' || e.entity AS id, coalesce(prov.provenance, []::VARCHAR[]) AS provenance,
       coalesce(replace(cats.category, '{N.resource}', '{N.category}'), '{N.category}Other') AS category
FROM (SELECT DISTINCT entity FROM members) e
LEFT JOIN prov ON prov.entity = e.entity LEFT JOIN cats ON cats.entity = e.entity"""

SLICE_ENTITY_RANGE_SQL = f"""WITH RECURSIVE {PLACES_CTE},
seeds AS (SELECT DISTINCT s FROM places),
{COMPONENTS_CTE},
members AS (SELECT comp.entity, places.g, places.s AS record FROM places JOIN comp ON comp.n = places.s),
f AS (
  SELECT m.entity,
         min(CASE WHEN q.p = '{N.o("acheneID")}' THEN q.o END) AS achene,
         min(CASE WHEN q.p = '{N.o("name")}' THEN q.o END) AS name
  FROM members m JOIN quads q ON q.g = m.g AND q.s = m.record GROUP BY m.entity)
SELECT entity, achene, name FROM f WHERE achene IS NOT NULL AND name IS NOT NULL
ORDER BY entity OFFSET 100 LIMIT 100"""

SLICE_PLACES_GEOJSON_SQL = f"""WITH RECURSIVE {PLACES_CTE},
seeds AS (SELECT DISTINCT s FROM places),
{COMPONENTS_CTE},
{FILE_GRAPHS_CTE},
members AS (
  SELECT comp.entity, places.g, places.s AS record, files.t
  FROM places JOIN comp ON comp.n = places.s LEFT JOIN files ON files.g = places.g),
keyed AS (
  SELECT DISTINCT m.entity FROM members m JOIN quads q ON q.g = m.g AND q.s = m.record AND q.p = '{N.o("acheneID")}'),
vals AS (
  SELECT m.entity, q.p, trim(q.o) AS v,
         row_number() OVER (PARTITION BY m.entity, q.p ORDER BY m.t DESC NULLS LAST, m.record DESC, q.o DESC) AS rn
  FROM members m JOIN quads q ON q.g = m.g AND q.s = m.record
  WHERE q.p IN ('{N.o("name")}', '{N.o("category")}', '{N.o("geomPoint")}')),
prov AS (
  SELECT m.entity, list_sort(list_distinct(list(pub.name))) AS provenance
  FROM members m JOIN files ON files.g = m.g JOIN publishers pub ON pub.publisher_id = files.publisher_id AND pub.is_public
  GROUP BY m.entity),
pt AS (
  SELECT entity, regexp_extract(v, '^\\s*POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', ['x', 'y']) AS xy
  FROM vals WHERE rn = 1 AND p = '{N.o("geomPoint")}')
SELECT '{N.resource}' || k.entity AS id, nm.v AS name, coalesce(ct.v, '{N.o("Other")}') AS category,
       coalesce(prov.provenance, []::VARCHAR[]) AS provenance,
       CASE WHEN TRY_CAST(pt.xy.x AS DOUBLE) IS NOT NULL AND TRY_CAST(pt.xy.y AS DOUBLE) IS NOT NULL
            THEN '{{"type":"Point","coordinates":[' || CAST(CAST(pt.xy.x AS DOUBLE) AS VARCHAR) || ','
                 || CAST(CAST(pt.xy.y AS DOUBLE) AS VARCHAR) || ']}}' END AS geometry
FROM keyed k
LEFT JOIN vals nm ON nm.entity = k.entity AND nm.rn = 1 AND nm.p = '{N.o("name")}'
LEFT JOIN vals ct ON ct.entity = k.entity AND ct.rn = 1 AND ct.p = '{N.o("category")}'
LEFT JOIN pt ON pt.entity = k.entity
LEFT JOIN prov ON prov.entity = k.entity"""

MERGE_STATS_SQL = f"""WITH RECURSIVE typed AS (
  SELECT DISTINCT s, o AS class FROM quads WHERE p = '{_RDF_TYPE}' AND starts_with(g, '{_MAPPED}')),
seeds AS (SELECT DISTINCT s FROM typed),
{COMPONENTS_CTE}
SELECT class, count(DISTINCT s) AS records, count(DISTINCT entity) AS entities,
       count(DISTINCT s) - count(DISTINCT entity) AS merged
FROM typed JOIN comp ON comp.n = typed.s GROUP BY class"""

TRIPLES_TO_RECORDS_SQL = f"""WITH pv AS (
  SELECT g, s, p, list_sort(list_distinct(list(o))) AS vals
  FROM quads WHERE starts_with(g, '{_MAPPED}') GROUP BY g, s, p)
SELECT g, s, coalesce(max(CASE WHEN p = '{_RDF_TYPE}' THEN vals END), []::VARCHAR[]) AS types,
       map_from_entries(list(struct_pack(k := p, v := vals))) AS props
FROM pv GROUP BY g, s"""

GRAPH_QUALITY_REPORT_SQL = f"""WITH subj AS (
  SELECT g, s,
    bool_or(p = '{_RDF_TYPE}') AS typed,
    bool_or(p = '{_RDF_TYPE}' AND o = '{_POI}') AS place,
    bool_or(p = '{N.o("acheneID")}') AS has_key,
    bool_or(p = '{N.o("category")}') AS has_cat,
    bool_or(p = '{N.o("category")}' AND NOT regexp_matches(o, 'http://example\\.org/resource/[0-9a-f]{{40}}')) AS legacy_cat,
    bool_or(p IN ('{N.o("latitude")}', '{N.o("longitude")}', '{N.o("geometry")}')) AS legacy_geo,
    bool_or(p = '{N.o("geomPoint")}') AS has_point,
    bool_or(p = '{N.o("geomComplex")}') AS has_complex,
    bool_or(p IN ('{N.o("geomPointProvenance")}', '{N.o("geomPointAccuracy")}')) AS point_meta,
    bool_or(p IN ('{N.o("geomComplexProvenance")}', '{N.o("geomComplexAccuracy")}')) AS complex_meta,
    bool_or(p = '{RDFS_LABEL}') AS has_label,
    bool_or(p = '{N.o("name")}') AS has_name,
    bool_or(p = '{N.o("isInNUTS")}') AS has_region
  FROM quads WHERE starts_with(g, '{_MAPPED}') GROUP BY g, s),
counts AS (
  SELECT g,
    count(*) FILTER (WHERE NOT typed) AS no_type,
    count(*) FILTER (WHERE place AND NOT has_key) AS no_key,
    count(*) FILTER (WHERE place AND NOT has_cat) AS no_category,
    count(*) FILTER (WHERE legacy_cat) AS legacy_category,
    count(*) FILTER (WHERE legacy_geo) AS legacy_geometry,
    count(*) FILTER (WHERE place AND NOT has_point AND NOT has_complex) AS no_geometry,
    count(*) FILTER (WHERE has_point AND NOT point_meta) AS point_no_metadata,
    count(*) FILTER (WHERE has_complex AND NOT complex_meta) AS complex_no_metadata,
    count(*) FILTER (WHERE place AND NOT has_label) AS no_label,
    count(*) FILTER (WHERE place AND NOT has_name) AS no_name,
    count(*) FILTER (WHERE place AND NOT has_region) AS no_region
  FROM subj GROUP BY g)
UNPIVOT counts ON no_type, no_key, no_category, legacy_category, legacy_geometry, no_geometry,
  point_no_metadata, complex_no_metadata, no_label, no_name, no_region INTO NAME "check" VALUE offenders"""

GRAPH_INVENTORY_SQL = f"""SELECT g,
  (SELECT count(*) FROM (SELECT DISTINCT s, p, o, o_kind, datatype, lang FROM quads q2 WHERE q2.g = q.g)) AS triples,
  count(*) AS rows, count(DISTINCT s) AS subjects,
  coalesce(list_sort(list_distinct(list(CASE WHEN p = '{_RDF_TYPE}' THEN o END))), []::VARCHAR[]) AS classes
FROM quads q GROUP BY g"""

REGION_TYPE_COUNTS_SQL = f"""WITH {PLACES_CTE}
SELECT places.g, t.o AS region_type, count(DISTINCT places.s) AS places
FROM places
JOIN (SELECT DISTINCT s, o FROM quads WHERE p = '{N.o("isInNUTS")}') r ON r.s = places.s
LEFT JOIN (SELECT DISTINCT s, o FROM quads WHERE p = '{_RDF_TYPE}') t ON t.s = r.o
GROUP BY places.g, t.o"""

MATCH_EVENT_PLACE_PATTERNS_SQL = f"""SELECT DISTINCT e.s AS event, l.o AS place, n.o AS place_name, r.o AS region
FROM quads e
JOIN quads l ON l.g = e.g AND l.s = e.s AND l.p = '{N.o("location")}'
JOIN quads n ON n.g = e.g AND n.s = l.o AND n.p = '{N.o("name")}'
JOIN quads r ON r.s = l.o AND r.p = '{N.o("isInNUTS")}'
WHERE e.p = '{_RDF_TYPE}' AND e.o = '{N.event_class}'"""

PLACES_WITH_OPTIONAL_PHONE_SQL = f"""WITH {PLACES_CTE}
SELECT DISTINCT places.g, places.s AS place, n.o AS name, ph.o AS phone
FROM places
JOIN quads n ON n.g = places.g AND n.s = places.s AND n.p = '{N.o("name")}'
LEFT JOIN quads ph ON ph.g = places.g AND ph.s = places.s AND ph.p = '{N.o("phone")}'"""

PLACES_MISSING_PROPERTIES_SQL = f"""WITH {PLACES_CTE}
SELECT g, s AS place FROM places
WHERE NOT EXISTS (
  SELECT 1 FROM quads q WHERE q.g = places.g AND q.s = places.s
  AND q.p IN ('{N.o("geomPoint")}', '{N.o("geomComplex")}', '{N.o("latitude")}'))"""

DESCRIBE_RESOURCES_SQL = f"""WITH res AS (
  SELECT DISTINCT o AS resource FROM quads WHERE g = '{N.links}' AND p = '{OWL_SAME_AS}')
SELECT DISTINCT res.resource, q.p, q.o AS value, NULL::VARCHAR AS reverse FROM res JOIN quads q ON q.s = res.resource
UNION
SELECT DISTINCT res.resource, q.p, NULL::VARCHAR, q.s FROM res JOIN quads q ON q.o = res.resource AND q.o_kind = 'iri'"""

UNION_LEGACY_GEOMETRY_SQL = f"""SELECT g, s AS r,
  CASE WHEN p = '{N.o("latitude")}' THEN o END AS lat,
  CASE WHEN p = '{N.o("longitude")}' THEN o END AS lon,
  CASE WHEN p = '{N.o("geometry")}' THEN o END AS geom
FROM quads
WHERE starts_with(g, '{_MAPPED}') AND p IN ('{N.o("latitude")}', '{N.o("longitude")}', '{N.o("geometry")}')"""

PREVIEW_GRAPH_SQL = """WITH top AS (SELECT g FROM quads GROUP BY g ORDER BY count(*) DESC, g LIMIT 1),
t AS (SELECT DISTINCT s, p, o FROM quads WHERE g = (SELECT g FROM top))
SELECT CAST(row_number() OVER (ORDER BY s, p, o) AS INTEGER) AS pos, s, p, o FROM t ORDER BY s, p, o LIMIT 50"""

COMPACT_IRIS_SQL = """WITH iris AS (
  SELECT g AS iri FROM quads UNION SELECT s FROM quads WHERE NOT starts_with(s, '_:')
  UNION SELECT p FROM quads UNION SELECT o FROM quads WHERE o_kind = 'iri'),
pref(prefix, ns) AS (VALUES
  ('rdf', 'http://www.w3.org/1999/02/22-rdf-syntax-ns#'), ('rdfs', 'http://www.w3.org/2000/01/rdf-schema#'),
  ('owl', 'http://www.w3.org/2002/07/owl#'), ('xsd', 'http://www.w3.org/2001/XMLSchema#'),
  ('ont', 'http://example.org/ontology#'), ('res', 'http://example.org/resource/'),
  ('graph', 'http://example.org/graph/'), ('mapped', 'http://example.org/graph/mapped/')),
best AS (
  SELECT iri, prefix, ns, row_number() OVER (PARTITION BY iri ORDER BY length(ns) DESC) AS rn
  FROM iris JOIN pref ON starts_with(iri, ns))
SELECT iris.iri, coalesce(best.prefix || ':' || substr(iris.iri, length(best.ns) + 1), iris.iri) AS compact
FROM iris LEFT JOIN best ON best.iri = iris.iri AND best.rn = 1"""

AUDIT_LABEL_CASE_SQL = None  # Unicode case classes differ between engines; tested with Python's str methods

DROP_GRAPHS_BY_PATTERN_SQL = """SELECT
  count(DISTINCT g) FILTER (WHERE regexp_matches(g, '^http://example\\.org/graph/mapped/[0-3]')) AS dropped_graphs,
  count(*) FILTER (WHERE regexp_matches(g, '^http://example\\.org/graph/mapped/[0-3]')) AS dropped_quads,
  count(*) FILTER (WHERE NOT regexp_matches(g, '^http://example\\.org/graph/mapped/[0-3]')) AS remaining_quads
FROM quads"""

_ESCAPED_O = "replace(replace(replace(replace(replace(o, '\\', '\\\\'), '\"', '\\\"'), chr(10), '\\n'), chr(13), '\\r'), chr(9), '\\t')"

EXPORT_GRAPHS_NQUADS_SQL = f"""SELECT DISTINCT
  CASE WHEN starts_with(s, '_:') THEN s ELSE '<' || s || '>' END || ' <' || p || '> ' ||
  CASE WHEN o_kind = 'iri' THEN '<' || o || '>' WHEN o_kind = 'blank' THEN o
       ELSE '"' || {_ESCAPED_O} || '"' ||
            CASE WHEN datatype IS NOT NULL THEN '^^<' || datatype || '>' WHEN lang IS NOT NULL THEN '@' || lang ELSE '' END
  END || ' <' || g || '> .' AS line
FROM quads"""


MISSING_TRANSLATIONS_SQL = f"""WITH RECURSIVE {PLACES_CTE},
seeds AS (SELECT DISTINCT s FROM places),
{COMPONENTS_CTE},
labels AS (SELECT DISTINCT s, o, lower(lang) AS lang FROM quads WHERE p = '{RDFS_LABEL}' AND starts_with(g, '{_MAPPED}') AND trim(o) <> ''),
e AS (SELECT entity, list(DISTINCT lang) AS langs, coalesce(list_sort(list(DISTINCT o) FILTER (o IS NOT NULL)), []) AS labels
      FROM seeds JOIN comp ON comp.n = seeds.s LEFT JOIN labels ON labels.s = seeds.s GROUP BY entity)
SELECT entity, list_filter(['en', 'it'], lambda x: NOT coalesce(list_contains(langs, x), false)) AS missing, labels
FROM e WHERE len(list_filter(['en', 'it'], lambda x: NOT coalesce(list_contains(langs, x), false))) > 0"""
