"""Jobs over raw event tables: keys, cleaning, contacts, profiles, row numbers, mapping and export.

Raw event rows are the cells of many event CSV files loaded as strings,
one row per data line, with `file_id` and `row_num`.  The jobs here apply
the recipes' cell functions, profile the columns, number rows per file,
map rows to triples (directly, or to the Event vocabulary) and export a
file's table as CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import ids
from tessera.functions import text as tx
from tessera.operators import catalog as cat
from tessera.operators import graphs as gr
from tessera.operators import tables as tb
from tessera.session import new_output_dir, read_table, staged
from tessera.sinks.folders import write_line_folders
from tessera.vocab import DEFAULT, RDF_TYPE, XSD_DATETIME

N = DEFAULT

# The cell columns of a raw event table, in table order.
EVENT_COLUMNS = [
    "category", "city", "title", "url", "price", "hours", "website", "phone",
    "location", "address", "date", "notes", "email", "organizer", "other_info", "fax",
]
RECORD_KEY_SALT = "events-salt"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_rows")


def derive_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a salted SHA-1 record key of the title after it (`achene`)."""
    ev = _events(spark, tables_dir).select("file_id", "row_num", "title")
    return tb.add_column(ev, "achene", tx.salted_key(RECORD_KEY_SALT, "title"), index=3)


def clean_titles(df: DataFrame) -> DataFrame:
    """Title and city rewritten in place: squashed white space, title case, province code removed from the city."""
    out = tb.transform_column(df, "title", tx.title_case("title"))
    return tb.transform_column(out, "city", tx.title_case(tx.strip_province("city")))


def transform_event_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event titles and cities cleaned in place, originals kept where a rewrite fails."""
    return clean_titles(_events(spark, tables_dir).select("file_id", "row_num", "title", "city"))


def parse_event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-first event dates with optional times parsed to timestamps."""
    ev = _events(spark, tables_dir)
    return ev.select("file_id", "row_num", "date", tx.parse_date("date").alias("start"))


def extract_event_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone digits, first e-mail address and normalised web address of each event row."""
    ev = _events(spark, tables_dir)
    return ev.select(
        "file_id", "row_num",
        tx.phone_digits("phone").alias("phone"),
        tx.first_email("email").alias("email"),
        tx.web_address("website").alias("website"),
    )


def profile_event_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column statistics of the raw event table."""
    return tb.profile_table(_events(spark, tables_dir), EVENT_COLUMNS)


def row_index_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based row number per file, ordered by row number and then every cell."""
    ev = _events(spark, tables_dir)
    return tb.with_row_index(ev, "file_id", ["row_num", *EVENT_COLUMNS]).select("file_id", "row_num", "idx")


def _file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct `(file_id, item, tid)`: item IRI and table id of every archive file whose dataset exists."""
    files = read_table(spark, tables_dir, "archive_files").select("file_id", "dataset_id", "file_target")
    ds = read_table(spark, tables_dir, "datasets").select("dataset_id", "publisher_id")
    return files.join(ds, "dataset_id").select(
        "file_id",
        ids.item_iri("publisher_id", "dataset_id", "file_id").alias("item"),
        ids.table_id("publisher_id", "dataset_id", "file_target").alias("tid"),
    ).distinct()


def direct_map_event_rows(spark: SparkSession, tables_dir: str, write: bool = True,
                          store_path: str | None = None) -> DataFrame:
    """Raw-graph triples of every event row: ownership plus one triple per non-NULL cell.

    When writing, each produced raw graph replaces its namesake in the store
    at `store_path` (a new store under the shared folder when None).
    """
    ev = _events(spark, tables_dir).dropDuplicates(["file_id", "row_num"])
    rows = ev.join(_file_ids(spark, tables_dir), "file_id")
    quads = tb.table_to_triples(
        rows, F.col("row_num"), F.col("item"), ids.raw_graph(F.col("tid")), EVENT_COLUMNS,
        N.o("belongs_to_archiveItem"),
    )
    if write:
        return gr.replace_in_store(quads, store_path or new_output_dir(spark, "direct_map_event_rows"))
    return quads


def event_triples(rows: DataFrame) -> DataFrame:
    """Event vocabulary triples of cleaned rows `(g, s, title, date, city, email)`, all made in one pass over the rows."""
    email_token = F.lower(F.get(F.filter(F.split(F.trim("email"), r"\s+"), lambda t: t.contains("@")), 0))

    def triple(p: str, o: Column, kind: str = "literal", datatype: str | None = None, lang: str | None = None) -> Column:
        return F.struct(
            F.lit(p).alias("p"), o.alias("o"), F.lit(kind).alias("o_kind"),
            F.lit(datatype).cast("string").alias("datatype"), F.lit(lang).cast("string").alias("lang"),
        )

    triples = F.array(
        triple(RDF_TYPE, F.lit(N.event_class), "iri"),
        triple(N.o("name"), tx.title_case("title"), lang="it"),
        triple(N.o("startDate"), tx.iso_datetime(tx.parse_date("date")), datatype=XSD_DATETIME),
        triple(N.o("locality"), F.trim("city")),
        triple(N.o("email"), email_token),
    )
    return rows.select("g", "s", F.inline(triples)).where(F.col("o").isNotNull() & (F.trim("o") != ""))


def map_event_rows_to_graph(spark: SparkSession, tables_dir: str, write: bool = True,
                            store_path: str | None = None) -> DataFrame:
    """Clean event rows and map them to Event triples in each file's mapped graph.

    When writing, the produced graphs replace their namesakes in the
    quad store at `store_path` (a new store under the shared
    folder when None); other graphs of the store are not touched.
    """
    ev = _events(spark, tables_dir).dropDuplicates(["file_id", "row_num"])
    rows = ev.join(_file_ids(spark, tables_dir), "file_id").select(
        ids.mapped_graph(F.col("tid")).alias("g"),
        F.concat(F.col("item"), F.lit("/m/"), F.col("row_num").cast("string")).alias("s"),
        "title", "date", "city", "email",
    )
    quads = event_triples(rows)
    if write:
        return gr.replace_in_store(quads, store_path or new_output_dir(spark, "map_event_rows_to_graph"))
    return quads


def write_table_csv(df: DataFrame, path: str, columns: list[str], part_col: str = "file_id") -> None:
    """Write each `part_col` value's rows as UTF-8 CSV with a header, one folder per value.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; NULL is an empty field and an empty string is `""`.  Rows are
    written in `row_num` order; a large table spans several part files.
    """
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))

    lines = df.select(F.col(part_col).alias("part"), F.concat_ws(",", *map(field, columns)).alias("line"), "row_num")
    write_line_folders(lines, path, "row_num", "csv", header=",".join(columns))


# Stands in for a quoted empty field while reading, so it is not taken for NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_table_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back tables written by `write_table_csv` as strings, NULL and empty string kept apart."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(f"{schema}, part bigint")
        .csv(path)
    )
    return df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def export_table_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every file's raw table as CSV (one folder per file) and return the rows read back."""
    columns = ["file_id", "row_num", *EVENT_COLUMNS]
    path = new_output_dir(spark, "export_table_csv")
    write_table_csv(_events(spark, tables_dir), path, columns)
    back = read_table_csv(spark, path, columns)
    return back.select(
        F.col("file_id").cast("bigint").alias("file_id"), F.col("row_num").cast("bigint").alias("row_num"),
        "title", "notes", "email",
    )


def town_names(recipes: DataFrame) -> DataFrame:
    """`(name, match_id, match_name)` for each trimmed, lower-cased name of a town learnt from reconciliation steps.

    Original texts and matched names both count.  A name shared by several
    towns belongs to the smallest id; a town is called by its smallest name.
    """
    aliases = cat.extract_aliases(recipes, N.resource)
    towns = aliases.groupBy("match_id").agg(F.min("match_name").alias("match_name"))
    names = aliases.select("match_id", F.explode(F.array("similar", "match_name")).alias("name"))
    names = names.select("match_id", F.lower(F.trim("name")).alias("name")).where(F.col("name") != "")
    return names.groupBy("name").agg(F.min("match_id").alias("match_id")).join(towns, "match_id")


def reconcile_event_cities(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The known town that each event row's city names, if any.

    When writing, cities without a match go to a report with their number of rows.
    """
    events = _events(spark, tables_dir).select("file_id", "row_num", "city", F.lower(F.trim("city")).alias("name"))
    found = events.join(town_names(read_table(spark, tables_dir, "recipes")), "name", "left")
    if write:
        found = staged(found, "reconcile_event_cities")
        unmatched = found.where(F.col("match_id").isNull() & (F.col("name") != "")).groupBy("city").agg(F.count("*").alias("rows"))
        unmatched.write.parquet(new_output_dir(spark, "unmatched_cities"))
    return found.select("file_id", "row_num", "city", "match_id", "match_name")


def build_event_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event once: title, city and start with its listings, web addresses and the public sources that list it.

    Rows without a title or a start are no events.  Private sources are not named.
    """
    files, datasets, publishers = (read_table(spark, tables_dir, t) for t in ("archive_files", "datasets", "publishers"))
    public = publishers.where("is_public").select("publisher_id", F.col("name").alias("source"))
    sources = files.join(datasets, "dataset_id").join(public, "publisher_id").select("file_id", "source")
    rows = clean_titles(_events(spark, tables_dir).select("file_id", "row_num", "title", "city", "url", tx.parse_date("date").alias("start")))
    events = rows.where((F.col("title") != "") & F.col("start").isNotNull()).withColumn("city", F.nullif("city", F.lit("")))
    # Counted per file first, so an event that a file repeats very often costs one row of that file.
    key = ["title", "city", "start"]
    by_file = events.groupBy(*key, "file_id").agg(
        F.count_distinct("row_num").alias("listings"), F.collect_set(F.when(F.trim("url") != "", F.trim("url"))).alias("urls")
    )
    return by_file.join(sources, "file_id", "left").groupBy(*key).agg(
        F.sum("listings").alias("listings"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("urls")))).alias("urls"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables stating what each job returns.

_CELLS = ", ".join(EVENT_COLUMNS)


def _title_case_sql(x: str) -> str:
    # The first letter takes its Unicode title-case form ('ß' becomes 'Ss').
    squashed = f"trim(regexp_replace({x}, '\\s+', ' ', 'g'))"
    return (f"array_to_string(list_transform(string_split({squashed}, ' '), "
            f"lambda w: CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END || lower(w[2:])), ' ')")


DERIVE_RECORD_KEYS_SQL = f"""SELECT file_id, row_num, title, sha1('{RECORD_KEY_SALT}' || title) AS achene FROM event_rows"""

TRANSFORM_EVENT_TITLES_SQL = f"""SELECT file_id, row_num, {_title_case_sql('title')} AS title,
  {_title_case_sql("regexp_replace(trim(city), '\\s\\([A-Z]{2}\\)$', '')")} AS city FROM event_rows"""

_DATE = "trim(date)"
_PARSED_DATE = f"""CASE
  WHEN regexp_full_match({_DATE}, '(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}}) (\\d{{1,2}}):(\\d{{2}})') THEN
    try_strptime(regexp_replace({_DATE}, '^(\\d+)/(\\d+)/(\\d+) (\\d+):(\\d+)$', '\\3-\\2-\\1 \\4:\\5'), '%Y-%m-%d %H:%M')
  WHEN regexp_full_match({_DATE}, '(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}}) ore (\\d{{1,2}})\\.(\\d{{2}})') THEN
    try_strptime(regexp_replace({_DATE}, '^(\\d+)/(\\d+)/(\\d+) ore (\\d+)\\.(\\d+)$', '\\3-\\2-\\1 \\4:\\5'), '%Y-%m-%d %H:%M')
  WHEN regexp_full_match({_DATE}, '(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})') THEN
    try_strptime(regexp_replace({_DATE}, '^(\\d+)/(\\d+)/(\\d+)$', '\\3-\\2-\\1'), '%Y-%m-%d')
  WHEN regexp_full_match({_DATE}, '(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})') THEN try_strptime({_DATE}, '%Y-%m-%d')
END"""

PARSE_EVENT_DATES_SQL = f"""SELECT file_id, row_num, date, CAST({_PARSED_DATE} AS TIMESTAMP) AS start FROM event_rows"""

EXTRACT_EVENT_CONTACTS_SQL = """WITH d AS (
  SELECT file_id, row_num, phone, email, website, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM event_rows),
p AS (SELECT *, CASE WHEN starts_with(phone, '+39') OR starts_with(phone, '(+39)') THEN digits[3:] ELSE digits END AS local FROM d)
SELECT file_id, row_num, CASE WHEN length(local) >= 6 THEN local END AS phone,
  lower(nullif(regexp_extract(email, '[\\pL\\pN._-]+@[\\pL\\pN._-]*\\.[\\pL\\pN._-]*', 0), '')) AS email,
  CASE WHEN trim(website) = '' THEN NULL
       WHEN regexp_matches(lower(trim(website)), '^[a-z][a-z0-9+.-]*://') THEN lower(trim(website))
       ELSE 'http://' || lower(trim(website)) END AS website
FROM p"""

PROFILE_EVENT_COLUMNS_SQL = f"""WITH long AS (
  SELECT "column", value FROM (SELECT {_CELLS} FROM event_rows) UNPIVOT INCLUDE NULLS (value FOR "column" IN ({_CELLS}))),
pv AS (SELECT "column", value, count(*) AS n FROM long GROUP BY ALL),
top AS (SELECT "column", list(value ORDER BY n DESC, value) FILTER (WHERE rn <= 5) AS top FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rn FROM pv WHERE value IS NOT NULL) GROUP BY ALL)
SELECT pv."column", sum(n) AS rows, coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS nulls,
  coalesce(sum(n) FILTER (WHERE regexp_full_match(value, '\\s*')), 0) AS blanks,
  count(value) AS "distinct", CAST(max(length(value)) AS INTEGER) AS max_length, min(value) AS min, max(value) AS max,
  coalesce(any_value(top.top), []::VARCHAR[]) AS top
FROM pv LEFT JOIN top USING ("column") GROUP BY pv."column\""""

ROW_INDEX_PER_FILE_SQL = f"""SELECT file_id, row_num,
  row_number() OVER (PARTITION BY file_id ORDER BY row_num, {', '.join(c + ' NULLS FIRST' for c in EVENT_COLUMNS)}) - 1 AS idx
FROM event_rows"""

_FILE_IDS_CTE = """f AS (
  SELECT a.file_id, 'http://example.org/source-' || d.publisher_id || '/dataset-' || d.dataset_id || '/archive-item-' || a.file_id AS item,
         md5(CAST(d.publisher_id AS VARCHAR) || '-' || CAST(d.dataset_id AS VARCHAR) || '-' || a.file_target) AS tid
  FROM archive_files a JOIN datasets d USING (dataset_id))"""

DIRECT_MAP_EVENT_ROWS_SQL = f"""WITH {_FILE_IDS_CTE},
r AS (SELECT DISTINCT e.*, f.item, f.tid FROM event_rows e JOIN f USING (file_id))
SELECT DISTINCT 'http://example.org/graph/raw/' || tid AS g, item || '/r/' || row_num AS s,
  'http://example.org/ontology#belongs_to_archiveItem' AS p, item AS o, 'iri' AS o_kind, NULL::VARCHAR AS datatype, NULL::VARCHAR AS lang
FROM r
UNION
SELECT 'http://example.org/graph/raw/' || tid, item || '/r/' || row_num, item || '#' || "column", value, 'literal', NULL, NULL
FROM (SELECT * FROM r UNPIVOT (value FOR "column" IN ({_CELLS})))"""

MAP_EVENT_ROWS_TO_GRAPH_SQL = f"""WITH {_FILE_IDS_CTE},
r AS (SELECT DISTINCT 'http://example.org/graph/mapped/' || f.tid AS g, f.item || '/m/' || e.row_num AS s, e.title, e.date, e.city, e.email
      FROM event_rows e JOIN f USING (file_id)),
t AS (
  SELECT g, s, '{RDF_TYPE}' AS p, '{N.event_class}' AS o, 'iri' AS o_kind, NULL::VARCHAR AS datatype, NULL::VARCHAR AS lang FROM r
  UNION ALL SELECT g, s, '{N.o("name")}', {_title_case_sql('title')}, 'literal', NULL, 'it' FROM r
  UNION ALL SELECT g, s, '{N.o("startDate")}', strftime({_PARSED_DATE}, '%Y-%m-%dT%H:%M:%S'), 'literal', '{XSD_DATETIME}', NULL FROM r
  UNION ALL SELECT g, s, '{N.o("locality")}', trim(city), 'literal', NULL, NULL FROM r
  UNION ALL SELECT g, s, '{N.o("email")}', lower(list_filter(regexp_split_to_array(trim(email), '\\s+'), lambda x: contains(x, '@'))[1]), 'literal', NULL, NULL FROM r)
SELECT DISTINCT * FROM t WHERE o IS NOT NULL AND trim(o) <> ''"""

EXPORT_TABLE_CSV_SQL = "SELECT file_id, row_num, title, notes, email FROM event_rows"

RECONCILE_EVENT_CITIES_SQL = """WITH st AS (
  SELECT json_extract(r.history, '$[' || (s.i - 1) || ']') AS step
  FROM recipes r, LATERAL (SELECT generate_series AS i FROM generate_series(1, CAST(json_array_length(r.history) AS BIGINT))) s),
aliases AS (SELECT step->>'$.operation.similarValue' AS a, step->>'$.operation.match.id' AS id, step->>'$.operation.match.name' AS b
  FROM st WHERE step->>'$.operation.op' = 'core/recon' AND starts_with(step->>'$.operation.match.id', 'http://example.org/resource/')),
names AS (SELECT lower(trim(n)) AS n, min(id) AS id FROM (SELECT a AS n, id FROM aliases UNION ALL SELECT b, id FROM aliases) WHERE trim(n) <> '' GROUP BY 1)
SELECT e.file_id, e.row_num, e.city, names.id AS match_id, (SELECT min(b) FROM aliases WHERE aliases.id = names.id) AS match_name
FROM event_rows e LEFT JOIN names ON lower(trim(e.city)) = names.n"""

BUILD_EVENT_CALENDAR_SQL = f"""WITH e AS (
  SELECT t.file_id, t.row_num, t.title, nullif(t.city, '') AS city, d.start, nullif(trim(d.url), '') AS url
  FROM (SELECT DISTINCT * FROM ({TRANSFORM_EVENT_TITLES_SQL})) t
  JOIN (SELECT DISTINCT file_id, row_num, url, CAST({_PARSED_DATE} AS TIMESTAMP) AS start FROM event_rows) d USING (file_id, row_num)
  WHERE t.title <> '' AND d.start IS NOT NULL),
p AS (SELECT f.file_id, p.name FROM archive_files f JOIN datasets USING (dataset_id) JOIN publishers p USING (publisher_id) WHERE p.is_public)
SELECT title, city, start, count(DISTINCT (e.file_id, row_num)) AS listings,
  coalesce(list_sort(list(DISTINCT url) FILTER (url IS NOT NULL)), []) AS urls,
  coalesce(list_sort(list(DISTINCT p.name) FILTER (p.name IS NOT NULL)), []) AS sources
FROM e LEFT JOIN p USING (file_id) GROUP BY title, city, start"""
