"""Catalog scrapes: portal search results, XML metadata records and HTML listing pages.

Portal results are nested JSON flattened with `from_json` and `explode`;
XML records are read with Spark's XPath functions; HTML pages are parsed
inside tasks with the standard-library HTML parser (one page per row), and
the links they list become catalog rows with a native `explode`.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------- portal search results

SEARCH_SCHEMA = (
    "struct<results:array<struct<resource:struct<id:string,name:string,description:string,attribution:string,"
    "license:string,columns_field_name:array<string>,columns_datatype:array<string>>,"
    "classification:struct<tags:array<string>,domain_tags:array<string>>,metadata:struct<domain:string>,"
    "permalink:string>>>"
)


def normalize_portal_search(docs: DataFrame, text_col: str = "json") -> tuple[DataFrame, DataFrame]:
    """Flatten portal search documents into `(catalog rows, column listing)`.

    Catalog rows: `view_id, url, download, name, curator, license, description,
    tags`; the url is the result's permalink, else `https://{domain}/d/{id}`,
    and the download is the view's CSV export.  The column listing holds
    `view_id, position, field_name, data_type`.
    """
    parsed = docs.select("*", F.explode(F.from_json(F.col(text_col), SEARCH_SCHEMA)["results"]).alias("r"))
    res = F.col("r.resource")
    domain = F.col("r.metadata.domain")
    base = F.format_string("https://%s", domain)
    tags = F.array_distinct(F.concat(
        F.coalesce(F.col("r.classification.tags"), F.array().cast("array<string>")),
        F.coalesce(F.col("r.classification.domain_tags"), F.array().cast("array<string>")),
    ))
    rows = parsed.select(
        *[c for c in docs.columns if c != text_col],
        res["id"].alias("view_id"),
        F.coalesce(F.col("r.permalink"), F.format_string("%s/d/%s", base, res["id"])).alias("url"),
        F.format_string("%s/api/views/%s/rows.csv?accessType=DOWNLOAD", base, res["id"]).alias("download"),
        F.trim(res["name"]).alias("name"),
        F.trim(res["attribution"]).alias("curator"),
        F.trim(res["license"]).alias("license"),
        res["description"].alias("description"),
        tags.alias("tags"),
    )
    columns = parsed.select(
        res["id"].alias("view_id"),
        F.posexplode(F.arrays_zip(res["columns_field_name"].alias("f"), res["columns_datatype"].alias("t"))).alias("position", "c"),
    ).select("view_id", "position", F.col("c.f").alias("field_name"), F.col("c.t").alias("data_type"))
    return rows, columns


# ---------------------------------------------------------------- XML metadata


def strip_namespaces(xml: Column) -> Column:
    """Drop namespace prefixes from element names, so unprefixed XPath steps match."""
    return F.regexp_replace(F.regexp_replace(xml, r"<(/?)[A-Za-z_][\w.-]*:", "<$1"), r"\sxmlns(:\w+)?=\"[^\"]*\"", "")


def extract_xml_fields(docs: DataFrame, rules: list[tuple[str, str]], xml_col: str = "xml") -> DataFrame:
    """Apply `(label, xpath)` rules to each document: `fields map<label, value>`.

    A value is the text of the last node the path matches, trimmed; a label
    whose path matches nothing (or only blank text) is omitted.
    """
    xml = strip_namespaces(F.col(xml_col))
    pairs = []
    for label, path in rules:
        value = F.trim(F.xpath_string(xml, F.lit(f"({path})[last()]")))
        pairs += [F.lit(label), value]
    fields = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull() & (v != ""))
    return docs.select(*[c for c in docs.columns if c != xml_col], fields.alias("fields"))


# ---------------------------------------------------------------- HTML listings


class _ListingParser(HTMLParser):
    """Collects, per table row holding an `h1`, its title, text, links, curator, tags and licence image."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.records: list[dict] = []
        self.row: dict | None = None
        self.field: str | None = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "tr":
            self.row = {"title": "", "description": "", "links": [], "curator": "", "tags": "", "license": None, "h1": False}
        elif self.row is None:
            return
        elif tag == "h1":
            self.row["h1"], self.field = True, "title"
        elif tag == "p":
            self.field = a.get("class") if a.get("class") in ("curator", "tags") else "description"
        elif tag == "a" and a.get("href"):
            self.row["links"].append(a["href"])
        elif tag == "img" and a.get("src"):
            name = a["src"].rsplit("/", 1)[-1]
            self.row["license"] = name.rsplit(".", 1)[0] if "." in name else name

    def handle_endtag(self, tag):
        if tag in ("h1", "p"):
            self.field = None
        elif tag == "tr" and self.row is not None:
            if self.row.pop("h1"):
                self.records.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.row is not None and self.field:
            self.row[self.field] += data


def _parse_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        out = []
        for page_id, html in zip(b["page_id"], b["html"]):
            p = _ListingParser()
            p.feed(html or "")
            for i, r in enumerate(p.records):
                out.append((page_id, i, r["title"].strip(), r["description"].strip(), r["links"],
                            r["curator"].strip() or None, r["tags"], r["license"]))
        yield pd.DataFrame(out, columns=["page_id", "position", "title", "description", "links", "curator", "tags", "license"])


LISTING_SCHEMA = ("page_id long, position int, title string, description string, links array<string>, "
                  "curator string, tags string, license string")


def extract_listings(pages: DataFrame) -> DataFrame:
    """One record per listing-table row with a heading: title, description, all links, curator, tags, licence."""
    recs = pages.select("page_id", "html").mapInPandas(_parse_pages, LISTING_SCHEMA)
    return recs.withColumn(
        "tags", F.coalesce(F.array_distinct(F.filter(F.transform(F.split("tags", ","), lambda t: F.trim(t)), lambda t: t != "")),
                           F.array().cast("array<string>"))
    )


def listing_catalog_rows(listings: DataFrame) -> DataFrame:
    """One catalog row per link of each listing record."""
    return listings.select("*", F.posexplode("links").alias("link_pos", "download")).drop("links")
