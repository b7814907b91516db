"""File sources: triple files round trip, charsets, ZIP members, workbooks, delimited dialects, scrapes."""

from __future__ import annotations

import codecs
import gzip
import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F
from tessera.sources import catalogs as cg


def _workbook(rows, shared=True) -> bytes:
    """A made-up workbook: shared strings for the header, inline strings with padding for data."""
    strings = rows[0]
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    cells = ['<row r="1">' + "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(strings))) + "</row>"]
    for r, vals in enumerate(rows[1:], start=2):
        cells.append(f'<row r="{r}">' + "".join(
            f'<c r="{chr(65 + i)}{r}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
            for i, v in enumerate(vals) if v is not None) + "</row>")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(cells)}</sheetData></worksheet>")
    return buf.getvalue()


def test_catalog_scrapes(spark):
    # Made-up catalog documents.
    html = ('<table><tr><th>x</th></tr><tr><td><h1>Musei</h1><p>Elenco</p><p class="curator">Ufficio</p>'
            '<p class="tags">arte, ,Arte</p></td><td><a href="http://a/1.csv">a</a><a href="http://a/2.csv">b</a></td>'
            '<td><img src="/img/cc-by.png"/></td></tr><tr><td>no heading</td></tr></table>')
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    rows = cg.listing_catalog_rows(cg.extract_listings(pages)).orderBy("link_pos").collect()
    assert [(r.title, r.curator, r.tags, r.license, r.download) for r in rows] == [
        ("Musei", "Ufficio", ["arte", "Arte"], "cc-by", "http://a/1.csv"),
        ("Musei", "Ufficio", ["arte", "Arte"], "cc-by", "http://a/2.csv")]
    xml = ('<m:doc xmlns:m="urn:x"><m:t> first </m:t><m:t> last </m:t><m:e></m:e></m:doc>')
    docs = spark.createDataFrame([(1, xml)], "id long, xml string")
    out = cg.extract_xml_fields(docs, [("t", "/doc/t"), ("e", "/doc/e"), ("missing", "/doc/zz")]).first()
    assert out.fields == {"t": "last"}
    doc = ('{"results":[{"resource":{"id":"ab-12","name":" N ","attribution":"C","license":"L",'
           '"columns_field_name":["a","b"],"columns_datatype":["text","number"]},'
           '"classification":{"tags":["x"],"domain_tags":["x","y"]},"metadata":{"domain":"d.example.org"}}]}')
    cat, cols = cg.normalize_portal_search(spark.createDataFrame([(1, doc)], "publisher_id long, json string"))
    r = cat.first()
    assert (r.url, r.download, r.name, r.tags) == ("https://d.example.org/d/ab-12",
                                                   "https://d.example.org/api/views/ab-12/rows.csv?accessType=DOWNLOAD",
                                                   "N", ["x", "y"])
    assert [tuple(c) for c in cols.orderBy("position").collect()] == [("ab-12", 0, "a", "text"), ("ab-12", 1, "b", "number")]


def test_escaped_literals_read_back(spark):
    from pyspark.sql import functions as F

    from tessera.functions.rdf import escape_literal, unescape_literal

    texts = ["", "\\", "\\n", "\\\\n", 'a"b\n\t\r', "", "\\\\", 'x\\"']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(unescape_literal(escape_literal(F.col("t")))).collect()] == texts


def test_listing_keeps_every_link(spark):
    from tessera.sources.catalogs import extract_listings

    links = "".join(f'<a href="http://example.org/{i}">x</a>' for i in range(5))
    pages = spark.createDataFrame([(1, f"<table><tr><td><h1>Data</h1>{links}</td></tr></table>")], "page_id long, html string")
    assert [len(r.links) for r in extract_listings(pages).collect()] == [5]
