"""Records and edges of resources: their rows, and plans whose tasks hold little in memory."""

from __future__ import annotations
from tessera.operators import quality as qa
from tessera.vocab import DEFAULT as N
from tessera.vocab import RDF_TYPE

COLUMNS = "g string, s string, p string, o string, o_kind string"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_take_one_shuffle_of_all_quads(spark):
    g = N.mapped + "a"
    rows = [(g, "x", "name", v, "literal") for v in "bab"] + [(g, "x", RDF_TYPE, "T", "iri"), ("other", "x", "name", "c", "literal")]
    records = qa.triples_to_records(spark.createDataFrame(rows, COLUMNS))
    above, shuffled, below = plan(records).partition("Exchange")
    assert shuffled and "Aggregate" in above and "Exchange" not in below and "Aggregate" not in below
    assert [tuple(r) for r in records.collect()] == [(g, "x", ["T"], {"name": ["a", "b"], RDF_TYPE: ["T"]})]
