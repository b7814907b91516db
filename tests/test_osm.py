"""OpenStreetMap XML: odd elements of a file made up for this test."""

from __future__ import annotations

import tempfile

from tessera.sources import osm

TEXT = """<?xml version='1.0' encoding='UTF-8'?>
<osm version="0.6">
<node id="1" lat="45.10000000000001" lon="-0.1" version="2" timestamp="2014-01-02T03:04:05.000006Z"/>
<node id="2" lat="1e-7" lon="9" version="1" timestamp="2014-01-02T03:04:05Z">
  <tag k="name" v=" Caff&#232; &amp; &lt;Bar&gt;&#10;&quot;Da Nò&quot; "/><tag k="note" v=""/><tag k="note" v="last"/></node>
<way id="7" timestamp="2014-01-02T03:04:05Z"><nd ref="2"/><nd ref="1"/><nd ref="2"/><tag k="area" v="yes"/></way>
<way id="8" timestamp="2014-01-02T03:04:05Z"></way>
<relation id="9"><member type="way" ref="7" role=""/></relation>
</osm>
"""


def test_odd_elements(spark):
    folder = tempfile.mkdtemp(prefix="osm-")
    with open(f"{folder}/a.osm", "w", encoding="utf-8") as f:
        f.write(TEXT)
    nodes = {r.id: r for r in osm.read_nodes(spark, folder).collect()}
    assert {i: (r.lat, r.lon, r.version) for i, r in nodes.items()} == {1: (45.10000000000001, -0.1, 2), 2: (1e-7, 9.0, 1)}
    assert nodes[1].tags == {} and nodes[1].changed.microsecond == 6
    assert nodes[2].tags == {"name": ' Caffè & <Bar>\n"Da Nò" ', "note": "last"}
    ways = {r.id: (r.refs, r.tags) for r in osm.read_ways(spark, folder).collect()}
    assert ways == {7: ([2, 1, 2], {"area": "yes"}), 8: ([], {})}
