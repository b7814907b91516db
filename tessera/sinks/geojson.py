"""GeoJSON sink: features as JSON text and FeatureCollection files.

Each output part file is one valid FeatureCollection with an EPSG:4326 `crs`
member.  Framing (the opening member, separating commas and the closing
bracket) is added per partition by a streaming `mapInPandas`, so no file is
ever assembled in one place and memory stays bounded by one Arrow batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import wkt

CRS = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::4326"}}
_HEAD = '{"type":"FeatureCollection","crs":' + json.dumps(CRS, separators=(",", ":")) + ',"features":['
_TAIL = "]}"


def point_geometry_from_wkt(text: Column) -> Column:
    """GeoJSON Point text from a `POINT(x y)` WKT literal; NULL if not a valid point."""
    k = wkt.kind(text)
    p = wkt.parts(text)
    return F.when((k == "POINT") & p.isNotNull(), wkt.point_geojson(p[0][0][0][0], p[0][0][0][1]))


def feature_text(df: DataFrame, geometry_col: str = "geometry", id_col: str | None = None,
                 properties_col: str | None = None) -> Column:
    """One GeoJSON Feature per row: the geometry JSON text, and all other columns (or a map) as properties."""
    props = [c for c in df.columns if c != geometry_col]
    parts = [F.lit('{"type":"Feature",')]
    if id_col:
        parts.append(F.concat(F.lit('"id":'), F.to_json(F.array(F.col(id_col))).substr(F.lit(2), F.length(F.to_json(F.array(F.col(id_col)))) - 2), F.lit(",")))
    parts += [
        F.lit('"geometry":'),
        F.coalesce(F.col(geometry_col), F.lit("null")),
        F.lit(',"properties":'),
        F.to_json(F.col(properties_col)) if properties_col
        else (F.to_json(F.struct(*[F.col(c) for c in props])) if props else F.lit("{}")),
        F.lit("}"),
    ]
    return F.concat(*parts)


def _frame(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first = True
    yield pd.DataFrame({"value": [_HEAD]})
    for b in batches:
        if b.empty:
            continue
        vals = b["value"].astype(str)
        sep = pd.Series([","] * len(vals))
        if first:
            sep.iloc[0] = ""
            first = False
        yield pd.DataFrame({"value": (sep.values + vals.values).tolist()})
    yield pd.DataFrame({"value": [_TAIL]})


def write_feature_collection(features: DataFrame, path: str, geometry_col: str = "geometry", id_col: str | None = None,
                             properties_col: str | None = None) -> None:
    """Write `features` as FeatureCollection text files, one valid collection per part file."""
    lines = features.select(feature_text(features, geometry_col, id_col, properties_col).alias("value"))
    lines.mapInPandas(_frame, "value string").write.mode("overwrite").text(path)
