"""tessera: data curation and entity integration on Spark.

Loads tabular, geospatial and RDF inputs, cleans them with recipes, maps rows
to triples in named graphs, audits graph quality, links and merges records
that describe the same thing, finds nearby geometries, keeps hash-keyed tables
current with batch and streaming upserts, and exports slices as CSV, RDF or
GeoJSON.  Every operator is a function from DataFrames to DataFrames (or a
`Column` expression), so a whole job is one Catalyst plan.
"""

__all__ = ["session", "vocab"]
