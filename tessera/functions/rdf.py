"""RDF term handling as Column expressions: compact IRIs, N-Triples/N-Quads text.

Serialisation and parsing of one-statement-per-line RDF are string
expressions (`replace`, `regexp_extract`), so writing and loading graphs
never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_iri(iri: Column, prefixes: list[tuple[str, str]]) -> Column:
    """`prefix:rest` for the longest namespace that starts `iri`, else `iri` unchanged."""
    out = iri
    for prefix, ns in sorted(prefixes, key=lambda p: len(p[1])):
        # later (longer) namespaces wrap earlier ones, so the longest match wins
        out = F.when(iri.startswith(ns), F.concat(F.lit(prefix + ":"), F.substring(iri, len(ns) + 1, 1 << 30))).otherwise(out)
    return out


def expand_iri(compact: Column, prefixes: list[tuple[str, str]]) -> Column:
    """Inverse of `compact_iri` for the same prefix list."""
    out = compact
    for prefix, ns in prefixes:
        head = prefix + ":"
        out = F.when(compact.startswith(head), F.concat(F.lit(ns), F.substring(compact, len(head) + 1, 1 << 30))).otherwise(out)
    return out


def escape_literal(text: Column) -> Column:
    """Escape backslash, double quote, newline, carriage return and tab for N-Triples."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    out = F.replace(out, F.lit("\r"), F.lit("\\r"))
    return F.replace(out, F.lit("\t"), F.lit("\\t"))


def unescape_literal(text: Column) -> Column:
    """Inverse of `escape_literal` (the escapes are decoded left to right)."""
    def decode(part: Column) -> Column:
        for written, meant in (('\\"', '"'), ("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t")):
            part = F.replace(part, F.lit(written), F.lit(meant))
        return part

    # Between two escaped backslashes every other backslash begins an escape.
    return F.array_join(F.transform(F.split(text, r"\\\\"), decode), "\\")


def resource_term(value: Column) -> Column:
    """`_:label` for blank nodes, `<iri>` otherwise."""
    return F.when(value.startswith("_:"), value).otherwise(F.concat(F.lit("<"), value, F.lit(">")))


def object_term(o: Column, kind: Column, datatype: Column, lang: Column) -> Column:
    literal = F.concat(
        F.lit('"'),
        escape_literal(o),
        F.lit('"'),
        F.when(datatype.isNotNull(), F.concat(F.lit("^^<"), datatype, F.lit(">")))
        .when(lang.isNotNull(), F.concat(F.lit("@"), lang))
        .otherwise(F.lit("")),
    )
    return F.when(kind == "iri", F.concat(F.lit("<"), o, F.lit(">"))).when(kind == "blank", o).otherwise(literal)


def ntriple_line() -> Column:
    """`<s> <p> O .` from the quad columns."""
    return F.concat_ws(
        " ",
        resource_term(F.col("s")),
        F.concat(F.lit("<"), F.col("p"), F.lit(">")),
        object_term(F.col("o"), F.col("o_kind"), F.col("datatype"), F.col("lang")),
        F.lit("."),
    )


def nquad_line() -> Column:
    """`<s> <p> O <g> .` from the quad columns."""
    return F.concat_ws(
        " ",
        resource_term(F.col("s")),
        F.concat(F.lit("<"), F.col("p"), F.lit(">")),
        object_term(F.col("o"), F.col("o_kind"), F.col("datatype"), F.col("lang")),
        F.concat(F.lit("<"), F.col("g"), F.lit(">")),
        F.lit("."),
    )


# One statement per line: subject, predicate, object, optional graph.  A term
# is an <iri>, a blank node _:label, a prefixed name p:local (subject,
# predicate, object) or a literal "..." with an optional ^^datatype or @lang.
_IRI = r"<([^<>\s]*)>"
_PNAME = r"([A-Za-z][\w.-]*)?:([^\s<>\"]*)"
_TERM = rf"(?:{_IRI}|(_:[^\s<>\"]+)|{_PNAME})"
_LITERAL = r'"((?:[^"\\]++|\\.)*+)"(?:\^\^(?:<([^<>\s]*)>|([A-Za-z][\w.-]*)?:([^\s<>"]*))|@([A-Za-z]+(?:-[A-Za-z0-9]+)*))?'
STATEMENT = rf"^\s*{_TERM}\s+{_TERM}\s+(?:{_TERM}|{_LITERAL})\s*(?:{_IRI}\s*)?\.\s*$"
PREFIX_LINE = r"^\s*@prefix\s+([A-Za-z][\w.-]*)?:\s*<([^<>\s]*)>\s*\.\s*$"
