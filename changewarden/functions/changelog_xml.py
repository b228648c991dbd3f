"""Parse includes, database tags and scripts from XML changelogs.

Spark's XPath functions fail the task on malformed XML, and malformed changelogs are common here,
so the content is parsed with expat in Arrow batches. Expat does not load external entities or
schemas unless a handler is registered, and this module registers none.
"""

from collections.abc import Callable
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from changewarden.functions.text import ColumnOrName

_SUMMARY_FIELD_KINDS = {
    "includes": {"include"},
    "tags": {"tag"},
    "scripts": {"script", "rollback"},
}
_SUMMARY_TYPE = pa.struct(dict.fromkeys(_SUMMARY_FIELD_KINDS, pa.list_(pa.string())))
_ENTRY_TYPE = pa.struct(
    {"kind": pa.string(), "value": pa.string(), "is_relative": pa.bool_()}
)


def _read_entries(content: str | None) -> list[tuple] | None:
    if content is None:
        return None
    entries, element_stack = [], []

    def handle_start_element(name: str, attributes: dict) -> None:
        element_stack.append(name.rpartition(":")[2])
        is_relative = attributes.get("relativeToChangelogFile") == "true"
        match element_stack:
            case [_, "include"]:
                entries.append(("include", attributes.get("file", ""), is_relative))
            case [_, "includeAll"]:
                entries.append(("folder", attributes.get("path", ""), is_relative))
            case [_, "changeSet", "tagDatabase"]:
                entries.append(("tag", attributes.get("tag", ""), False))
            case [_, "changeSet", *ancestors, "sqlFile"]:
                kind = "rollback" if "rollback" in ancestors else "script"
                entries.append((kind, attributes.get("path", ""), is_relative))

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda name: element_stack.pop()
    try:
        parser.Parse(content, True)
    except expat.ExpatError:
        return None
    return entries


def _summarize(content: str | None) -> tuple | None:
    if (entries := _read_entries(content)) is None:
        return None
    return tuple(
        [value for kind, value, _ in entries if kind in kinds]
        for kinds in _SUMMARY_FIELD_KINDS.values()
    )


def _read_deployed_entries(content: str | None) -> list[tuple] | None:
    if (entries := _read_entries(content)) is None:
        return None
    return [entry for entry in entries if entry[0] != "rollback"]


def _apply_parser_udf(
    content: ColumnOrName, parse: Callable, return_type: pa.DataType
) -> Column:
    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(parse, batch.to_pylist()), return_type)

    return F.arrow_udf(parse_batch, from_arrow_type(return_type))(
        F.make_valid_utf8(content)
    )


def parse_changelog(content: ColumnOrName) -> Column:
    """Parse a changelog into a struct of ``includes``, ``tags`` and ``scripts``.

    Includes are the ``file`` attributes of ``include`` elements directly under the root. Tags are
    the ``tag`` attributes of ``tagDatabase`` elements directly under a change set. Scripts are
    the ``path`` attributes of ``sqlFile`` elements at any depth in a change set. Each array is in
    document order. Missing attributes become empty strings, and namespaces are ignored. Malformed
    XML returns null.
    """
    return _apply_parser_udf(content, _summarize, _SUMMARY_TYPE)


def parse_deployed_entries(content: ColumnOrName) -> Column:
    """Return the changelog entries a deployment processes, in order, or null for malformed XML.

    The ``kind`` is ``include``, ``tag``, ``folder`` for an ``includeAll``, or ``script`` for a
    ``sqlFile`` outside any ``rollback``. If ``is_relative`` is true, ``value`` is a path relative
    to the changelog file.
    """
    return _apply_parser_udf(content, _read_deployed_entries, pa.list_(_ENTRY_TYPE))


def null_if_not_xml(content: Column) -> Column:
    """Return null for content that cannot be XML, to avoid sending it to the parser UDF."""
    return F.when(content.rlike(r"\A\x{FEFF}?\s*+<"), content)
