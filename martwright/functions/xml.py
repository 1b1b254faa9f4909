"""Extract the root's child elements from a column of XML documents.

Spark's ``xpath`` functions fail the job on a single malformed document, and ``from_xml`` neither
preserves mixed content nor requires well-formed input. This module therefore runs the standard
library parser on Arrow batches, parsing each document once for all fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType, StructField, StructType

from martwright.functions import ColumnOrName
from martwright.session import runs_in_tasks


@runs_in_tasks
def _parse_document(document: str | None, children: Sequence[str]) -> dict[str, str]:
    try:
        root = ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return {}
    fields = {"root": root.tag}
    for child in root:
        if child.tag in children and child.tag not in fields:
            fields[child.tag] = "".join(child.itertext())
    return fields


def xml_children(document: ColumnOrName, children: Sequence[str]) -> Column:
    """Return a struct of the ``root`` tag and the full text of the first child with each given name.

    A missing child gives null and an empty child gives an empty string. For a null or malformed
    document every field is null. External entities are never fetched. As in XPath, a namespaced
    element does not match its unqualified name: refer to it as ``{namespace}name``.
    """
    field_names = ["root", *children]
    arrow_type = pa.struct([(name, pa.string()) for name in field_names])

    @arrow_udf(StructType([StructField(name, StringType()) for name in field_names]))
    def read_xml(documents: pa.Array) -> pa.Array:
        parsed = [_parse_document(text, children) for text in documents.to_pylist()]
        return pa.array(parsed, arrow_type)

    # Mark the UDF non-deterministic, or Spark copies it into filters on its result and parses twice.
    return read_xml.asNondeterministic()(document)
