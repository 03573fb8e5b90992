"""Column expressions for extracting links from HTML pages."""

import html
import re
from html.entities import html5

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import StringType

from quarterbook.functions import ColumnOrName, as_column

_VALUE_PATTERN = r"""(?>"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE_PATTERN = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE_PATTERN})?+"
_ATTRIBUTES_PATTERN = rf"(?:[\s/]++|{_ATTRIBUTE_PATTERN})*+"

# Also match comments, scripts and other tags so that their contents are never parsed as links.
_MARKUP_PATTERN = "(?is)" + "|".join(
    (
        rf"<a(?=[\s/>])({_ATTRIBUTES_PATTERN})>",
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}>.*?(?:</\2(?=[\s/>])|\z)",
        rf"<[a-z][^\s/>]*+{_ATTRIBUTES_PATTERN}(?:>|\z)",
    )
)
_HREF_PATTERN = rf"(?i)href\s*+=\s*+({_VALUE_PATTERN})|{_ATTRIBUTE_PATTERN}"
_ENTITY_PATTERN = re.compile(
    r"&(#[0-9]{1,32};?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*[;=]?)"
)


def anchor_hrefs(page: ColumnOrName) -> Column:
    """Extract the non-empty ``href`` values of ``<a>`` elements in document order, without decoding entities."""

    def extract_href(attributes: Column) -> Column:
        value = get(
            array_remove(regexp_extract_all(attributes, lit(_HREF_PATTERN), 1), ""), 0
        )
        return regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")

    anchors = array_remove(regexp_extract_all(page, lit(_MARKUP_PATTERN), 1), "")
    return F.filter(transform(anchors, extract_href), lambda href: href != "")


def decode_entities(value: ColumnOrName) -> Column:
    """Decode HTML entities such as ``&amp;`` and ``&#47;`` in an attribute value. ``?a=1&copy=2`` is left unchanged."""
    value = as_column(value)
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in downstream filters.
    decode_udf = arrow_udf(_decode_entities_batch, StringType()).asNondeterministic()
    return coalesce(decode_udf(when(value.contains("&"), value)), value)


def _decode_entities_batch(values: pa.Array) -> pa.Array:
    decoded = [
        _ENTITY_PATTERN.sub(_decode_entity, value)
        for value in values.drop_null().to_pylist()
    ]
    return pc.replace_with_mask(
        values, values.is_valid(), pa.array(decoded, values.type)
    )


def _decode_entity(entity: re.Match) -> str:
    is_known_entity = entity[1].startswith("#") or entity[1] in html5
    return html.unescape(entity[0]) if is_known_entity else entity[0]
