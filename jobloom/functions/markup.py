"""Patterns and helpers for parsing browser-serialized HTML, which Spark's XML functions reject."""

import re
from html import unescape

# Elements that never have an end tag.
VOID_TAGS = tuple(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements, whose content is not parsed as markup.
CODE_TAGS = ("script", "style")

TAG_NAME = r"[a-zA-Z][^\s/<>]*"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_CODE_END = r"</(?i:(?P=code_tag))\s*>"
# Matches one markup token or a literal "<". Script and style tokens include their content.
MARKUP = (
    rf"<(?:(?P<code_tag>(?i:{'|'.join(CODE_TAGS)}))(?=[\s/>])(?P<code_attributes>{_ATTRIBUTES})>"
    rf"(?P<code>(?:[^<]++|(?!{_CODE_END})<)*+)(?:{_CODE_END}|\Z)"
    rf"|(?P<tag>/?{TAG_NAME})(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|!--(?P<comment>(?s:.*?))(?:-->|\Z)"
    r"|(?P<declaration>[!?][^>]*+)(?:>|\Z)"
    r"|(?P<less_than>))"
)

_ATTRIBUTE = re.compile(
    r"""([^\s/="<>]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CLOSED_ENTITY = re.compile(r"&#?\w+;")


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse and decode a start tag's attributes, keeping the first of any duplicates."""
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        raw_attributes
    ):
        attributes.setdefault(
            name.lower(), decode_value(double_quoted or single_quoted or unquoted)
        )
    return attributes


def decode_value(value: str) -> str:
    """Decode entities in an attribute value, leaving URL parameters such as ``&copy=1`` intact."""
    return _CLOSED_ENTITY.sub(lambda entity: unescape(entity[0]), value)
