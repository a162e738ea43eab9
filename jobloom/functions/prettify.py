"""Pretty-print HTML in a canonical form, so pages that differ only in formatting compare equal.

Each tag, text node and comment gets its own line, indented one space per level. Names are
lowercased, attributes sorted and quoted, entities normalized and whitespace collapsed.
Significant whitespace (in ``pre``, ``textarea`` and scripts) is preserved.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import escape, unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.markup import MARKUP, VOID_TAGS, parse_attributes

_VERBATIM_TAGS = ("pre", "textarea")
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    **{tag: (tag, "p") for tag in ("li", "option", "p")},
    **dict.fromkeys(("dd", "dt"), ("dd", "dt", "p")),
    **dict.fromkeys(("td", "th"), ("td", "th", "p")),
    "tr": ("tr", "td", "th", "p"),
}
# Cap indentation so output size stays linear in input size.
_MAX_INDENT = 100
_WHITE_SPACE = re.compile(r"\s+", re.ASCII)
_TEXT_AND_MARKUP = re.compile(rf"(?P<text>[^<]*+)(?:{MARKUP}|\Z)", re.ASCII)


def prettify(html: str) -> str:
    """Pretty-print a single HTML page. The operation is idempotent."""
    output, depth, verbatim_depth = [], 0, 0
    for text, tag, depth_delta, markup in _balance_tags(
        html.replace("\r\n", "\n").replace("\r", "\n")
    ):
        if verbatim_depth:
            output.append(escape(text, quote=False) + markup)
        else:
            if text and (text := _collapse_whitespace(text)):
                output.append(_new_line(depth) + escape(text, quote=False))
            if markup:
                output.append(_new_line(min(depth, depth + depth_delta)) + markup)
        depth += depth_delta
        if tag in _VERBATIM_TAGS:
            verbatim_depth += depth_delta
    return "".join([*output, "\n"])[1:]


def pretty_html(html: Column | str) -> Column:
    """Pretty-print an HTML column. Null input returns null."""

    @F.arrow_udf("string")
    def prettify_pages(pages: pa.Array) -> pa.Array:
        encoded = pages.dictionary_encode()
        formatted = pa.array(
            [prettify(page.as_py()) for page in encoded.dictionary], pa.string()
        )
        return formatted.take(encoded.indices)

    return prettify_pages(html)


def _balance_tags(html: str) -> Iterator[tuple[str, str, int, str]]:
    """Yield ``(preceding text, tag, depth delta, serialized markup)`` for each markup token.

    Unmatched end tags are dropped and missing end tags are inserted.
    """
    open_tags, open_counts, text = [], Counter(), ""

    def close_tag(text_before: str) -> tuple[str, str, int, str]:
        closed_tag = open_tags.pop()
        open_counts[closed_tag] -= 1
        return text_before, closed_tag, -1, f"</{closed_tag}>"

    for token in _TEXT_AND_MARKUP.finditer(html):
        text += unescape(token["text"])
        token_type = token.lastgroup
        tag = (token["tag"] or token["code_tag"] or "").lower()
        is_end_tag = tag.startswith("/")
        if token_type == "less_than" or (is_end_tag and not open_counts[tag[1:]]):
            text += "" if is_end_tag else "<"
            continue
        if is_end_tag or token_type == "text":
            yield text, "", 0, ""
            while open_tags:
                yield (end_token := close_tag(""))
                if end_token[1] == tag[1:]:
                    break
        elif token_type == "code":
            yield text, tag, 1, f"<{tag}{_format_attributes(token['code_attributes'])}>"
            yield "", "", 0, token["code"].strip()
            yield "", tag, -1, f"</{tag}>"
        elif tag in VOID_TAGS:
            yield text, tag, 0, f"<{tag}{_format_attributes(token['attributes'])}/>"
        elif tag:
            while open_tags and open_tags[-1] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                yield close_tag(text)
                text = ""
            yield text, tag, 1, f"<{tag}{_format_attributes(token['attributes'])}>"
            if f" {token['attributes']}".endswith((" /", '"/', "'/")):
                yield "", tag, -1, f"</{tag}>"
            else:
                open_tags.append(tag)
                open_counts[tag] += 1
        else:
            yield text, "", 0, _format_comment_or_declaration(token)
        text = ""


def _new_line(depth: int) -> str:
    return "\n" + " " * min(depth, _MAX_INDENT)


def _collapse_whitespace(text: str) -> str:
    is_collapsed = text.isprintable() and "  " not in text
    return (text if is_collapsed else _WHITE_SPACE.sub(" ", text)).strip(" ")


def _format_attributes(raw_attributes: str) -> str:
    formatted = ""
    for name, value in (
        sorted(parse_attributes(raw_attributes).items()) if raw_attributes else ()
    ):
        value = escape(
            _collapse_whitespace(value) if name == "class" else value, quote=False
        )
        formatted += ' {}="{}"'.format(name, value.replace('"', "&quot;"))
    return formatted


def _format_comment_or_declaration(token: re.Match) -> str:
    if token["comment"] is not None:
        return f"<!--{token['comment']}-->"
    keyword, space, rest = _collapse_whitespace(token["declaration"]).partition(" ")
    return f"<{keyword.upper() if keyword.startswith('!') else keyword}{space}{rest}>"
