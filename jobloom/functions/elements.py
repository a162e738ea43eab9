"""Vectorized HTML element selection over Arrow batches, without a DOM or a per-page loop.

Each batch is split at every ``<`` into tokens: a tag plus its trailing text. Pages from the same
site share most tokens, so regexes run only on the distinct ones. An element is represented as a
token range, which makes finding its first matching descendant a binary search.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.markup import (
    CODE_TAGS,
    MARKUP,
    TAG_NAME,
    VOID_TAGS,
    decode_value,
)
from jobloom.operators.sizing import BATCH_BYTES

# Patterns for Arrow's RE2 engine, which runs in linear time on any input.
_QUOTED_VALUE = r"""=\s*(?:"[^"]*"|'[^']*')"""
_UNQUOTED_VALUE = r"""=\s*[^\s>"'][^\s>]*"""
_ATTRIBUTES = rf"(?:[^>=]|{_QUOTED_VALUE}|{_UNQUOTED_VALUE}\s)*?"
_TAG = rf"^<{_ATTRIBUTES}(?:{_UNQUOTED_VALUE}|=\s*)?>"

_TOKEN_PATTERN = re.compile(f"{MARKUP}(?P<text>[^<]*)".encode())


def _attribute_prefix_pattern(tag: str, attribute: str) -> str:
    """Build a regex that matches a start tag up to the beginning of the attribute's value."""
    return rf"^<(?i:{tag})[\s/](?:{_ATTRIBUTES}(?:\s|{_QUOTED_VALUE}|{_UNQUOTED_VALUE}\s))??(?i:{attribute})\s*=\s*"


def by_tag(tag: str) -> str:
    """Build a selector for elements with the given tag."""
    return rf"^<(?i:{tag})[\s/>]"


def by_attribute(attribute: str, value: str, tag: str = TAG_NAME) -> str:
    """Build a selector for elements whose attribute is exactly ``value``."""
    value = re.escape(value)
    unquoted = "" if " " in value else rf"|{value}[\s>]"
    return rf"""{_attribute_prefix_pattern(tag, attribute)}(?:"{value}"|'{value}'{unquoted})"""


def by_class(tag: str, name: str) -> str:
    """Build a selector for elements with the given tag whose class list contains ``name``."""
    name = re.escape(name)
    quoted = (rf"{quote}(?:[^{quote}]*\s)?{name}[\s{quote}]" for quote in "\"'")
    return (
        rf"{_attribute_prefix_pattern(tag, 'class')}(?:{'|'.join(quoted)}|{name}[\s>])"
    )


def parse_html(
    html: Column | str, extractor: Callable[[Elements], pa.Array], return_type: str
) -> Column:
    """Apply ``extractor`` to an HTML column. It must return one ``return_type`` value per page."""

    @F.arrow_udf(return_type)
    def read_pages(pages: pa.Array) -> pa.Array:
        # Index large batches in chunks of whole pages to bound task memory.
        sizes = pc.binary_length(pages).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // BATCH_BYTES
        boundaries = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(pages)]
        return pa.concat_arrays(
            [extractor(Elements.of_pages(pages[a:b])) for a, b in pairwise(boundaries)]
        )

    return read_pages(html)


class Elements:
    """A column of HTML elements stored as ``[start, end)`` token ranges; -1 means missing."""

    def __init__(self, tokens: _HtmlTokens, start: np.ndarray, end: np.ndarray):
        self._pieces = tokens
        self._start = start
        self._end = end
        self.found = start >= 0

    @classmethod
    def of_pages(cls, pages: pa.Array) -> Elements:
        """Create one root element per page, marking null pages as missing."""
        tokens = _HtmlTokens(pages)
        ranges = np.where(
            pages.is_valid(), [tokens.page_starts[:-1], tokens.page_starts[1:]], -1
        )
        return cls(tokens, *ranges)

    def __len__(self) -> int:
        return len(self._start)

    def __getitem__(self, indices: np.ndarray) -> Elements:
        return Elements(self._pieces, self._start[indices], self._end[indices])

    def first(self, selector: str) -> Elements:
        """Return the first matching descendant of each element."""
        matches = np.append(self._pieces.matching(selector), -1)
        start = matches[np.searchsorted(matches[:-1], self._start, side="right")]
        return self._inner(np.where(start < self._end, start, -1))

    def every(self, selector: str) -> tuple[Elements, np.ndarray]:
        """Return all matching descendants and the index of the element containing each one."""
        matches = self._pieces.matching(selector)
        match_idx, parent_idx = _expand_ranges(
            *np.searchsorted(matches, [self._start + 1, self._end])
        )
        return self[parent_idx]._inner(matches[match_idx]), parent_idx

    def children(self, selector: str) -> tuple[Elements, np.ndarray]:
        """Like :meth:`every`, but for direct children. An unclosed child ends at the next match."""
        token_idx, parent_idx = _expand_ranges(self._start + 1, self._end)
        ends = self._pieces.ends[token_idx]
        # A token is top-level if no earlier element with an end tag spans it.
        max_end = np.maximum.accumulate(
            np.where(ends < self._end[parent_idx], ends, token_idx)
        )
        is_top_level = token_idx > np.append(-1, max_end)[:-1]
        is_match = is_top_level & np.isin(
            token_idx, self._pieces.matching(selector), kind="table"
        )
        start = token_idx[is_match]
        parent_idx = parent_idx[is_match]
        end = np.minimum(ends[is_match], self._end[parent_idx])
        end[:-1] = np.minimum(end[:-1], start[1:])
        return Elements(self._pieces, start, end), parent_idx

    def text(self) -> pa.Array:
        """Return each element's untrimmed text, with entities decoded and comments removed."""
        token_idx, parent_idx = _expand_ranges(self._start, self._end)
        distinct, codes = self._pieces.distinct_at(token_idx)
        texts = _decode_entities(
            pc.replace_substring_regex(distinct, _TAG, ""), unescape
        ).take(codes)
        return pc.if_else(
            self.found, pc.binary_join(self.lists(texts, parent_idx), ""), None
        )

    def attribute(self, name: str) -> pa.Array:
        """Return each element's decoded attribute value, or null if absent."""
        tags, codes = self._pieces.distinct_at(self._start)
        suffixes = pc.replace_substring_regex(
            tags, _attribute_prefix_pattern(TAG_NAME, name), ""
        )
        groups = pc.extract_regex(
            suffixes, r"""^(?:"(?P<a>[^"]*)|'(?P<b>[^']*)|(?P<c>[^\s>"']*))"""
        )
        values = pc.binary_join_element_wise(*groups.flatten(), "")
        values = _decode_entities(
            pc.if_else(pc.equal(suffixes, tags), None, values), decode_value
        )
        return pc.if_else(self.found, values.take(codes), None)

    def lists(self, values: pa.Array, parent_idx: np.ndarray) -> pa.Array:
        """Group ``values`` into one list per element. ``parent_idx`` must be sorted ascending."""
        return pa.ListArray.from_arrays(
            np.searchsorted(parent_idx, np.arange(len(self) + 1)), values
        )

    def _inner(self, start: np.ndarray) -> Elements:
        end = np.minimum(self._pieces.ends[start], self._end)
        return Elements(self._pieces, start, np.where(start < 0, -1, end))


class _HtmlTokens:
    """Dictionary-encoded tokens for a batch of pages. ``ends`` maps start tags to end tags."""

    def __init__(self, pages: pa.Array):
        # Prepend a "<!>" sentinel so every page starts with its own token.
        pages = pc.binary_join_element_wise(
            "<!>", pages.cast(pa.string()).fill_null(""), ""
        )
        _, offsets, data = pages.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(pages) + 1)
        token_offsets = np.flatnonzero(
            np.frombuffer(data, np.uint8, offsets[-1]) == ord("<")
        )
        token_offsets = np.append(token_offsets, offsets[-1]).astype(np.int32)
        encoded = pa.StringArray.from_buffers(
            len(token_offsets) - 1, pa.py_buffer(token_offsets), data
        )
        encoded = encoded.dictionary_encode()
        self._distinct = encoded.dictionary
        self._codes = np.array(encoded.indices, np.int64)
        token_offsets = self._mend(
            memoryview(data).cast("B"), token_offsets[:-1], offsets
        )
        self.page_starts = np.searchsorted(token_offsets, offsets)
        self.ends = self._pair_tags()

    def matching(self, pattern: str) -> np.ndarray:
        return np.flatnonzero(self._test(pattern)[self._codes])

    def distinct_at(self, positions: np.ndarray) -> tuple[pa.Array, pa.Array]:
        codes = pa.array(self._codes[positions]).dictionary_encode()
        return self._distinct.take(codes.dictionary), codes.indices

    def _test(self, pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(self._distinct, pattern))

    def _mend(
        self, data: memoryview, token_offsets: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Merge tokens split inside comments, code or quoted values; return the updated offsets."""
        is_complete = self._test(_TAG) & self._test("^<(?:/?[a-zA-Z]|!>)")
        reparse_idx = np.flatnonzero(
            (~is_complete | self._test(by_tag("|".join(CODE_TAGS))))[self._codes]
        )
        page_ends = offsets[
            np.searchsorted(offsets, token_offsets[reparse_idx], side="right")
        ]
        repaired, positions, ends = [], [], [0]
        for position, start, page_end in zip(
            reparse_idx.tolist(),
            token_offsets[reparse_idx].tolist(),
            page_ends.tolist(),
        ):
            if start >= ends[-1]:
                token = _TOKEN_PATTERN.match(data, start, page_end)
                repaired.append(_normalize_token(token))
                positions.append(position)
                ends.append(token.end())
        self._codes[positions] = len(self._distinct) + np.arange(len(repaired))
        self._distinct = pa.concat_arrays(
            [self._distinct, pa.array(repaired, pa.string())]
        )
        merged_idx, _ = _expand_ranges(
            np.array(positions, np.int64) + 1, np.searchsorted(token_offsets, ends[1:])
        )
        self._codes = np.delete(self._codes, merged_idx)
        return np.delete(token_offsets, merged_idx)

    def _pair_tags(self) -> np.ndarray:
        """Match start tags to end tags, which alternate for a given tag name and nesting depth."""
        names = pc.extract_regex(self._distinct, f"^</?(?P<name>{TAG_NAME}|)").field(
            "name"
        )
        names = pc.ascii_lower(names)
        is_void = np.asarray(pc.is_in(names, pa.array(["", *VOID_TAGS])))
        is_void = is_void | self._test(f"^<{_ATTRIBUTES}/>")
        depth_delta = np.select([is_void, self._test("^</")], [0, -1], 1)[self._codes]
        name_codes = np.asarray(names.dictionary_encode().indices)[self._codes]

        # Use the depth after a start tag and before an end tag, so matching tags share a depth.
        tags = np.flatnonzero(depth_delta)
        tags = tags[_stable_argsort(name_codes[tags])]
        depth = np.cumsum(depth_delta[tags]) + (depth_delta[tags] < 0)
        order = _stable_argsort(depth)
        tags, depth = tags[order], depth[order]
        is_paired = (np.diff(depth) == 0) & (np.diff(name_codes[tags]) == 0)
        # Unclosed elements extend to the end; tokens that open no element end where they start.
        ends = np.where(depth_delta > 0, len(depth_delta), np.arange(len(depth_delta)))
        starts = np.flatnonzero(is_paired & (depth_delta[tags[:-1]] > 0))
        ends[tags[starts]] = tags[starts + 1]
        return ends


def _normalize_token(token: re.Match) -> bytes:
    """Keep complete tags as is; replace other markup with ``<!>`` followed by its text content."""
    if token["tag"] is not None:
        is_complete = token.end("attributes") < token.start("text")
        return token[0] if is_complete else b"<!>"
    literal = b"<" if token["less_than"] is not None else token["code"] or b""
    return b"<!>" + literal.replace(b"&", b"&amp;") + token["text"]


def _expand_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all values in the ``[start, end)`` ranges and the range index of each value."""
    lengths = np.maximum(end - start, 0)
    range_idx = np.repeat(np.arange(len(start)), lengths)
    return (
        np.arange(len(range_idx)) + (start + lengths - np.cumsum(lengths))[range_idx],
        range_idx,
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort with Arrow, whose counting sort is several times faster than NumPy on small ranges."""
    return np.asarray(pc.array_sort_indices(pa.array(values))).view(np.int64)


def _decode_entities(texts: pa.Array, decode: Callable[[str], str]) -> pa.Array:
    """Decode HTML entities, calling ``decode`` only on texts with entities other than ``&amp;``."""
    needs_decode = pc.match_substring(
        pc.replace_substring(texts, "&amp;", ""), "&"
    ).fill_null(False)
    decoded = pa.array(
        [decode(text) for text in texts.filter(needs_decode).to_pylist()], pa.string()
    )
    return pc.replace_with_mask(
        pc.replace_substring(texts, "&amp;", "&"), needs_decode, decoded
    )
