"""Single-pass HTML scanner that tolerates malformed markup. Runs in Python workers, one page at a time.

The scanner only locates text and elements. Field extraction is left to Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape
from html.entities import html5

# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A token is a run of text plus the markup after it. Quantifiers are possessive and unterminated markup
# is consumed to the end of the input, so scanning takes linear time.
_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_HTML_TOKEN = re.compile(
    rf"""
    ( [^<]*+ (?: <(?![a-z!?/]) [^<]*+ )*+ )
    (?: <(script|style)(?=[\s/>])({_TAG_BODY})> (.*?) (?:</\2\s*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)({_TAG_BODY})>
      | <!--.*?(?:-->|\Z)
      | <[!?/][^>]*+>
      | (.*+)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_CHARACTER_REFERENCE = re.compile(r"&(#\w++;?|\w++[;=]?)", re.ASCII)
_SELF_CLOSED_ENDS = frozenset({"/", " /", '"/', "'/"})


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric reference that exceeds Python's integer parsing limit is treated as an invalid code point.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _decode_reference(found: re.Match[str]) -> str:
    # In attributes, entity names must match in full; otherwise "&sect" in "?a=1&section=2" would be decoded.
    return (
        _safe_unescape(found[0])
        if found[1].startswith("#") or found[1] in html5
        else found[0]
    )


def _parse_element(tag: str, tag_body: str, first_piece: int) -> dict:
    element = {"tag": tag, "first_piece": first_piece, "end_piece": first_piece}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(tag_body):
        if (name := name.lower()) in ("class", "href", "type"):
            value = double_quoted or single_quoted or unquoted
            element[name] = (
                _CHARACTER_REFERENCE.sub(_decode_reference, value)
                if "&" in value
                else value
            )
    return element


def _propagate_href(ancestors: list[dict], href: str) -> None:
    for ancestor in reversed(ancestors):
        if "inner_href" in ancestor:
            return
        ancestor["inner_href"] = href


def scan(html: str, target_tags: Collection[str] = ()) -> tuple[list[str], list[dict]]:
    """Return a page's decoded text pieces and the elements matching ``target_tags``, in document order.

    An element's text is ``pieces[first_piece:end_piece]``. An element is closed by its own end tag, an
    ancestor's end tag or the end of the page. Unmatched end tags are ignored, and an unterminated tag is
    treated as text. ``inner_href`` is the first link ``href`` among an element's matching descendants, and
    ``code`` is the content of a script with a ``type`` attribute.
    """
    pieces: list[str] = []
    elements: list[dict] = []
    open_tags: list[str] = []
    open_counts: dict[str, int] = {}
    open_elements: list[dict] = []
    for (
        text,
        raw_tag,
        raw_tag_body,
        code,
        closing_slash,
        tag,
        tag_body,
        unterminated,
    ) in _HTML_TOKEN.findall(html):
        if text or unterminated:
            pieces.append(_safe_unescape(text + unterminated))
        if not target_tags:
            continue

        tag = tag.lower()
        if closing_slash:
            closed_tag = None
            while closed_tag != tag and open_counts.get(tag):
                closed_tag = open_tags.pop()
                open_counts[closed_tag] -= 1
                if closed_tag in target_tags:
                    open_elements.pop()["end_piece"] = len(pieces)
        elif tag:
            has_content = (
                tag not in _VOID_TAGS and tag_body[-2:] not in _SELF_CLOSED_ENDS
            )
            if has_content:
                open_tags.append(tag)
                open_counts[tag] = open_counts.get(tag, 0) + 1
            if tag in target_tags:
                element = _parse_element(tag, tag_body, len(pieces))
                elements.append(element)
                if tag == "a" and "href" in element:
                    _propagate_href(open_elements, element["href"])
                if has_content:
                    open_elements.append(element)
        elif raw_tag.lower() in target_tags:
            element = _parse_element(raw_tag.lower(), raw_tag_body, len(pieces))
            elements.append(element | {"code": code} if "type" in element else element)

    for element in open_elements:
        element["end_piece"] = len(pieces)
    return pieces, elements
