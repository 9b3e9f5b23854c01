"""Extract the readable text, title and links from an HTML page.

Every pattern either fails immediately or consumes its input without backtracking, so malformed
markup is no slower to parse than well-formed markup.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that browsers render on their own lines.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr"
    " ul".split()
)
_CELL_TAGS = frozenset(("td", "th"))
# Maps each element that references a URL to its URL attribute.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
} | dict.fromkeys(
    ("audio", "embed", "iframe", "img", "script", "source", "video"), "src"
)

_IN_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<raw>script|style|title|template|noscript)(?=[\s/>])(?P<raw_attributes>{_IN_TAG})>?
            (?P<content>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_IN_TAG})>?
      | !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


@dataclass
class ParsedPage:
    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    """The attributes of each ``meta`` element."""
    links: list[dict[str, str]] = field(default_factory=list)
    """Each link's unresolved ``url``, with its source element and attribute as ``path``."""


def parse_html(html: str) -> ParsedPage:
    """Parse a page in one pass. The text has one line per block and excludes scripts and styles."""
    page = ParsedPage()

    def replace_markup(match: re.Match) -> str:
        raw_tag, raw_attributes, content, closing, tag, attributes = match.groups("")
        tag = (raw_tag or tag).lower()
        attributes = raw_attributes or attributes
        if tag in _BLOCK_TAGS:
            return "\n"
        if tag == "title" and raw_tag and page.title is None:
            page.title = " ".join(_unescape(content).split())
        elif tag == "meta" and attributes:
            page.metas.append(_parse_attributes(attributes))
        elif (
            tag in _LINK_ATTRIBUTES
            and not closing
            and (url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]))
        ):
            page.links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
        return " " if tag in _CELL_TAGS else ""

    page.text = normalize_whitespace(_unescape(_MARKUP.sub(replace_markup, html)))
    return page


def normalize_whitespace(text: str) -> str:
    """Drop blank lines and separate the words on each line with a single space."""
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(filter(None, lines))


def _parse_attributes(text: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE.findall(text):
        attributes.setdefault(name.lower(), _unescape("".join(value_groups)))
    return attributes


def _unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's int conversion limit.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", text))
