"""Parse HTML into an element tree, following browser rules for implied tags and hidden elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape

from forecourt.llm.html_style import Element, StyleSheet

# Element categories from the HTML standard.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"ul", "ol", "menu", "dir"}
CELLS = {"td", "th"}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
BLOCKS = {
    *HEADINGS,
    *LISTS,
    *"address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer".split(),
    *"form header hgroup hr legend li main nav p pre search section summary table xmp".split(),
}
_TABLE_PARTS = {*CELLS, *ROW_GROUPS, "tr", "caption", "colgroup"}
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = {
    *_RAW_TEXT,
    *"audio canvas datalist rp template video".split(),
} - {"textarea", "xmp"}
# SVG elements that only hold definitions or metadata, and those whose text is rendered.
_SVG_NON_RENDERED_TAGS = set(
    "clippath defs desc marker mask metadata pattern symbol".split()
)
_SVG_TEXT_TAGS = ("text", "foreignobject")
_INPUTS_WITHOUT_TEXT = set(
    "checkbox color file hidden image password radio range".split()
)
_SCOPE_BOUNDARIES = {*CELLS, "table", "caption", "template", "button", "object"}

# Map each start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_LIST_ITEM_BOUNDARIES = (BLOCKS | _SCOPE_BOUNDARIES) - {"address", "div", "p"}
_CLOSED_BY = {
    "li": ({"li"}, _LIST_ITEM_BOUNDARIES),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, _LIST_ITEM_BOUNDARIES)),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCKS | _SCOPE_BOUNDARIES)),
    **dict.fromkeys(["option", "optgroup"], ({"option"}, {"select"})),
    **dict.fromkeys(["rt", "rp"], ({"rt", "rp"}, {"ruby"})),
}

# No part of these patterns can fail once it starts matching, so malformed markup cannot cause backtracking.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{32,};?")


class Page:
    """A parsed HTML document. Any input produces a tree, even if the markup is malformed."""

    def __init__(self, html: str):
        self.root, self.title = Element("html", {}), None
        self._sheet = StyleSheet()
        self._open = [self.root]
        self._open_tags = Counter()
        html = html.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            (closing, tag, attributes), position = markup.groups(""), markup.end()
            if closing:
                self._end(tag.lower())
            elif tag := tag.lower():
                self._start(tag, attributes)
                if tag in _RAW_TEXT:
                    start = position
                    position = _RAW_ENDS[tag].search(html, position).start()
                    self._add_raw_text(tag, html[start:position])
        self._add_text(html[position:])

    def style_of(self, element: Element) -> dict[str, str]:
        """Return the CSS properties that affect text layout: browser defaults, overridden by the page's styles."""
        tag, attributes = element.tag, element.attributes
        if tag in _NON_RENDERED_TAGS:
            return {"display": "none"}
        style = self._sheet.declared_for(element)
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style.setdefault("display", "none")
        return style

    def _add_text(self, text: str) -> None:
        is_open = self._open_tags.get
        if text and (
            not is_open("svg")
            or any(map(is_open, _SVG_TEXT_TAGS))
            and not any(map(is_open, _SVG_NON_RENDERED_TAGS))
        ):
            self._open[-1].children.append(_decode_entities(text))

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "style":
            self._sheet.add(text, self._open[-1].attributes.get("media", ""))
        elif tag == "title" and self.title is None and not self._open_tags["svg"]:
            self.title = " ".join(_decode_entities(text).split())
        elif tag in ("textarea", "xmp"):
            self._open[-1].children.append(
                text if tag == "xmp" else _decode_entities(text)
            )

    def _start(self, tag: str, attribute_text: str) -> None:
        attributes = {
            name.lower(): "".join(values)
            for name, *values in reversed(_ATTRIBUTE.findall(attribute_text))
        }
        if tag == "html":
            self.root.attributes = attributes | self.root.attributes
        # <head> needs no node: its valid children are already hidden, and any other element implicitly closes it.
        if tag in ("html", "head") or (
            tag in _TABLE_PARTS and not self._open_tags["table"]
        ):
            return
        if tag in _CLOSED_BY:
            self._close(*_CLOSED_BY[tag])
        if tag in BLOCKS:
            self._close(["p"], _SCOPE_BOUNDARIES)
        elif tag in _TABLE_PARTS:
            self._enter_table_part(tag)
        element = Element(tag, attributes, self._open[-1])
        if (
            tag == "input"
            and element.attributes.get("type", "").lower() not in _INPUTS_WITHOUT_TEXT
        ):
            display_text = element.attributes.get("value") or element.attributes.get(
                "placeholder", ""
            )
            element.children.append(f" {_decode_entities(display_text)} ")
        if tag in _VOID or (
            attribute_text.endswith("/")
            and (tag in ("svg", "math") or self._open_tags["svg"])
        ):
            self._open[-1].children.append(element)
        else:
            self._push(element)

    def _enter_table_part(self, tag: str) -> None:
        parents = {
            "table",
            *(ROW_GROUPS if tag in CELLS or tag == "tr" else ()),
            *(["tr"] if tag in CELLS else ()),
        }
        while self._open[-1].tag not in parents:
            self._pop()
        if tag in CELLS and self._open[-1].tag != "tr":
            self._push(Element("tr", {}, self._open[-1]))

    def _end(self, tag: str) -> None:
        if tag in ("table", "svg") or tag in _NON_RENDERED_TAGS:
            boundaries = ()
        elif tag in _TABLE_PARTS:
            boundaries = ["table"]
        else:
            boundaries = _SCOPE_BOUNDARIES if tag in BLOCKS else _LIST_ITEM_BOUNDARIES
        closed = tag != "body" and self._close(
            HEADINGS if tag in HEADINGS else [tag], boundaries
        )
        if tag in ("p", "br") and not closed:
            self._open[-1].children.append(Element(tag, {}, self._open[-1]))

    def _close(self, tags: Collection[str], boundaries: Collection[str]) -> bool:
        """Close the innermost open element in `tags` and its descendants, unless a scope boundary is hit first."""
        if any(map(self._open_tags.get, tags)):
            for element in reversed(self._open):
                if element.tag in tags:
                    while self._pop() is not element:
                        pass
                    return True
                if element.tag in boundaries:
                    break
        return False

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> Element:
        self._open_tags[self._open[-1].tag] -= 1
        return self._open.pop()


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
