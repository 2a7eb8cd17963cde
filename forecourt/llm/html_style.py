"""Resolve the CSS cascade of embedded style sheets and inline styles, for the properties that affect a page's text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|opacity|text-align|visibility|white-space)\s*:\s*([\w.%-]+)\s*(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_ARGUMENTS = re.compile(r"\([^()]*\)")
_SIMPLE_SELECTOR = re.compile(
    r"""([#.]?)([\w-]+)|\[([\w-]+)(=?)["']?([^\]"']*)["']?\]|\*"""
)
_SELECTOR_STEP = re.compile(r"(>?) ?([^ >]+)")
_SCREEN_MEDIA_QUERIES = {"", "all", "only all", "screen", "only screen", "not print"}


class Element:
    """A DOM node whose children are elements and strings."""

    __slots__ = ("tag", "attributes", "parent", "children")

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None = None
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def ancestors(self) -> Iterator[Element]:
        """Yield the ancestors, from the parent up to the root."""
        element = self
        while element := element.parent:
            yield element

    def selectors(self) -> set[str]:
        """Return the matching simple selectors: `*`, `tag`, `#id`, `.class`, `[name]` and `[name=value]`."""
        selectors = {"*", self.tag}
        for name, value in self.attributes.items():
            selectors.update((f"[{name}]", f"[{name}={value}]"))
            if name == "class":
                selectors.update(f".{class_name}" for class_name in value.split())
            elif name == "id":
                selectors.add(f"#{value}")
        return selectors


class _Step(NamedTuple):
    """A compound selector, and whether a child combinator (`>`) links it to the previous step."""

    selectors: frozenset[str]
    is_child: bool


class _Rule(NamedTuple):
    specificity: tuple[int, int, int]
    position: int
    steps: list[_Step]
    declarations: list[tuple[str, str, str]]

    def matches(self, element: Element) -> bool:
        """Match the selector right to left, checking all candidates for a step at once to avoid backtracking."""
        candidates = [element]
        for selectors, is_child in reversed(self.steps):
            matching = (
                node for node in candidates if node and selectors <= node.selectors()
            )
            if (first_match := next(matching, None)) is None:
                return False
            candidates = (
                [node.parent for node in (first_match, *matching)]
                if is_child
                else first_match.ancestors()
            )
        return True


class StyleSheet:
    """The CSS rules that apply on every screen. Rules that depend on state, size or siblings are ignored."""

    def __init__(self):
        self._by_selector: dict[str, list[_Rule]] = {}
        self._count = 0

    def add(self, css: str, media: str = "") -> None:
        """Add the rules of a `style` element. Nested rules are kept only in `@media` blocks that match every screen."""
        prelude_stack = [f"@media {media}"]
        for rule in _COMMENT.sub("", css).split("}"):
            *heads, body = rule.split("{")
            prelude_stack += [head.rpartition(";")[2] for head in heads]
            declarations = _DECLARATION.findall(body.lower()) if heads else []
            if declarations and all(map(_is_screen_media_rule, prelude_stack[:-1])):
                for selector in _ARGUMENTS.sub("", prelude_stack[-1]).split(","):
                    self._add_rule(selector, declarations)
            if len(prelude_stack) > 1:
                prelude_stack.pop()

    def declared_for(self, element: Element) -> dict[str, str]:
        """Return the cascaded values. Precedence is `!important`, then inline style, specificity and source order."""
        declarations = []
        if self._by_selector:
            rules = [
                rule
                for selector in element.selectors()
                for rule in self._by_selector.get(selector, ())
            ]
            declarations = [
                declaration
                for rule in sorted(rules)
                if rule.matches(element)
                for declaration in rule.declarations
            ]
        if "style" in element.attributes:
            declarations += _DECLARATION.findall(element.attributes["style"].lower())
        if not declarations:
            return {}
        return {
            name: value
            for name, value, _ in sorted(
                declarations, key=lambda declaration: bool(declaration[2])
            )
        }

    def _add_rule(
        self, selector: str, declarations: list[tuple[str, str, str]]
    ) -> None:
        parts = _SELECTOR_STEP.findall(" ".join(selector.split()))
        if not parts or any(
            _SIMPLE_SELECTOR.sub("", compound) for _, compound in parts
        ):
            return
        steps = [
            _Step(frozenset(_split_compound_selector(compound)), bool(combinator))
            for combinator, compound in parts
        ]
        prefixes = [
            simple_selector[0] for step in steps for simple_selector in step.selectors
        ]
        specificity = (
            prefixes.count("#"),
            prefixes.count(".") + prefixes.count("["),
            sum(map(str.isalpha, prefixes)),
        )
        self._count += 1
        rule = _Rule(specificity, self._count, steps, declarations)
        self._by_selector.setdefault(min(steps[-1].selectors), []).append(rule)


def _is_screen_media_rule(head: str) -> bool:
    keyword, _, queries = " ".join(head.lower().split()).partition(" ")
    return keyword == "@media" and not _SCREEN_MEDIA_QUERIES.isdisjoint(
        map(str.strip, queries.split(","))
    )


def _split_compound_selector(compound: str) -> Iterator[str]:
    """Split a selector like `p.note[hidden]` into simple selectors, formatted as in `Element.selectors`."""
    for prefix, name, attribute, operator, value in _SIMPLE_SELECTOR.findall(compound):
        if attribute:
            yield f"[{attribute.lower()}{operator}{value}]"
        else:
            yield prefix + name if prefix else name.lower() or "*"
