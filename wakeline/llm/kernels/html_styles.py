"""Determine which elements are hidden by a page's embedded style sheets.

Selectors made up of a tag, classes and an id can be matched against the element alone. Other rules, such as those
that depend on ancestors or media queries, are applied conservatively: they can keep a potentially matching element
visible, but never hide one.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# CSS properties that can hide an element, mapped to the values that hide it.
HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

_COMMENT_OR_STRING_RE = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?""", re.DOTALL
)
_UP_TO_BRACE_RE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SELECTOR_ARGUMENTS_RE = re.compile(r"\([^)]*+\)?|\[[^\]]*+\]?")
_COMBINATOR_RE = re.compile(r"[\s>+~]")
_COMPOUND_SELECTOR_RE = re.compile(r"\*?(?:[.#]?[\w-]++)*+")
_SIMPLE_SELECTOR_RE = re.compile(r"[.#]?[\w-]+")
_IGNORED_PSEUDO_SELECTOR_RE = re.compile(
    "::|:(?:active|after|before|focus|hover)", re.IGNORECASE
)


class Declaration(NamedTuple):
    """A CSS property value and its cascade priority. The declaration that compares highest takes precedence."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    order: int
    value: str


Selector = frozenset[str]
Declarations = dict[str, Declaration]


class StyleSheet:
    """The visibility rules from a set of style sheets, each indexed by one of its simple selectors."""

    def __init__(self, sheets: Iterable[str] = ()) -> None:
        self.certain: dict[str, dict[Selector, Declarations]] = defaultdict(dict)
        self.revealing: dict[str, set[tuple[Selector, str]]] = defaultdict(set)
        self._known: dict[Selector, Declarations] = {}
        for order, (selectors, body, nested) in enumerate(
            rule for sheet in sheets for rule in _parse_rules(sheet)
        ):
            if declarations := {
                name: decl
                for name, decl in _parse_declarations(body).items()
                if name in HIDDEN_STYLE_VALUES
            }:
                for selector in _SELECTOR_ARGUMENTS_RE.sub("()", selectors).split(","):
                    self._add(selector.strip(), declarations, order, nested)

    def style_of(self, name: str, attributes: dict[str, str]) -> dict[str, str]:
        """Cascade an element's inline style with the sheet rules, which affect only visibility, not display type."""
        style = (
            _parse_declarations(attributes["style"]) if "style" in attributes else {}
        )
        if self.certain:
            classes = (
                f".{class_name}" for class_name in attributes.get("class", "").split()
            )
            _apply_cascade(
                style,
                self._selected(
                    frozenset(("*", name, "#" + attributes.get("id", ""), *classes))
                ),
            )
        return {
            key: (
                ""
                if key == "display" and not decl.inline and decl.value != "none"
                else decl.value
            )
            for key, decl in style.items()
        }

    def _add(
        self, selector: str, declarations: Declarations, order: int, nested: bool
    ) -> None:
        if not selector or _IGNORED_PSEUDO_SELECTOR_RE.search(selector):
            return
        subject = _COMPOUND_SELECTOR_RE.match(_COMBINATOR_RE.split(selector)[-1])[0]
        simple_selectors = [
            part if part[0] in ".#" else part.lower()
            for part in _SIMPLE_SELECTOR_RE.findall(subject)
        ]
        parts = frozenset(simple_selectors or ["*"])
        if nested or subject != selector:
            visible_props = (
                name
                for name, decl in declarations.items()
                if decl.value not in HIDDEN_STYLE_VALUES[name]
            )
            self.revealing[min(parts)].update((parts, name) for name in visible_props)
        else:
            specificity = subject.count("#"), subject.count("."), len(simple_selectors)
            priority = {"inline": False, "specificity": specificity, "order": order}
            prioritized = {
                name: decl._replace(**priority) for name, decl in declarations.items()
            }
            _apply_cascade(self.certain[min(parts)].setdefault(parts, {}), prioritized)

    def _selected(self, element: Selector) -> Declarations:
        if element not in self._known:
            style = self._known[element] = {}
            for parts, declarations in (
                rule for part in element for rule in self.certain.get(part, {}).items()
            ):
                if parts <= element:
                    _apply_cascade(style, declarations)
            for parts, name in (
                rule for part in element for rule in self.revealing.get(part, ())
            ):
                if (
                    parts <= element
                    and name in style
                    and style[name].value in HIDDEN_STYLE_VALUES[name]
                ):
                    del style[name]
        return self._known[element]


def _parse_rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its body, and whether it is nested in another rule."""
    selector_stack = []
    for text, brace in _UP_TO_BRACE_RE.findall(_COMMENT_OR_STRING_RE.sub("", sheet)):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            yield selector_stack.pop(), text, bool(selector_stack)


def _parse_declarations(body: str) -> Declarations:
    """Parse a rule body into declarations with inline-style priority."""
    declarations: Declarations = {}
    for order, part in enumerate(body.lower().split(";")):
        name, _, raw_value = part.partition(":")
        value, important, _ = raw_value.partition("!")
        if value.strip():
            _apply_cascade(
                declarations,
                {
                    name.strip(): Declaration(
                        bool(important), True, (), order, value.strip()
                    )
                },
            )
    return declarations


def _apply_cascade(style: Declarations, declarations: Declarations) -> None:
    for name, decl in declarations.items():
        style[name] = max(decl, style.get(name, decl))
