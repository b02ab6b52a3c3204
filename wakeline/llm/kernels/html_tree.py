"""Parse HTML into a tree of visible content, inferring omitted optional tags. Any input string is accepted."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

from wakeline.llm.kernels.html_styles import StyleSheet

# Element categories from the HTML standard's parsing rules and default style sheet.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS | TABLE_PART_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
)

_TABLE_SCOPE_TAGS = ("table", "template")
_SCOPE_TAGS = (*_TABLE_SCOPE_TAGS, "caption", "object", *CELL_TAGS)
# Maps a start tag to the elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": (("a",), BLOCK_TAGS),
    "li": (("li",), (*_SCOPE_TAGS, *LIST_TAGS)),
    "option": (("option",), ("select",)),
    "optgroup": (("option", "optgroup"), ("select",)),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), (*_SCOPE_TAGS, "dl"))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
    **dict.fromkeys(
        CELL_TAGS, (TABLE_PART_TAGS - ROW_GROUP_TAGS - {"tr"}, _TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(
        (*ROW_GROUP_TAGS, "caption", "colgroup"), (TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)
    ),
}
# As in browsers, elements nested deeper than this become siblings.
MAX_DEPTH = 128

# Each alternative also matches unterminated markup at the end of the input, so no text is scanned twice.
_MARKUP_RE = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for name in RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element. Children inherit both flags and can reset ``visible`` to true, but not ``displayed``."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    displayed: bool = True
    visible: bool = True
    children: list["Element | str"] = field(default_factory=list)


def build_tree(html: str) -> Element:
    """Parse a page and return its body element, excluding comments and hidden content."""
    unstyled = _parse_html(html, StyleSheet())
    # Style sheets also apply to earlier content, so a page with visibility rules needs a second pass.
    styles = StyleSheet(unstyled.sheets)
    return (_parse_html(html, styles) if styles.certain else unstyled).stack[0]


def _parse_html(html: str, styles: StyleSheet) -> "_Builder":
    builder, pos = _Builder(styles), 0
    while markup := _MARKUP_RE.search(html, pos):
        builder.text(_decode_char_refs(html[pos : markup.start()]))
        closing, name, attributes = markup.groups("")
        name, pos = name.lower(), markup.end()
        if closing:
            builder.end(name)
        elif name:
            builder.start(name, attributes)
            if name in RAW_TEXT_TAGS and builder.is_open(name):
                raw_text = html[
                    pos : _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
                ]
                builder.text(
                    _decode_char_refs(raw_text) if name == "textarea" else raw_text
                )
                pos += len(raw_text)
                if name == "style":
                    builder.sheet(raw_text, attributes)
    builder.text(_decode_char_refs(html[pos:]))
    return builder


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating overlong numeric ones to stay within Python's integer digit limit."""
    return unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        key.lower(): "".join(value)
        for key, *value in reversed(_ATTRIBUTE_RE.findall(source))
    }


def _element(
    name: str, attributes: dict[str, str], parent: Element, styles: StyleSheet
) -> Element:
    style = styles.style_of(name, attributes)
    hidden = "hidden" in attributes or name == "dialog" and "open" not in attributes
    displayed = (
        name not in NON_RENDERED_TAGS
        and style.get("display", "none" if hidden else "") != "none"
    )
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent.visible
    )
    return Element(name, attributes, style, parent.displayed and displayed, visible)


class _Builder:
    """A tree builder that indexes its stack of open elements by tag name to avoid linear scans."""

    def __init__(self, styles: StyleSheet) -> None:
        self.styles = styles
        self.sheets: list[str] = []
        self.stack = [Element("body")]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def is_open(self, name: str) -> bool:
        return name in self.depths

    def text(self, text: str) -> None:
        if text and self.stack[-1].displayed and self.stack[-1].visible:
            self._attach(text)

    def sheet(self, rules: str, attributes: str) -> None:
        if not self.is_open("template"):
            is_unconditional = _parse_attributes(attributes).get(
                "media", ""
            ).strip().lower() in ("", "all", "screen")
            self.sheets.append(rules if is_unconditional else f"@media {{{rules}}}")

    def start(self, name: str, attributes: str = "") -> None:
        if (
            name in ("html", "head", "body")
            or name in TABLE_PART_TAGS
            and not self.is_open("table")
        ):
            return
        if name in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[name]):
                pass
        if name in BLOCK_TAGS:
            self._close(("p",), (*_SCOPE_TAGS, "button"))
        if name in HEADING_TAGS and self.stack[-1].name in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        if name in CELL_TAGS and self._innermost(("tr",)) < self._innermost(("table",)):
            self.start("tr")
        element = _element(
            name, _parse_attributes(attributes), self.stack[-1], self.styles
        )
        if element.displayed:
            self._attach(element)
        is_self_closing = attributes.endswith("/") and (
            name in ("svg", "math") or self._innermost(("svg", "math"))
        )
        if name not in VOID_TAGS and not is_self_closing:
            self.depths[name].append(len(self.stack))
            self.stack.append(element)

    def end(self, name: str) -> None:
        if (
            name == "br"
            or name == "p"
            and self._innermost(("p",)) <= self._innermost(_SCOPE_TAGS)
        ):
            self.start(name)
        if name == "template":
            self._close((name,), ())
        elif name == "table" or name in TABLE_PART_TAGS:
            self._close((name,), _TABLE_SCOPE_TAGS)
        elif name in BLOCK_TAGS or name in NON_RENDERED_TAGS or name in ("a", "button"):
            self._close(
                HEADING_TAGS if name in HEADING_TAGS else (name,),
                (*_SCOPE_TAGS, *LIST_TAGS) if name == "li" else _SCOPE_TAGS,
            )
        else:
            self._close((name,), BLOCK_TAGS)

    def _attach(self, child: Element | str) -> None:
        self.stack[min(len(self.stack) - 1, MAX_DEPTH)].children.append(child)

    def _innermost(self, names: Collection[str]) -> int:
        return max(
            [self.depths[name][-1] for name in names if name in self.depths], default=0
        )

    def _close(self, names: Collection[str], scope_tags: Collection[str]) -> bool:
        """Close the innermost element in ``names`` and its descendants, unless a scope tag is open inside it."""
        depth = self._innermost(names)
        if (
            not depth
            or depth < len(self.stack) - 1
            and depth < self._innermost(scope_tags)
        ):
            return False
        while len(self.stack) > depth:
            name = self.stack.pop().name
            self.depths[name].pop()
            if not self.depths[name]:
                del self.depths[name]
        return True
