"""Strip HTML markup from a web page, producing one line per text block."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Every alternative can also terminate at the end of the input, which keeps the scan linear on malformed markup.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<raw>script|style|title|textarea)(?=[\s>]){ATTRIBUTES}(?<!/).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})>?
    |<[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Tags grouped by their role in the page layout.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td th".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | PARAGRAPH_TAGS
    | frozenset("br details dl fieldset figure hr ol table tr ul".split())
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# ARIA roles and class or id keywords that indicate boilerplate around the main content.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
HEADER_WORDS = frozenset("header masthead".split())
BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright footer gdpr login menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget
    """.split())
# Class names containing one of these words describe a state or topic (e.g. ``has-sidebar``) and are ignored.
MODIFIER_WORDS = frozenset("category enabled has is no tag with without".split())


class ElementContext(NamedTuple):
    """The DOM context of a text node.

    Containers (``box``, ``outer_box``) and articles are identified by the offset of their start tag.
    """

    tag: str = ""
    block: str = "body"
    box: int = -1
    box_tag: str = "body"
    outer_box: int = -1
    article: int | None = None
    in_main: bool = False
    in_link: bool = False
    in_form: bool = False
    in_header: bool = False
    is_furniture: bool = False


class Line(NamedTuple):
    """A block's text, with its link character count and DOM context."""

    text: str
    link_chars: int
    context: ElementContext


def extract_lines(page: str) -> list[Line]:
    """Return text blocks in document order, skipping elements that the markup identifies as boilerplate or hidden."""
    parser = _LineParser()
    position = int(page.startswith("﻿"))
    for match in MARKUP.finditer(page):
        parser.add_text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"], match.start())
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    """Collects lines while tracking the stack of open elements. Tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.stack = [ElementContext()]
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.context = None

    def add_text(self, raw_text: str) -> None:
        context = self.stack[-1]
        # Header text is dropped, except for headings inside an article or the main element, which are content.
        is_headline = context.block in HEADING_TAGS and (
            context.article is not None or context.in_main
        )
        if (
            not raw_text
            or context.is_furniture
            or context.in_header
            and not is_headline
        ):
            return
        text = (
            html.unescape(OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self.pieces.append(text)
        self.link_chars += len(" ".join(text.split())) if context.in_link else 0
        self.context = self.context or context

    def end_line(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.lines.append(Line(text, self.link_chars, self.context))
        self.pieces, self.link_chars, self.context = [], 0, None

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self.stack[-1].block == "p":
                self.close("p")
            if self.stack[-1].block in IMPLIED_END_TAGS.get(tag, ()):
                self.close(self.stack[-1].block)
        elif tag == "a":
            self.close("a")
        if (
            tag not in VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self.stack.append(
                _build_child_context(self.stack[-1], tag, attributes, offset)
            )
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        while self.open_tags[tag]:
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self.end_line()
            if closed_tag == tag:
                break


def _build_child_context(
    parent: ElementContext, tag: str, raw_attributes: str, offset: int
) -> ElementContext:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(raw_attributes)
    }
    role = attributes.get("role", "").lower()
    is_main = "main" in (tag, role)
    is_article = (
        "article" in (tag, role)
        or parent.article is None
        and attributes.get("itemprop") == "articleBody"
    )
    words = (
        set()
        if is_main or tag in ("html", "body")
        else _class_and_id_words(tag, attributes)
    )
    style = attributes.get("style", "").lower().replace(" ", "")
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    is_boilerplate = (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or bool(words & BOILERPLATE_WORDS)
    )
    return ElementContext(
        tag=tag,
        block=tag if tag in BLOCK_TAGS else parent.block,
        box=offset if tag in CONTAINER_TAGS else parent.box,
        box_tag=tag if tag in CONTAINER_TAGS else parent.box_tag,
        outer_box=parent.box if tag in CONTAINER_TAGS else parent.outer_box,
        article=offset if is_article else parent.article,
        in_main=parent.in_main or is_main,
        in_link=parent.in_link or tag == "a" and "href" in attributes,
        # Ancestors of the main element are layout wrappers regardless of their names, so it resets these flags.
        in_form=not is_main and (parent.in_form or tag == "form"),
        in_header=not is_main
        and (parent.in_header or tag == "header" or bool(words & HEADER_WORDS)),
        is_furniture=is_boilerplate or parent.is_furniture and not is_main,
    )


def _class_and_id_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the words in an element's classes and id. Heading ids are skipped because they repeat the heading text."""
    names = attributes.get("class", "").split() + (
        [] if tag in HEADING_TAGS else attributes.get("id", "").split()
    )
    tokenized_names = [
        [word.lower() for word in NAME_WORD.findall(name)] for name in names
    ]
    return {
        word
        for words in tokenized_names
        if MODIFIER_WORDS.isdisjoint(words)
        for word in words
    }
