"""Extract text blocks and their layout positions from HTML. Malformed markup is parsed on a best-effort basis."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Zones inferred from the markup, from least to most likely to be main content. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)
# Form text is also boilerplate, but some sites wrap whole pages in a form, so a nested article counts as content.
_FORM = -1

MAX_SLOT_CHARS = 400

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset(
    "article aside div dl footer form header main nav ol section table td ul".split()
)
SELF_ENDING_TAGS = frozenset("dd dt li option td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | SELF_ENDING_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote body caption center details dialog fieldset figcaption figure hr html "
        "legend menu p pre summary".split()
    )
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsor sponsored subscribe".split()
)

# Matches a comment, an element with non-text content, a declaration, or a tag with its name and attributes.
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|style", re.IGNORECASE)
# Matches a decimal character reference too long to be valid, which ``unescape`` would fail to convert.
OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")


def extract_blocks(html: str) -> list[tuple[str, str, int]]:
    """Return the page's non-empty text blocks in document order, as (text, slot, zone).

    Character references are decoded and whitespace is collapsed. A slot is the path of a block's ancestor
    containers, so pages that share a template have the same slots. Scripts, styles and comments are ignored.
    """
    parser = _BlockParser()
    parts = MARKUP.split(html)
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[tuple[str, str, int]] = []
        # Stack of open elements as (tag, slot, zone, skip_text). Text is skipped inside inline boilerplate.
        self._open = [("", "", UNMARKED, False)]
        self._depths: Counter[str] = Counter(a=0, code=0, p=0, pre=0)
        self._texts: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        if not self._open[-1][3]:
            self._texts.append(
                unescape(OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
            )
            if not self._depths["a"] and not text.isspace():
                self._only_links = False

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.close("p")
            if tag in SELF_ENDING_TAGS and self._open[-1][0] == tag:
                self.close(tag)
        if tag in VOID_TAGS or (attributes.endswith(("/", "/ ")) and tag == "svg"):
            if tag == "br":
                self._texts.append(" ")
            return
        _, slot, zone, skip_text = self._open[-1]
        # Inside a code block, a class such as "comment" is only syntax highlighting.
        should_parse = (
            attributes
            and RELEVANT_ATTRIBUTE.search(attributes)
            and (is_block or not self._in_listing())
        )
        names, is_hidden = (
            _parse_attributes(tag, attributes) if should_parse else ((), False)
        )
        is_boilerplate = is_hidden or _is_boilerplate(tag, names, zone)
        if not is_block:
            skip_text = skip_text or is_boilerplate
        elif is_boilerplate:
            zone = FURNITURE
        elif tag == "form" and zone != FURNITURE:
            zone = _FORM
        elif tag == "main" or "main" in names and zone != FURNITURE:
            zone = max(zone, MAIN)
        elif tag == "article" and zone != FURNITURE:
            zone = ARTICLE
        if tag in CONTAINER_TAGS and len(slot) < MAX_SLOT_CHARS:
            slot = (
                f"{slot}/{tag}.{re.sub('[^a-z]', '', names[0][:40])}"
                if names
                else f"{slot}/{tag}"
            )
        self._open.append((tag, slot, zone, skip_text))
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. An inline tag cannot close a block element."""
        is_block = tag in BLOCK_TAGS
        if is_block and self._texts:
            self.end_block()
        while self._depths[tag] and (is_block or self._open[-1][0] not in BLOCK_TAGS):
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            _, slot, zone, _ = self._open[-1]
            is_boilerplate = zone == _FORM or (self._only_links and zone != ARTICLE)
            self.blocks.append((text, slot, FURNITURE if is_boilerplate else zone))
        self._texts, self._only_links = [], True

    def _in_listing(self) -> bool:
        return self._depths["pre"] + self._depths["code"] > 0


def _parse_attributes(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return an element's lower-case classes, id and role, and whether it is hidden.

    A heading's id is ignored because it only repeats the heading text.
    """
    values = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes.lower())
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    attribute_names = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    return " ".join(values.get(name, "") for name in attribute_names).split(), is_hidden


def _is_boilerplate(tag: str, names: list[str], zone: int) -> bool:
    """Return whether an element's tag, classes, id or role mark it as boilerplate.

    A header inside an article is its headline, so it counts as content. Names such as "has-sidebar" are ignored
    because they describe a wrapper rather than the boilerplate itself.
    """
    if tag in BOILERPLATE_TAGS or (tag == "header" and zone != ARTICLE):
        return True
    if not names or tag in ("html", "body", "main"):
        return False
    for words in (re.findall("[a-z]+", name) for name in names):
        has_keyword = not BOILERPLATE_KEYWORDS.isdisjoint(words) or (
            "header" in words and zone != ARTICLE
        )
        if has_keyword and {"has", "no", "with", "tag", "category"}.isdisjoint(words):
            return True
    return False
