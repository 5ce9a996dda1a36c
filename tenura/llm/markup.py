"""Parse HTML into lines: one per text block, with blank lines for layout-only markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Standard HTML tags, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
LAYOUT_TAGS = set(
    "article aside body center div footer form header html main nav section".split()
)
PROSE_TAGS = set("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
BLOCK_TAGS = {
    *LAYOUT_TAGS,
    *PROSE_TAGS,
    *"address details dialog fieldset figcaption figure hgroup hr summary".split(),
}
BLOCK_TAGS |= set(
    "caption dd dl dt li menu ol table tbody td tfoot th thead tr ul".split()
)
IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
# Keywords in a class, id or role that indicate non-article content (such as comments) or page boilerplate.
NON_ARTICLE_KEYWORDS = set(
    "comment commentlist comments disqus recommended related replies reply respond".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo share sharing side sidebar signup social sponsor sponsored subscribe topbar".split()
)
# Content rank by tag or role. A higher rank identifies the main text more precisely.
MAIN_CONTENT_TAGS = {"main": 1, "article": 2}

# Every pattern is possessive or can match to the end of the page, so malformed markup still takes a single pass.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
# Names like 'has-sidebar' or 'tag-advertising' do not describe the element itself.
IGNORED_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:and|category|has|no|tag|with|without)[-_]"
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open HTML element and the state it inherits from its ancestors.

    `block` is the tag name of the nearest block element. `box` is the page offset of the nearest layout container,
    and `style` is a hash shared by containers with the same nesting and naming.
    """

    name: str = ""
    block: str = ""
    box: int = -1
    style: int = 0
    mark: int = 0
    is_foreign: bool = False
    is_frame: bool = False
    is_link: bool = False


class Line(NamedTuple):
    """A text block, its length excluding link text, and its enclosing element."""

    text: str = ""
    weight: int = 0
    inside: Element = Element()


def extract_text_lines(page: str) -> list[Line]:
    """Extract text blocks, skipping scripts, boilerplate, hidden elements and link lists. `<br><br>` ends a block."""
    lines = []
    stack = [Element()]
    open_counts = Counter()
    parts = []
    link_chars = 0
    offset = 0
    previous_name = ""
    headline = Element()

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                break

    for tag in (*MARKUP_PATTERN.finditer(page), None):
        element = stack[-1]
        text = page[offset : tag and tag.start()]
        if text and not (element.is_foreign or element.is_frame):
            parts.append(html.unescape(text))
            link_chars += element.is_link * len(parts[-1].strip())
        _, closing, name, attrs = tag.groups("") if tag else ("", "/", "html", "")
        name, offset = name.lower(), tag and tag.end()
        if name in BLOCK_TAGS or name == previous_name == "br" and not text.strip():
            if block_text := " ".join("".join(parts).split()):
                lines.append(_build_line(block_text, link_chars, element))
            parts, link_chars = [], 0
        if name in BLOCK_TAGS:
            # Explicit main-content markup is trusted, so layout tags inside it do not split the text.
            if name == "article":
                lines += [Line(), Line()]
            elif not element.mark and (name in LAYOUT_TAGS or name in ("tr", "td")):
                lines.append(Line())
            close_element("p")
        elif name == "br":
            parts.append(" ")
        if closing or name in IMPLICITLY_CLOSED_TAGS and stack[-1].name == name:
            close_element(name)
        if (
            name
            and not closing
            and name not in VOID_TAGS
            and not (name in BOILERPLATE_TAGS and attrs.endswith("/"))
        ):
            stack.append(_build_child_element(stack[-1], name, attrs, offset, headline))
            open_counts[name] += 1
            headline = stack[-1] if name == "h1" else headline
        previous_name = name
    return lines


def _build_line(text: str, link_chars: int, element: Element) -> Line:
    if link_chars <= len(text) * (0.9 if element.mark else 0.5):
        return Line(text, len(text) - link_chars, element)
    return Line(text, 0, element) if element.block in PROSE_TAGS else Line()


def _build_child_element(
    parent: Element, name: str, raw_attrs: str, offset: int, headline: Element
) -> Element:
    """Build the element that opens at `offset`. `headline` is the most recent h1 before it."""
    attrs = {
        key.lower(): "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    is_labelled = attrs and name not in ("html", "body", "main")
    labels = (
        " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        if is_labelled
        else ()
    )
    relevant_labels = (
        label for label in labels if not IGNORED_NAME_PATTERN.search(label)
    )
    words = {
        word.lower()
        for label in relevant_labels
        for word in NAME_TOKEN_PATTERN.findall(label)
    }
    content_rank = MAIN_CONTENT_TAGS.get(name) or MAIN_CONTENT_TAGS.get(
        attrs.get("role"), 0
    )
    is_hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    is_page_header = (
        "header" in (name, *words)
        and not parent.mark
        and words.isdisjoint(("article", "entry", "post"))
    )
    is_boilerplate = (
        name == "form" or is_page_header or not words.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    is_container = name in LAYOUT_TAGS or name == "td"
    # Containers in an article share its style, except for nested articles, which are comments or teasers.
    has_own_style = (
        name == "article" or is_container and parent.mark < MAIN_CONTENT_TAGS["article"]
    )
    # A section's id is only an anchor. Unlabelled containers are distinguished by whether they are under the headline.
    label = attrs.get("class") or name != "section" and attrs.get("id")
    style_key = (
        offset
        if name in ("article", "td")
        else label or parent.name == "div" and parent.box == headline.box
    )
    return Element(
        name,
        name if name in BLOCK_TAGS else parent.block,
        offset if is_container else parent.box,
        hash((parent.style, name, style_key)) if has_own_style else parent.style,
        max(content_rank, parent.mark),
        parent.is_foreign
        or is_hidden
        or name in BOILERPLATE_TAGS
        or not words.isdisjoint(NON_ARTICLE_KEYWORDS),
        # A form or boilerplate element may wrap the whole page, so main content inside it is still kept.
        is_boilerplate or parent.is_frame and not content_rank,
        parent.is_link or name == "a" and "href" in attrs,
    )
