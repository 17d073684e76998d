"""Split an HTML page into text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block zones inferred from the markup: boilerplate, unmarked, main content or article.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}>"
    r"(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Inline elements do not end a block, and void elements have no end tag.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags and class, id or role keywords that commonly identify boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_MAIN_CONTENT_PATTERN = re.compile(
    r"(?:article|content|entry|main|post|story)(?:[-_]*(?:body|content|text))?"
)
# Class names such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_NAME_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")
_NAME_WORD_PATTERN = re.compile(r"(?<![a-z0-9])([a-z]++)[0-9]*+(?![a-z])")


class Block(NamedTuple):
    text: str
    zone: int


class Page(NamedTuple):
    title: str | None
    blocks: list[Block]
    """All visible text, with character references decoded and whitespace collapsed."""
    tags: list[tuple[str, dict[str, str]]]
    """The start tags that have attributes."""


def parse_page(html: str) -> Page:
    title, blocks, tags = None, [], []
    stack, open_tag_counts = [("", UNMARKED)], Counter()
    text_buffer, is_link_only = [], True

    def flush_block(zone: int) -> None:
        nonlocal is_link_only
        if text := " ".join("".join(text_buffer).split()):
            blocks.append(
                Block(text, FURNITURE if is_link_only and zone == UNMARKED else zone)
            )
        text_buffer.clear()
        is_link_only = True

    def close_element(tag: str) -> None:
        while open_tag_counts[tag]:
            closed_tag = stack.pop()[0]
            open_tag_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    parts = _MARKUP_PATTERN.split(html) + [None, None, "/", "html", ""]
    for text, raw_tag, raw_text, closing_slash, tag, attr_text in zip(
        *[iter(parts)] * 6
    ):
        if text:
            text_buffer.append(_unescape_html(text))
            is_link_only = is_link_only and (
                open_tag_counts["a"] > 0 or not any(map(str.isalnum, text))
            )
        if tag is None:
            if title is None and raw_tag and raw_tag.lower() == "title":
                title = " ".join(_unescape_html(raw_text).split())
            continue
        tag, zone = tag.lower(), stack[-1][1]
        if closing_slash:
            close_element(tag)
        else:
            attrs = _parse_attributes(attr_text) if attr_text else {}
            if attrs:
                tags.append((tag, attrs))
            if tag not in _VOID_TAGS and not (tag == "svg" and attr_text.endswith("/")):
                if tag not in _INLINE_TAGS:
                    close_element("p")
                if tag == "a" or (
                    tag == stack[-1][0] and tag in ("li", "dd", "dt", "td", "th")
                ):
                    close_element(tag)
                stack.append((tag, _classify_zone(tag, attrs, stack[-1][1])))
                open_tag_counts[tag] += 1
        if text_buffer and (tag not in _INLINE_TAGS or stack[-1][1] != zone):
            flush_block(zone)
    return Page(title, blocks, tags)


def _classify_zone(tag: str, attrs: dict[str, str], parent_zone: int) -> int:
    """Classify an element from its tag, attributes and parent zone.

    Only ``<main>`` or ``role="main"`` overrides a boilerplate parent, since some sites wrap whole pages in a form.
    """
    if tag == "main" or attrs.get("role") == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    boilerplate_markers, labels = {tag} & _BOILERPLATE_TAGS, []
    if attrs:
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return FURNITURE
        raw_labels = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        )
        labels = _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", raw_labels).lower().split()
        element_labels = " ".join(
            label for label in labels if not _MODIFIER_NAME_PATTERN.search(label)
        )
        boilerplate_markers |= _BOILERPLATE_WORDS.intersection(
            _NAME_WORD_PATTERN.findall(element_labels)
        )
    # A header inside an article or main content contains the headline, so it is not boilerplate.
    if boilerplate_markers and not (
        boilerplate_markers == {"header"} and parent_zone >= MAIN
    ):
        return FURNITURE
    if tag == "article":
        return ARTICLE
    return (
        max(parent_zone, MAIN)
        if tag not in _INLINE_TAGS and any(map(_MAIN_CONTENT_PATTERN.fullmatch, labels))
        else parent_zone
    )


def _parse_attributes(attr_text: str) -> dict[str, str]:
    return {
        key.lower(): _unescape_html("".join(value))
        for key, *value in reversed(_ATTRIBUTE_PATTERN.findall(attr_text))
    }


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integers with thousands of digits. Such references are not valid code points anyway.
    return unescape(
        re.sub(r"&#[0-9]{100,};?", "\ufffd", text) if "&#" in text else text
    )
