"""Column expressions for extracting the visible text and declared language from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, scripts and styles. As in a browser, unclosed ones extend to the end of the page.
_INVISIBLE_ELEMENTS = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^<>]*+>|\z)"
)
# Site boilerplate, often in a different language from the page. An element matches only if it
# closes before the next of the same type opens, so that an unclosed tag cannot remove the body.
_BOILERPLATE_ELEMENTS = (
    r"(?i)<(nav|footer)(?=[\s/>])(?:[^<]++|<(?!/?\1[\s/>]))*+</\1[^<>]*+>"
)
_TAG_OR_ENTITY = r"<[^<>]*+>|&#?\w{1,32};"

_HTML_LANG = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)"""
_META_LANG = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
)


def extract_visible_text(html: Column) -> Column:
    """Strip markup, scripts, navigation and footers from a page."""
    # The boilerplate pattern runs twice to remove menus that contain nested submenus.
    for pattern in (
        _INVISIBLE_ELEMENTS,
        _BOILERPLATE_ELEMENTS,
        _BOILERPLATE_ELEMENTS,
        _TAG_OR_ENTITY,
    ):
        html = F.regexp_replace(html, pattern, " ")
    return html


def extract_declared_language(html: Column) -> Column:
    """Return the language tag from `<html lang>`, else a `content-language` meta tag, else null."""
    tags = (F.regexp_extract(html, pattern, 1) for pattern in (_HTML_LANG, _META_LANG))
    return F.coalesce(*(F.nullif(tag, F.lit("")) for tag in tags))
