"""Column expression that extracts visible text from HTML, one line per block element."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, replace

# Elements whose content is not rendered, and elements that start a new line.
HIDDEN_TAGS = "script|style|template|title"
BLOCK_TAGS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|"
    "header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul"
)
# The most common HTML entities. The ampersand comes last to avoid double decoding.
ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_visible_text(html: Column) -> Column:
    """Strip markup, comments and scripts. Only the entities in ``ENTITIES`` are decoded.

    Source line breaks are preserved. An unclosed comment, script or tag extends to the end of the
    page, as it does in a browser.
    """
    hidden_pattern = rf"(?is)<(?:!--.*?(?:-->|\z)|({HIDDEN_TAGS})\b.*?(?:</\1\s*>|\z))"
    text = regexp_replace(html, hidden_pattern, "")
    text = regexp_replace(text, rf"(?i)<(?!/?(?:{BLOCK_TAGS})\b)[a-z/!?][^>]*+>?", "")
    text = regexp_replace(text, r"(?i)<[a-z/][^>]*+>?(?:\s*+<[a-z/][^>]*+>?)*+", "\n")
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return btrim(text, lit("\n"))
