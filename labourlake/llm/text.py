"""Column expressions for parsing text, HTML and URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    translate,
)

# Matches scripts, styles, comments, tags and entities. Unclosed blocks and tags match to the end of the page.
MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^>]*+>?)|&#?\w{1,10};"
DECLARED_LANGUAGE_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)"""


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(null_to_empty(text), r"\s+"), "")


def count_words_with_letters(text: Column | str) -> Column:
    """Count the `words` that contain at least one letter."""
    return regexp_count(null_to_empty(text), lit(r"\p{L}\S*+"))


def lines(text: Column | str) -> Column:
    """Split text on line feeds. Empty text yields a single empty line."""
    return split(null_to_empty(text), "\n")


def extract_visible_text(html: Column | str) -> Column:
    """Extract a page's text by replacing each piece of markup with a space."""
    return regexp_replace(null_to_empty(html), MARKUP_PATTERN, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Extract the `lang` attribute of the root element, or an empty string if it is missing."""
    return regexp_extract(null_to_empty(html), DECLARED_LANGUAGE_PATTERN, 1)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return translate(
        regexp_extract(null_to_empty(url), "://([^/?#]*)", 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)
