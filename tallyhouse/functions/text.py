"""Parse and normalize email addresses and page URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    split_part,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

PRODUCT_PATH = "/products/"


def email_domain(email: Column) -> Column:
    """Extract the text between the first ``@`` and the next one or the end; empty if no ``@``."""
    return split_part(email, lit("@"), lit(2))


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def mailbox(email: Column) -> Column:
    """Apply :func:`normalize_text` to an email; null if it is malformed or ends in ``.invalid``."""
    return when(
        trim(email).rlike(r"(?i)^[^@]++@[^@]++(?<!\.invalid)\z"), normalize_text(email)
    )


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def page_product(url: Column) -> Column:
    """Extract the id from a product page URL; null for other URLs or a non-canonical integer."""
    path_suffix = substr(strip_query_and_fragment(url), lit(len(PRODUCT_PATH) + 1))
    is_product_page = url.startswith(PRODUCT_PATH) & path_suffix.rlike(
        r"^(?:0|-?[1-9]\d*)\z"
    )
    return when(is_product_page, path_suffix.try_cast("long"))
