"""Extraction of the visible text, host and declared language from raw web pages."""

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.batches import Columns, with_batch_columns

# Elements that contain code, or site-wide boilerplate that is often not in the page's language.
SKIPPED_ELEMENTS = ("script", "style", "nav", "footer")

_NON_TEXT_PATTERN = (
    "(?is)<!--.*?-->|"
    + "".join(rf"<{name}\b.*?</{name}\s*>|" for name in SKIPPED_ELEMENTS)
    + "<[^<>]*>"
)
_LANG_DECLARATION_PATTERN = (
    r"""(?i)(?:<html\b[^<>]*?[\s:]lang\s*=|<meta\b[^<>]*?content-language[^<>]*?\scontent\s*=)"""
    r"""\s*["']?\s*(?P<tag>[a-z]{2,3})(?:[^a-z]|$)"""
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"


def parse_html(pages: DataFrame) -> DataFrame:
    """Parse ``html`` and ``url`` to add each page's visible ``text``, ``declared_lang`` and ``host``.

    Null HTML produces an empty ``text``. ``declared_lang`` and ``host`` are lowercased, and null when missing.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    return with_batch_columns(
        pages, _parse_html_batch, "text string, declared_lang string", text="html"
    ).withColumn("host", host)


def _parse_html_batch(part: pa.RecordBatch) -> Columns:
    visible_text = pc.replace_substring_regex(
        part["html"].fill_null(""), _NON_TEXT_PATTERN, " "
    )
    lang_tags = pc.struct_field(
        pc.extract_regex(part["html"], _LANG_DECLARATION_PATTERN), "tag"
    )
    return {
        "text": list(map(html.unescape, visible_text.to_pylist())),
        "declared_lang": pc.utf8_lower(lang_tags),
    }
