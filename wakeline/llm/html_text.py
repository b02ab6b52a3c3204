"""Extract visible text from HTML pages, preserving layout, in a single pass with no shuffle."""

from pyspark.sql import DataFrame

from wakeline.llm.documents import map_blocks, sanitize_text
from wakeline.llm.kernels.html_layout import visible_texts


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the extracted ``text``, overwriting any existing ``text`` column.

    All visible text is kept, including navigation and footers. The head, scripts and comments are dropped, as is
    anything hidden by ``hidden``, ``display`` or ``visibility``, inline or in embedded style sheets. CSS rules
    are matched by tag, class and id; text is kept if the rule depends on ancestors or media queries.

    Paragraphs and headings are separated by a blank line, and other blocks by a line break. List items get a dash or
    number and are indented by depth. Table cells are padded into columns. Preformatted text keeps its whitespace.

    Malformed markup is repaired much as in a browser. Null and empty pages produce an empty string, and duplicate rows
    are preserved.
    """
    return map_blocks(
        pages.drop("text").withColumn("html", sanitize_text("html")),
        "html",
        visible_texts,
        "text string",
    )
