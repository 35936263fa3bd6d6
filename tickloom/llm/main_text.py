"""Main text extraction from web pages using site-level template removal.

Each block element's subtree is hashed, Spark counts the hashes per host, and subtrees that recur on many of a host's
pages are removed. This detects boilerplate regardless of its markup. Counting misses boilerplate that varies between
pages, such as ads and reader comments, so elements that the markup identifies as boilerplate are removed as well.

Counting shuffles only hashes and uses partial aggregation, so large hosts do not cause skew. A template subtree must
appear on a minimum fraction of its host's pages, so a host's template size is bounded by its mean number of subtrees
per page divided by that fraction.
"""

import itertools
import operator
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from tickloom.llm.arrays import text_udf
from tickloom.llm.html_outline import HEADING_TAGS, INLINE_TAGS, Element, Outline
from tickloom.llm.tables import stored
from tickloom.operators.keyed import choose_join_hint, materialize_lookup
from tickloom.workspace import materialize

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]*+)"
)


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum number (`pages`) and fraction (`share`) of a host's distinct pages that a template subtree appears on."""

    pages: int
    share: float

    def is_met(self) -> Column:
        return col("n_pages") >= greatest(
            lit(self.pages), self.share * col("host_pages")
        )


class _ParsedPage:
    """An HTML outline with a markup-based mask of the elements that may contain main text."""

    def __init__(self, html: str):
        self.outline = Outline(html)
        elements = self.outline.elements
        in_article = _propagate_to_descendants(
            elements, lambda element: element.tag == "article"
        )
        in_main = _propagate_to_descendants(
            elements, lambda element: element.kind == "main"
        )
        self.may_be_text = [
            not is_boilerplate
            for is_boilerplate in _flag_boilerplate(elements, in_article)
        ]
        self.is_marked = False
        for in_region in (in_article, in_main):
            candidate_mask = list(map(operator.and_, in_region, self.may_be_text))
            if any(
                element.has_text
                for element in itertools.compress(elements, candidate_mask)
            ):
                self.may_be_text = candidate_mask
                self.is_marked = True
                break

    def subtrees(self) -> set[int]:
        """Return the subtree hashes of the text blocks that are not already excluded by their markup."""
        return {
            _get_subtree_hash(element)
            for element in itertools.compress(self.outline.elements, self.may_be_text)
            if element.has_text and element.tag not in INLINE_TAGS
        }

    def text(self, template: Collection[int] = ()) -> str:
        """Return the main text with the `template` subtrees removed.

        Explicitly marked main content that mostly matches the template is treated as a near-duplicate and kept in full.
        """
        filtered_text = self._text_without(template)
        full_text = (
            self._text_without(()) if template and self.is_marked else filtered_text
        )
        return filtered_text if 2 * len(filtered_text) >= len(full_text) else full_text

    def _text_without(self, template: Collection[int]) -> str:
        elements = self.outline.elements
        is_template = _propagate_to_descendants(
            elements, lambda element: _get_subtree_hash(element) in template
        )
        is_link = _propagate_to_descendants(
            elements, lambda element: element.tag == "a"
        )
        blocks = []
        for is_block, runs in itertools.groupby(self.outline.runs, bool):
            if is_block:
                main_runs = [
                    run
                    for run in runs
                    if self.may_be_text[run[0].number]
                    and not is_template[run[0].number]
                ]
                if self.is_marked or not _is_menu(main_runs, is_link):
                    blocks.append("".join(text for _, text in main_runs))
        return " ".join(" ".join(blocks).split())


def _get_subtree_hash(element: Element) -> int:
    return element.digest >> 1


def _propagate_to_descendants(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> list[bool]:
    """Return, for each element, whether it or any of its ancestors satisfies `predicate`."""
    flags = [predicate(elements[0])]
    for element in elements[1:]:
        flags.append(flags[element.parent.number] or predicate(element))
    return flags


def _flag_boilerplate(elements: list[Element], in_article: list[bool]) -> list[bool]:
    """Flag boilerplate elements by their markup, treating nested articles as reader comments.

    Elements that wrap the main content are exempt, because some layouts place it inside a form or inside a container
    named after the adjacent sidebar.
    """
    wraps_content = [
        element.kind == "main" or (element.tag == "h1" and in_article[element.number])
        for element in elements
    ]
    for element in reversed(elements[1:]):
        wraps_content[element.parent.number] |= wraps_content[element.number]

    def is_boilerplate(element: Element) -> bool:
        is_comment = element.tag == "article" and in_article[element.parent.number]
        return (element.kind == "furniture" or is_comment) and not wraps_content[
            element.number
        ]

    return _propagate_to_descendants(elements, is_boilerplate)


def _is_menu(runs: list[tuple[Element, str]], is_link: list[bool]) -> bool:
    """Return whether a block has non-heading links and no alphanumeric text outside its links."""
    links = [
        element
        for element, _ in runs
        if is_link[element.number] and element.parent.tag not in HEADING_TAGS
    ]
    plain_text = "".join(text for element, text in runs if not is_link[element.number])
    return bool(links) and not any(map(str.isalnum, plain_text))


def _extract_page_features(pages: pa.LargeStringArray) -> pa.StructArray:
    hashes, subtrees, marked = [], [], []
    for page in (_ParsedPage(html.as_py()) for html in pages):
        subtrees.append(sorted(page.subtrees()))
        hashes.append(xxh3_64_intdigest(repr(subtrees[-1]).encode()) >> 1)
        marked.append(page.is_marked)
    columns = [
        pa.array(hashes, pa.int64()),
        pa.array(marked, pa.bool_()),
        pa.array(subtrees, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, ["content", "is_marked", "subtrees"])


def _extract_texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    def iter_texts() -> Iterator[str]:
        for html, template in zip(pages, templates, strict=True):
            yield _ParsedPage(html.as_py() or "").text(
                set(template.values.to_numpy().tolist()) if template.is_valid else ()
            )

    return pa.array(iter_texts(), pa.string())


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))


def find_site_templates(
    pages: DataFrame,
    default_threshold: TemplateThreshold = TemplateThreshold(3, 0.5),
    article_threshold: TemplateThreshold = TemplateThreshold(8, 0.8),
) -> DataFrame:
    """Return one row per `host` that has recurring subtrees, with their hashes in the `template` column.

    Pages are deduplicated first, so a heavily duplicated article is not mistaken for a template. Because articles quote
    one another, explicitly marked main content must meet `article_threshold`; all other content must meet
    `default_threshold`.
    """
    features_udf = text_udf(
        _extract_page_features,
        "content BIGINT, is_marked BOOLEAN, subtrees ARRAY<BIGINT>",
    )
    page_features = (
        pages.select(_extract_host().alias("host"), "html")
        .dropna()
        .select("host", features_udf("html").alias("page"))
    )
    distinct_pages = stored(
        page_features.select("host", "page.*").dropDuplicates(
            ["host", "content", "is_marked"]
        )
    )
    host_page_counts = distinct_pages.groupBy("host").agg(
        count("*").alias("host_pages")
    )
    return (
        distinct_pages.select("host", "is_marked", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("n_pages"), bool_or("is_marked").alias("is_marked"))
        .filter(col("n_pages") >= min(default_threshold.pages, article_threshold.pages))
        .join(materialize_lookup(host_page_counts), "host")
        .filter(
            when(col("is_marked"), article_threshold.is_met()).otherwise(
                default_threshold.is_met()
            )
        )
        .groupBy("host")
        .agg(collect_list("subtree").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add the main `text` of each page's full `html`, removing `templates` (detected from `pages` by default).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with single spaces
    in document order. Null or empty HTML and boilerplate-only pages yield an empty string. Malformed markup is parsed
    on a best-effort basis. No template is applied to a page whose `url` is null or has no host. Duplicate rows and
    other columns are preserved, but an existing `text` column is overwritten. Empty input yields no rows.
    """
    templates = materialize(
        find_site_templates(pages) if templates is None else templates
    )
    (n_hashes,) = templates.selectExpr("coalesce(sum(size(template)), 0)").first()
    text = arrow_udf(_extract_texts, "string")(make_valid_utf8("row.html"), "template")
    return (
        pages.select(_extract_host().alias("host"), struct("*").alias("row"))
        .join(
            templates.hint(choose_join_hint(pages.sparkSession, n_hashes)),
            "host",
            "left",
        )
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
