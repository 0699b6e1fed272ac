"""Main-text extraction from web pages by removing each site's template.

Every block-level subtree of every page is hashed, and the hashes are counted per host. A subtree that appears on many
of a host's pages is treated as template boilerplate and removed, regardless of its markup.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns, literal
from meterlake.llm.article import extract_article
from meterlake.llm.batches import flat_map
from meterlake.llm.frames import store, store_and_measure
from meterlake.llm.outline import parse_outline
from meterlake.operators.combine import MAX_BROADCAST_BYTES

_HOST_IN_URL = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:\s]++)"
_HOST = f"nullif(lower(regexp_extract(url, {literal(_HOST_IN_URL)})), '')"
_HTML_BYTES = "binary(coalesce(string(html), ''))"

# Sentinel added to every page's subtree list, so its count is the host's page count. Real hashes are never negative.
_ANY_PAGE = -1

# Templates with up to this many subtrees are attached in full to each of the host's pages. Larger ones join by subtree.
_MAX_LISTED_SUBTREES = 1000


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum frequency of a subtree within a host.

    A subtree must appear on at least ``pages`` pages and on at least the fraction ``share`` of the host's pages. If
    set, ``enough`` caps the page count required by ``share``, regardless of host size.
    """

    pages: int
    share: float
    enough: int | None = None

    @property
    def condition(self) -> str:
        share_threshold = f"{self.share} * host_pages"
        threshold = (
            share_threshold
            if self.enough is None
            else f"least({share_threshold}, {self.enough})"
        )
        return f"pages >= {self.pages} AND pages >= {threshold}"


def find_templates(
    pages: DataFrame,
    recurring: RecurrenceThreshold = RecurrenceThreshold(3, 0.02, 20),
    pervasive: RecurrenceThreshold = RecurrenceThreshold(5, 0.8),
) -> DataFrame:
    """Return ``host``, the ``subtree`` hash and ``is_pervasive`` for each subtree meeting the ``recurring`` threshold.

    ``pages`` must have ``url`` and ``html`` columns. Pages are deduplicated by visible content within each host, and
    pages whose URL has no host are ignored.
    """
    host_pages = pages.selectExpr(f"{_HOST} AS host", f"{_HTML_BYTES} AS html").filter(
        "host IS NOT NULL"
    )
    page_hashes = flat_map(
        host_pages, _subtree_hashes, "host string, content long, subtrees array<long>"
    )
    counts = store(
        page_hashes.dropDuplicates(["host", "content"])
        .selectExpr("host", "explode(subtrees) AS subtree")
        .groupBy("host", "subtree")
        .agg(*columns(pages="count(*)"))
        .filter(F.col("pages") >= recurring.pages)
    )
    host_totals = counts.filter(F.col("subtree") == _ANY_PAGE).selectExpr(
        "host", "pages AS host_pages"
    )
    frequent_subtrees = (
        counts.filter(F.col("subtree") != _ANY_PAGE)
        .join(host_totals, "host")
        .filter(recurring.condition)
    )
    return frequent_subtrees.selectExpr(
        "host", "subtree", f"{pervasive.condition} AS is_pervasive"
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``template_chars`` and ``furniture_chars`` for each row.

    Duplicate rows are preserved. ``text`` is the article's blocks in page order, joined by single spaces; it is empty
    for a null or empty page. The two counts are the characters removed by template matching and by markup-based
    boilerplate detection, respectively. ``templates`` is the output of :func:`find_templates`, computed from ``pages``
    by default. Pages whose host has no template are cleaned using their markup alone.
    """
    templates = store(find_templates(pages) if templates is None else templates)
    large_hosts, metrics = store_and_measure(
        templates.groupBy("host")
        .count()
        .filter(F.col("count") > _MAX_LISTED_SUBTREES)
        .select("host"),
        bytes="coalesce(sum(64 + octet_length(host)), 0)",
    )
    host_pages = pages.selectExpr(
        "bigint(page_id)", "string(url)", f"{_HTML_BYTES} AS html", f"{_HOST} AS host"
    )
    if metrics["bytes"]:
        large_hosts = (
            F.broadcast(large_hosts)
            if metrics["bytes"] <= MAX_BROADCAST_BYTES
            else large_hosts
        )
        small_host_pages = _with_subtree_lists(
            host_pages.join(large_hosts, "host", "anti"),
            templates.join(large_hosts, "host", "anti"),
            "host",
        )
        joined_df = small_host_pages.unionByName(
            _with_page_subtrees(host_pages.join(large_hosts, "host", "semi"), templates)
        )
    else:
        joined_df = _with_subtree_lists(host_pages, templates, "host")
    return flat_map(
        joined_df.select("page_id", "url", "html", "recurring", "pervasive"),
        _extract_page_text,
        "page_id long, url string, text string, template_chars long, furniture_chars long",
    )


def _with_subtree_lists(
    pages: DataFrame, subtrees: DataFrame, *join_keys: str
) -> DataFrame:
    """Left-join arrays of ``recurring`` and ``pervasive`` subtree hashes to the pages on ``join_keys``."""
    aggregates = columns(
        recurring="collect_set(subtree)",
        pervasive="collect_set(subtree) FILTER (WHERE is_pervasive)",
    )
    lookup, metrics = store_and_measure(
        subtrees.groupBy(*join_keys).agg(*aggregates),
        bytes=f"coalesce(sum({64 * len(join_keys)} + octet_length(host) + 8 * (size(recurring) + size(pervasive))), 0)",
    )
    return pages.join(
        F.broadcast(lookup) if metrics["bytes"] <= MAX_BROADCAST_BYTES else lookup,
        list(join_keys),
        "left",
    )


def _with_page_subtrees(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the same arrays as :func:`_with_subtree_lists`, limited to the subtrees present on each page.

    This keeps row size independent of the size of the host's template.
    """
    keyed_df = pages.withColumn("page_key", F.expr("unhex(sha2(html, 256))"))
    subtrees = flat_map(
        keyed_df.select("host", "page_key", "html"),
        _explode_page_subtrees,
        "host string, page_key binary, subtree long",
    )
    return _with_subtree_lists(
        keyed_df, subtrees.join(templates, ["host", "subtree"]), "host", "page_key"
    ).drop("page_key")


def _explode_page_subtrees(*values: pa.Scalar) -> Iterator[tuple]:
    host, page_key, html = (value.as_py() for value in values)
    for digest in {
        element.digest
        for element in parse_outline(html.decode(errors="replace")).elements
    }:
        yield host, page_key, digest


def _subtree_hashes(host: pa.Scalar, html: pa.Scalar) -> Iterator[tuple]:
    if elements := parse_outline(html.as_py().decode(errors="replace")).elements:
        yield host.as_py(), elements[0].digest, [
            _ANY_PAGE,
            *{element.digest for element in elements},
        ]


def _extract_page_text(*values: pa.Scalar) -> Iterator[tuple]:
    page_id, url, html, recurring, pervasive = (value.as_py() for value in values)
    page = parse_outline(html.decode(errors="replace"))
    yield page_id, url, *extract_article(
        page, set(recurring or ()), set(pervasive or ())
    )
