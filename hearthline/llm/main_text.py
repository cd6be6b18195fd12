"""Extract the main text of web pages using wrappers inferred from pages on the same host.

Each page is parsed once. Text slot statistics are aggregated by host and page shape, so even a skewed host with
a third of all pages is reduced to its distinct shapes before the shuffle. The shapes are aligned into wrappers,
and the statistics are combined per wrapper slot: constant text belongs to the template, and the article is where
varying, non-link text is concentrated. The selected slots are then joined back to the pages.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.frames import aggregate, with_columns
from hearthline.functions.sizes import quote_identifier
from hearthline.llm.batches import iter_text_chunks
from hearthline.llm.page_shapes import HEADING_TAGS, find_boilerplate_words, parse_page
from hearthline.llm.wrappers import GROUP, SLOT, Term, infer_wrapper
from hearthline.operators.joins import join_lookup
from hearthline.scratch import materialize, release

# Hosts with more shapes than this are split across several wrappers, each inferred in a separate task.
SHAPES_PER_WRAPPER = 256

# Minimum link density for a menu slot, and minimum fraction of pages on which a template slot appears unchanged.
MENU_LINK_DENSITY = 0.7
TEMPLATE_PAGE_SHARE = 0.25
# The article is the first container after the headline with at least this fraction of the largest container's text.
# Repeated records such as comments are discounted when computing that maximum, since they can outweigh any article.
ARTICLE_SHARE = 0.5
RECORD_DISCOUNT = 0.3
# A <main> or <article> element without a headline is used only if it has at least this fraction of the page's text.
LANDMARK_SHARE = 0.1

# Elements treated as part of the body text rather than as containers.
TEXT_TAGS = HEADING_TAGS | {
    GROUP,
    *"address blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split(),
}

_SUMS = ("chars", "link_chars")
_DIGESTS = ("text", "page")
_SELECTION_SCHEMA = "layout binary, is_article array<boolean>"
_PAGE_SUMMARY_SCHEMA = (
    "shape string, blocks array<struct<slot: int, text: string>>, "
    "slots array<struct<chars: long, link_chars: long, text: long, page: long>>"
)


class Slot(NamedTuple):
    """A wrapper slot with its ancestor elements, outermost first, and features computed from the host's pages."""

    term: Term
    path: tuple[Term, ...]
    weight: float
    varies: bool
    is_template: bool
    is_menu: bool


def extract_main_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Return ``id_column``, ``url`` and the article ``text`` for each (url, html) row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    page order with blank lines. Null html or a page with only boilerplate yields empty text. Pages whose URL has no
    host are grouped as one host, and a host's only page is classified from its own markup. Each input row produces
    one output row, including duplicate rows and rows with null ids. Other columns are ignored.
    """
    source = pages.selectExpr(
        f"{quote_identifier(id_column)} AS id",
        "string(url) AS url",
        "make_valid_utf8(coalesce(html, '')) AS text",
    )
    summary_schema = to_arrow_schema(StructType.fromDDL(_PAGE_SUMMARY_SCHEMA))

    def parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            summaries = pa.RecordBatch.from_pylist(
                [_summarize_page(markup) for markup in chunk["text"].to_pylist()],
                summary_schema,
            )
            yield summaries.add_column(0, "id", chunk["id"]).add_column(
                1, "url", chunk["url"]
            )

    parsed = source.mapInArrow(
        parse_pages, f"id {source.dtypes[0][1]}, url string, {_PAGE_SUMMARY_SCHEMA}"
    )
    with_host = with_columns(
        parsed, host="lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)'))"
    )
    with_layout = materialize(
        with_columns(with_host, layout="unhex(sha2(host || '/' || shape, 256))")
    )
    return join_lookup(
        with_layout, _select_article_slots(with_layout), ["layout"], "left"
    ).selectExpr(
        f"id AS {quote_identifier(id_column)}",
        "url",
        r"array_join(filter(blocks, block -> is_article[block.slot]).text, '\n\n') AS text",
    )


def _summarize_page(markup: str) -> dict:
    """Return a page's shape, blocks and per-slot statistics.

    Each slot has its text and link character counts, a checksum of its text, and one of the page's longest block.
    """
    blocks, shape, slots = parse_page(markup)
    page_checksum = zlib.crc32(
        max((block.text for block in blocks), key=len, default="").encode()
    )
    slot_by_block, slot_stats = {}, []
    for slot, block_indices in enumerate(slots):
        slot_by_block.update(dict.fromkeys(block_indices, slot))
        text = "".join(blocks[index].text for index in block_indices)
        link_chars = sum(blocks[index].link_chars for index in block_indices)
        slot_stats.append(
            (len(text), link_chars, zlib.crc32(text.encode()), page_checksum)
        )
    block_rows = [
        (slot_by_block[index], block.text) for index, block in enumerate(blocks)
    ]
    return {"shape": shape, "blocks": block_rows, "slots": slot_stats}


def _select_article_slots(pages: DataFrame) -> DataFrame:
    """Return a boolean mask of the article slots for each ``layout`` (a hash of host and shape)."""
    slot_rows = pages.selectExpr(
        "host", "layout", "shape", "posexplode(slots) AS (slot, held)"
    )
    agg_exprs = {"pages": "count(*)"} | {name: f"sum(held.{name})" for name in _SUMS}
    agg_exprs |= {
        f"{func}_{name}": f"{func}(held.{name})"
        for name in _DIGESTS
        for func in ("min", "max")
    }
    slot_stats = aggregate(
        with_columns(slot_rows, shape="if(slot = 0, shape, NULL)"),
        ["host", "layout", "slot", "shape"],
        **agg_exprs,
    )
    evidence_expr = f"sort_array(collect_list(struct(slot, {', '.join(agg_exprs)})))"
    shapes = materialize(
        aggregate(
            slot_stats, ["host", "layout"], shape="max(shape)", evidence=evidence_expr
        )
    )
    hosts = materialize(
        aggregate(shapes, ["host"], wrappers=f"ceil(count(*) / {SHAPES_PER_WRAPPER})")
    )
    bucketed = with_columns(
        join_lookup(shapes, hosts, ["host"]), wrapper="pmod(xxhash64(layout), wrappers)"
    )
    article_masks = materialize(
        bucketed.groupBy("host", "wrapper").applyInArrow(
            _apply_inferred_wrapper, _SELECTION_SCHEMA
        )
    )
    release(shapes, hosts)
    return article_masks


def _apply_inferred_wrapper(shapes: pa.Table) -> pa.Table:
    """Infer one wrapper, starting with the most frequent shape, and use it to find each shape's article slots."""
    sorted_shapes = sorted(
        shapes.to_pylist(),
        key=lambda shape: (-shape["evidence"][0]["pages"], shape["shape"]),
    )
    wrapper = infer_wrapper(shape["shape"] for shape in sorted_shapes)
    evidence = [shape["evidence"] for shape in sorted_shapes]
    slots = list(
        _iter_content_slots(
            wrapper, (), evidence, sum(stats[0]["pages"] for stats in evidence)
        )
    )
    masks = []
    for shape_index, slot_stats in enumerate(evidence):
        article_slots = _find_article_slots(
            [slot for slot in slots if shape_index in slot.term.uses]
        )
        article_indices = {
            slot_index
            for slot in article_slots
            for slot_index in slot.term.uses[shape_index]
        }
        masks.append(
            [slot_index in article_indices for slot_index in range(len(slot_stats))]
        )
    return pa.table(
        {"layout": [shape["layout"] for shape in sorted_shapes], "is_article": masks}
    )


def _iter_content_slots(
    term: Term, path: tuple[Term, ...], evidence: list[list[dict]], total_pages: int
) -> Iterator[Slot]:
    """Yield the slots outside boilerplate elements, plus any headline inside a header that varies across pages.

    A slot's weight is its mean number of non-link characters per page, with template text counted only once.
    """
    if term.label == SLOT:
        slot_stats = [
            evidence[shape_index][slot_index]
            for shape_index, slot_indices in term.uses.items()
            for slot_index in slot_indices
        ]
        page_count = sum(evidence[shape_index][0]["pages"] for shape_index in term.uses)
        chars, link_chars = (sum(stats[name] for stats in slot_stats) for name in _SUMS)
        text_varies, pages_vary = (
            min(stats[f"min_{name}"] for stats in slot_stats)
            != max(stats[f"max_{name}"] for stats in slot_stats)
            for name in _DIGESTS
        )
        is_template = (
            pages_vary
            and not text_varies
            and page_count >= TEMPLATE_PAGE_SHARE * total_pages
        )
        weight = (chars - link_chars) / page_count / (page_count if is_template else 1)
        is_menu = (
            link_chars >= MENU_LINK_DENSITY * chars and path[-1].tag not in HEADING_TAGS
        )
        yield Slot(term, path, weight, text_varies, is_template, is_menu)
        return
    descendant_slots = (
        slot
        for child in term.children
        for slot in _iter_content_slots(child, (*path, term), evidence, total_pages)
    )
    if not _is_boilerplate(term, path):
        yield from descendant_slots
    elif find_boilerplate_words(term.label) == {"header"}:
        yield from (
            slot for slot in descendant_slots if slot.varies and _is_headline(slot)
        )


def _is_boilerplate(element: Term, path: tuple[Term, ...]) -> bool:
    """Check whether an element's label marks it as boilerplate.

    An article's own header and layout containers around the article, such as ``with-sidebar``, are excluded.
    """
    keywords = find_boilerplate_words(element.label)
    if not keywords or (
        keywords == {"header"}
        and any(ancestor.tag in ("article", "main") for ancestor in path)
    ):
        return False
    descendant_tags = {descendant.tag for descendant in element.descendants()}
    wraps_content = "main" in descendant_tags or (
        descendant_tags >= {"h1", "p"}
        and (keywords != {"header"} or descendant_tags & {"article", "div"})
    )
    return element.tag in ("header", "nav", "aside", "footer") or not wraps_content


def _find_article_slots(slots: list[Slot]) -> list[Slot]:
    """Select the headline and article body slots from the slots of one shape."""
    slots = _filter_to_landmarks([slot for slot in slots if not slot.is_menu])
    if not slots:
        return []
    container, container_weight = _find_main_container(slots)
    positions = [
        pos for pos, slot in enumerate(slots) if _find_container(slot) is container
    ]
    container_path = slots[positions[0]].path[
        : slots[positions[0]].path.index(container) + 1
    ]
    article = next(
        (
            ancestor
            for ancestor in reversed(container_path)
            if ancestor.tag == "article"
        ),
        None,
    )
    headline = next(
        (slot for slot in slots[positions[0] :: -1] if _is_headline(slot)), None
    )
    candidates = [
        slot
        for pos, slot in enumerate(slots)
        if slot is headline
        or article in slot.path
        or _is_in_container(slot, container_path, positions[0] <= pos <= positions[-1])
        or _is_article_continuation(slot, container_path, container_weight)
    ]
    content_slots = [
        slot
        for slot in candidates
        if not slot.is_template or (article and slot.path[-1].tag == "h1")
    ]
    return (
        content_slots
        if 2 * _weight(content_slots) > _weight(candidates)
        else candidates
    )


def _filter_to_landmarks(slots: list[Slot]) -> list[Slot]:
    """Restrict slots to the page's <main> and <article> elements, if any, plus a headline directly before them."""
    for landmark in ("main", "article"):
        landmark_slots = [
            slot
            for slot in slots
            if any(
                ancestor.tag == landmark and not ancestor.repeated
                for ancestor in slot.path
            )
        ]
        if (
            any(map(_is_headline, landmark_slots))
            or _weight(landmark_slots) >= LANDMARK_SHARE * _weight(slots) > 0
        ):
            slots = [
                *filter(_is_headline, slots[: slots.index(landmark_slots[0])][-1:]),
                *landmark_slots,
            ]
    return slots


def _find_main_container(slots: list[Slot]) -> tuple[Term, float]:
    """Return the element containing the article's body text, and the weight of that text."""
    first_headline = next(
        (pos for pos, slot in enumerate(slots) if _is_headline(slot)), None
    )
    weights, discounted_weights = Counter(), Counter()
    for slot in [
        slot for slot in slots[first_headline:] if slot.path[-1].tag not in HEADING_TAGS
    ] or slots:
        is_record = any(
            ancestor.repeated and ancestor.tag not in TEXT_TAGS
            for ancestor in slot.path
        )
        weights[_find_container(slot)] += slot.weight
        discounted_weights[_find_container(slot)] += slot.weight * (
            RECORD_DISCOUNT if is_record else 1
        )
    min_weight = max(discounted_weights.values()) * (
        1 if first_headline is None else ARTICLE_SHARE
    )
    return next(
        (container, weight)
        for container, weight in weights.items()
        if weight >= min_weight
    )


def _is_headline(slot: Slot) -> bool:
    return slot.path[-1].tag == "h1" and not slot.is_template


def _weight(slots: list[Slot]) -> float:
    return sum(slot.weight for slot in slots)


def _find_container(slot: Slot) -> Term:
    """Return the slot's nearest ancestor that is neither a text element nor part of a repeated record."""
    first_repeated = next(
        (depth for depth, ancestor in enumerate(slot.path) if ancestor.repeated),
        len(slot.path),
    )
    return next(
        ancestor
        for ancestor in reversed(slot.path[:first_repeated])
        if ancestor.tag not in TEXT_TAGS
    )


def _is_in_container(
    slot: Slot, container_path: tuple[Term, ...], is_within_body: bool
) -> bool:
    """Check whether a slot is in the article's container, excluding nested divs before or after the body text.

    The container is the last element of ``container_path``.
    """
    has_no_nested_div = all(
        element.tag != "div" for element in slot.path[len(container_path) :]
    )
    return slot.path[: len(container_path)] == container_path and (
        is_within_body or has_no_nested_div
    )


def _is_article_continuation(
    slot: Slot, container_path: tuple[Term, ...], container_weight: float
) -> bool:
    """Check whether a slot is in a sibling of the article's container that has the same label.

    Siblings without a class must be divs used as paragraphs, containing only text of comparable length.
    """
    depth = len(container_path)
    container = container_path[-1]
    sibling = (
        slot.path[depth - 1]
        if len(slot.path) >= depth and slot.path[: depth - 1] == container_path[:-1]
        else container
    )
    if sibling is container or sibling.label != container.label:
        return False
    is_text_only = all(
        child.label == SLOT
        for element in (container, sibling)
        for child in element.children
    )
    return not container.is_anonymous or (
        container.tag == "div"
        and is_text_only
        and slot.weight >= ARTICLE_SHARE * container_weight
    )
