"""Extract the main text of web pages by classifying blocks with a conditional random field (CRF).

A block's features cover its ancestors' tags and class names, its text statistics, and its position
relative to the page's headline and the element with the most prose. The transition type between two
blocks is their distance in the DOM tree. This lets the model learn that content is contiguous and that
labels change at container boundaries, so it can keep a short line in the middle of an article.
"""

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.crf import fit_crf, viterbi
from trailmark.llm.frames import make_elementwise_kernel, with_text_fields
from trailmark.llm.markup import Block, Element, Page, parse_attributes, parse_page
from trailmark.llm.training import bounded_sample

BLOCK_SEPARATOR = "\n\n"

# Tag names and keywords in class, id and role attributes that commonly identify each type of page section.
SECTION_KEYWORDS = {
    "content": "article articlebody content entry main post prose story",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination tabs toc toolbar",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsense adslot advert advertisement advertising adverts promo promotion sponsor sponsored",
    "form": "button fieldset form label login newsletter option search select signup subscribe",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses",
    "sharing": "share sharing social tags",
    "unseen": "hidden svg",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
# Splits attribute values into keywords. Skips names like "has-sidebar", which describe contents rather than role.
_KEYWORD_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_A-Z]\S*|([A-Z]?[a-z]+|[A-Z]+(?![a-z]))"
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_TEXT_CONTAINER_TAGS = {
    "p",
    "pre",
    "blockquote",
    "li",
    "ul",
    "ol",
    "dl",
    "dt",
    "dd",
    *_HEADING_TAGS,
}
_ROOT_TAGS = ("", "html", "body")
_SENTENCE_TERMINATORS = ".!?。"
_NUM_TRANSITION_TYPES = 5
# Longer pages are split into multiple training chains to bound the number of forward-backward steps.
_MAX_TRAINING_CHAIN_LENGTH = 96


def _get_section_types(element: Element) -> set[str]:
    keywords = [element.tag]
    if element.attributes and element.tag not in _ROOT_TAGS:
        attributes = parse_attributes(element.attributes)
        keywords += _KEYWORD_PATTERN.findall(
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
        )
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            keywords.append("hidden")
    return {
        _SECTION_BY_KEYWORD[keyword]
        for keyword in map(str.lower, keywords)
        if keyword in _SECTION_BY_KEYWORD
    }


def _inherited(page: Page) -> dict[Element, frozenset[str]]:
    """Return each element's structural features, including those inherited from its ancestors.

    An element that wraps the whole article, such as a page-wide form, does not mark it as boilerplate.
    """
    char_counts = Counter()
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    wrappers = {
        element.parent for element in page.elements if element.tag in ("main", "h1")
    }
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
        if element in wrappers:
            wrappers.add(element.parent)

    inherited = {None: frozenset()}
    for element in page.elements:
        sections = _get_section_types(element)
        if element in wrappers and (
            2 * char_counts[element] > char_counts[None]
            or "in:content" in inherited[element.parent]
        ):
            sections &= {"content"}
        features = {f"in:{section}" for section in sections - {"content"} or sections}
        if sections - {"content"}:
            features.add("furniture")
        if element.tag in (
            "article",
            "main",
            "section",
            "table",
            "ul",
            "ol",
            "blockquote",
            "figure",
        ):
            features.add(f"under:{element.tag}")
            if (
                element.tag == "article"
                and "under:article" in inherited[element.parent]
            ):
                features.add("nested_article")
        inherited[element] = (
            inherited[element.parent] | features
            if features
            else inherited[element.parent]
        )
    return inherited


def _get_transition_type(previous: Element | None, current: Element) -> int:
    """Return 0 for the first block, otherwise 1 plus the distance to the lowest common ancestor, capped at 4."""
    if previous is None:
        return 0
    max_depth = max(previous.depth, current.depth)
    while (
        previous is not current
        and max_depth - min(previous.depth, current.depth) < _NUM_TRANSITION_TYPES - 2
    ):
        previous, current = (
            (previous.parent, current)
            if previous.depth > current.depth
            else (previous, current.parent)
        )
    return 1 + min(
        max_depth - min(previous.depth, current.depth), _NUM_TRANSITION_TYPES - 2
    )


def _get_block_features(block: Block) -> list[str]:
    text = block.text
    size_bin = bisect((12, 25, 50, 100, 200, 400), len(text))
    link_density_bin = bisect((0.01, 0.3, 0.6, 0.9), block.link_chars / len(text))
    features = [
        f"tag:{block.element.tag}",
        f"size:{size_bin}",
        f"linked:{link_density_bin}",
        f"closed:{text[-1] in _SENTENCE_TERMINATORS}",
    ]
    return [*features, "copyright"] if "©" in text else features


def _is_prose(block: Block) -> bool:
    return block.element.tag not in _HEADING_TAGS and (
        len(block.text) >= 80 or block.text[-1] in _SENTENCE_TERMINATORS
    )


def _find_block_containers(page: Page) -> list[Element]:
    """Return each block's nearest enclosing non-leaf element, skipping text elements such as paragraphs and lists."""
    containers = {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent]
            if element.tag in _TEXT_CONTAINER_TAGS
            else element
        )
    internal_nodes = {page.elements[0], *(element.parent for element in page.elements)}
    return [
        containers[element if element in internal_nodes else element.parent]
        for _, _, element in page.blocks
    ]


def _get_context_features(
    page: Page, inherited: Mapping[Element, frozenset[str]]
) -> dict[int, list[str]]:
    """Map the index of each block not marked as boilerplate to features of its position relative to the likely article."""
    containers = _find_block_containers(page)
    candidates = {
        i: block
        for i, block in enumerate(page.blocks)
        if "furniture" not in inherited[block.element]
    }
    low_link_blocks = {
        i: block
        for i, block in candidates.items()
        if 2 * block.link_chars < len(block.text)
    }
    headline_idx = next(
        (i for i, block in low_link_blocks.items() if block.element.tag == "h1"), -1
    )
    lead_idx = next(
        (
            i
            for i, block in low_link_blocks.items()
            if i > headline_idx and _is_prose(block)
        ),
        -1,
    )

    prose_scores = defaultdict(float)
    tag_scores = defaultdict(float)
    for i, block in low_link_blocks.items():
        container = containers[i]
        weight = (
            0.25
            if i < headline_idx or container.tag in _ROOT_TAGS
            else 4 if "in:content" in inherited[container] else 1
        )
        prose_scores[container] += weight * len(block.text)
        tag_scores[container, block.element.tag] += weight * len(block.text)
    main_container, dominant_tag = max(
        tag_scores,
        key=lambda k: (prose_scores[k[0]], tag_scores[k]),
        default=(page.elements[0], ""),
    )
    region_roots = {"core": main_container, "by_core": main_container.parent}
    region_roots |= {
        name: containers[i]
        for name, i in (("by_headline", headline_idx), ("by_lead", lead_idx))
        if i >= 0
    }
    regions = {None: ()}
    for element in page.elements:
        parent_regions = (
            ()
            if element.parent and element.parent.tag in _ROOT_TAGS
            else regions[element.parent]
        )
        regions[element] = (
            *parent_regions,
            *(name for name, root in region_roots.items() if root is element),
        )

    has_content_section = any(
        "in:content" in inherited[block.element] for block in low_link_blocks.values()
    )
    default_location = "outside_content" if has_content_section else "unnamed"
    context_features = {}
    for i, block in candidates.items():
        container = containers[i]
        location = (
            "in_content"
            if "in:content" in inherited[block.element]
            else default_location
        )
        features = [
            *regions[container],
            f"regions:{regions[container]}",
            f"from_headline:{i >= headline_idx if headline_idx >= 0 else None}",
            f"share:{bisect((0.1, 0.3, 0.6), prose_scores[container] / max(prose_scores[main_container], 1))}",
            f"tag:{block.element.tag}&usual:{block.element.tag == dominant_tag}",
        ]
        context_features[i] = [
            location,
            f"home:{container.tag}",
            *features,
            *(f"{location}&{name}" for name in features),
        ]
    return context_features


def build_feature_chain(page: Page) -> list[tuple[list[str], int]]:
    """Return each block's features and its transition type from the previous block."""
    inherited = _inherited(page)
    context_features = _get_context_features(page, inherited)
    chain = []
    prev_element = None
    for i, block in enumerate(page.blocks):
        features = [
            "bias",
            *inherited[block.element],
            *_get_block_features(block),
            *context_features.get(i, ()),
        ]
        chain.append((features, _get_transition_type(prev_element, block.element)))
        prev_element = block.element
    return chain


@dataclass(frozen=True)
class Extractor:
    """A trained CRF: feature weights for the content label and one transition matrix per transition type."""

    weights: Mapping[str, float]
    transitions: list

    def main_text(self, html: str) -> str:
        page = parse_page(html)
        chain = build_feature_chain(page)
        emissions = [
            round(sum(self.weights.get(name, 0.0) for name in features), 9)
            for features, _ in chain
        ]
        labels = viterbi(
            emissions,
            [self.transitions[transition_type] for _, transition_type in chain],
        )
        return BLOCK_SEPARATOR.join(
            block.text for block, is_content in zip(page.blocks, labels) if is_content
        )


def _extract_article_text(html: str) -> str | None:
    page = parse_page(html)
    if sum(element.tag == "article" for element in page.elements) != 1:
        return None
    inherited = _inherited(page)
    article_blocks = (
        block for block in page.blocks if "under:article" in inherited[block.element]
    )
    return BLOCK_SEPARATOR.join(
        block.text
        for block in article_blocks
        if "furniture" not in inherited[block.element]
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add a ``main_text`` training label for pages with exactly one ``<article>`` element, and null for the rest."""
    return with_text_fields(
        pages,
        make_elementwise_kernel(_extract_article_text),
        "main_text string",
        "html",
    )


def _build_labelled_chains(html: str, main_text: str) -> list[list[tuple]]:
    """Label the blocks that make up ``main_text``. Among duplicate blocks, prefer the one closest to its end."""
    page = parse_page(html)
    target_texts = main_text.split(BLOCK_SEPARATOR)
    block_texts, stop = [block.text for block in page.blocks], 0
    for text in target_texts:
        stop = next(
            (i + 1 for i in range(stop, len(block_texts)) if block_texts[i] == text),
            stop,
        )
    labels = [0] * len(block_texts)
    remaining = Counter(target_texts)
    for i in reversed(range(stop)):
        labels[i] = int(remaining[block_texts[i]] > 0)
        remaining[block_texts[i]] -= 1
    items = [
        (sorted(features), transition_type, label)
        for (features, transition_type), label in zip(build_feature_chain(page), labels)
    ]
    return [list(chunk) for chunk in batched(items, _MAX_TRAINING_CHAIN_LENGTH)]


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, l2_penalty: float = 1.0
) -> Extractor:
    """Train an extractor on at most ``max_pages`` distinct pages with ``html`` and ``main_text`` columns.

    ``main_text`` holds the content blocks joined by blank lines. Rows where either column is null are
    ignored. If no rows remain, the model extracts no content.
    """
    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    item_type = pa.struct(
        {"features": pa.list_(pa.string()), "joint": pa.int32(), "label": pa.int32()}
    )

    @F.arrow_udf("array<array<struct<features array<string>, joint int, label int>>>")
    def build_chains(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_build_labelled_chains, htmls.to_pylist(), main_texts.to_pylist()),
            pa.list_(pa.list_(item_type)),
        )

    text_cols = [F.make_valid_utf8(name) for name in sample.columns]
    chains = sample.select(
        F.xxhash64(*text_cols).alias("page"),
        F.posexplode_outer(build_chains(*text_cols)),
    )
    chains = (
        chains.toArrow()
        .drop_null()
        .sort_by([("page", "ascending"), ("pos", "ascending")])["col"]
        .combine_chunks()
    )
    features, transition_types, labels = chains.flatten().flatten()
    encoded_features = features.flatten().dictionary_encode()
    columns = (
        encoded_features.indices,
        features.value_lengths(),
        transition_types,
        labels,
        chains.value_lengths(),
    )
    weights, fitted_transitions = fit_crf(
        *(column.to_numpy().astype(np.int64) for column in columns), l2_penalty
    )
    transitions = np.concatenate(
        [
            fitted_transitions,
            np.zeros((_NUM_TRANSITION_TYPES - len(fitted_transitions), 2, 2)),
        ]
    )
    return Extractor(
        dict(zip(encoded_features.dictionary.to_pylist(), weights.tolist())),
        transitions.tolist(),
    )


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add ``text``, the content blocks of the full ``html`` joined by blank lines, and its length ``n_chars``.

    Pages that are null, empty or have no content yield an empty string. A block is excluded on a score tie.
    Rows are processed independently, in time linear in the page length and without a shuffle.
    """
    extracted = with_text_fields(
        pages, make_elementwise_kernel(extractor.main_text), "text string", "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
