"""Wrapper induction for a small group of pages from one host.

The pages' DOM trees are aligned with each other. Text that is constant at the same position across pages belongs to
the template. Positions where it varies are slots, and the highest-weighted slot across the group holds the article.
Menus and ads can vary too, so elements that the markup identifies as boilerplate are removed first.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from statistics import fmean

from tickloom.llm.dom import HEADING_TAGS, PROSE_TAGS, TextBlock, Node, parse_page
from tickloom.llm.tree_matching import Slot, align_pages

# Tags, class/id/role tokens and captions that identify boilerplate around the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "[hidden] ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
BOILERPLATE_CAPTION = re.compile(
    r"(?i)(\d+ )?(advertisement|(reader )?comments?|replies|leave a (comment|reply)|related (articles|posts))[\W\d]*"
)
ARTICLE_NAMES = frozenset("article content entry post story".split())

# (minimum fraction, minimum count) of the distinct pages with a slot that must repeat a text for it to be constant.
# The thresholds are stricter inside an <article> element, where different articles may share a line by chance.
CONSTANT_TEXT_THRESHOLDS = (0.6, 2)
ARTICLE_CONSTANT_TEXT_THRESHOLDS = (0.9, 4)
# A page with a lower ratio of new bigrams is a near-duplicate. Counting it would misclassify its article as template.
MIN_NEW_TEXT_RATIO = 0.25
# The first paragraph after the title is most likely the article's lead, so its container's weight is boosted.
LEAD_CHARS, LEAD_FACTOR = 80, 4

# Tables are excluded because they can be used for page layout as well as for content.
_BODY_TEXT_TAGS = PROSE_TAGS - {"table"}

NodeSlots = dict[Node, Slot]


def extract_articles(pages: list[str | None]) -> list[str]:
    """Extract the main text of each page from a single host, as newline-separated blocks."""
    trees = [parse_page(html) for html in pages]
    for tree in trees:
        _drop_boilerplate(tree, tree.weight(), in_article=False)
    slots = align_pages(trees)
    _drop_constant_text(trees, slots)
    articles = map(_expand_to_article, trees, _content_nodes(trees, slots))
    return ["\n".join(block.text for block in sorted(blocks)) for blocks in articles]


def _drop_boilerplate(node: Node, page_weight: int, in_article: bool) -> None:
    in_article = in_article or node.tag in ("article", "main")
    node.children = [
        child
        for child in node.children
        if not _is_boilerplate(child, page_weight, in_article)
    ]
    for child in node.children:
        _drop_boilerplate(child, page_weight, in_article)


def _is_boilerplate(node: Node, page_weight: int, in_article: bool) -> bool:
    """Check for boilerplate markers, exempting nodes that hold the article title or wrap the page, as some forms do."""
    first_blocks = node.blocks or node.children[0].blocks
    has_caption = (
        node.tag in ("div", "section")
        and first_blocks
        and BOILERPLATE_CAPTION.fullmatch(first_blocks[0].text)
    )
    if (
        node.tag not in BOILERPLATE_TAGS
        and BOILERPLATE_NAMES.isdisjoint(node.names)
        and not has_caption
    ):
        return False
    if (
        node.holds("main")
        or node.holds("h1")
        and (in_article or not ARTICLE_NAMES.isdisjoint(node.names))
    ):
        return False
    wraps_page = (
        node.tag != "header"
        and node.holds("h1")
        and node.holds("p")
        and 2 * node.weight() > page_weight
    )
    return not wraps_page


def _drop_constant_text(trees: list[Node], slots: NodeSlots) -> None:
    if len(distinct_trees := _deduplicate_pages(trees)) > 1:
        for node, varying in _varying_blocks(trees, distinct_trees, slots).items():
            node.blocks = varying
        return
    # The pages are near-duplicates, or the template dwarfs their articles. Only whole subtrees are safe to drop.
    trees_by_text = {
        tuple(block.text for block in tree.all_blocks()): tree for tree in trees
    }
    varying = _varying_blocks(trees, list(trees_by_text.values()), slots)
    for tree in trees:
        _drop_constant_parts(tree, varying)


def _deduplicate_pages(trees: list[Node]) -> list[Node]:
    """Return the pages that are not near-duplicates of earlier ones."""
    seen, distinct_trees = set(), []
    for tree in trees:
        bigrams = set()
        for block in tree.all_blocks():
            words = block.text.split(" ")
            bigrams.update(map(hash, zip(["", *words], words)))
        if len(bigrams - seen) > MIN_NEW_TEXT_RATIO * len(bigrams):
            distinct_trees.append(tree)
        seen |= bigrams
    return distinct_trees


def _iter_node_positions(
    node: Node,
    slots: NodeSlots,
    parent_slot: Slot | None = None,
    in_article: bool = False,
) -> Iterator[tuple[Node, Slot | None, bool]]:
    """Yield each node with its parent's slot, which identifies a closing line after any number of sections."""
    in_article = in_article or node.tag == "article"
    yield node, parent_slot, in_article
    for child in node.children:
        yield from _iter_node_positions(child, slots, slots[node], in_article)


def _varying_blocks(
    trees: list[Node], distinct_trees: list[Node], slots: NodeSlots
) -> dict[Node, list[TextBlock]]:
    text_counts, slot_counts = Counter(), Counter()
    for tree in distinct_trees:
        positions = list(_iter_node_positions(tree, slots))
        slot_counts.update({parent for _, parent, _ in positions})
        text_counts.update(
            {
                (parent, node.label, block.text)
                for node, parent, _ in positions
                for block in node.blocks
            }
        )

    def filter_varying(
        node: Node, parent: Slot | None, in_article: bool
    ) -> list[TextBlock]:
        min_fraction, min_pages = (
            ARTICLE_CONSTANT_TEXT_THRESHOLDS if in_article else CONSTANT_TEXT_THRESHOLDS
        )
        threshold = max(min_pages, min_fraction * slot_counts[parent])
        return [
            block
            for block in node.blocks
            if text_counts[parent, node.label, block.text] < threshold
        ]

    return {
        position[0]: filter_varying(*position)
        for tree in trees
        for position in _iter_node_positions(tree, slots)
    }


def _drop_constant_parts(
    node: Node, varying_blocks: dict[Node, list[TextBlock]]
) -> None:
    """Drop containers and named paragraphs with no varying text, unless they contain the title or the article."""

    def has_varying_text(subtree: Node) -> bool:
        return any(varying_blocks[descendant] for descendant in subtree.walk())

    def should_keep(child: Node) -> bool:
        return (
            child.tag in _BODY_TEXT_TAGS
            and not child.kind
            or has_varying_text(child)
            or child.holds("article", "h1")
        )

    if node.tag not in _BODY_TEXT_TAGS | {"article"} and has_varying_text(node):
        node.children = list(filter(should_keep, node.children))
        for child in node.children:
            _drop_constant_parts(child, varying_blocks)


def _content_nodes(trees: list[Node], slots: NodeSlots) -> list[Node]:
    """Return, for each page, the container whose slot has the highest mean share of varying text across pages."""
    page_weights = [_container_weights(tree) for tree in trees]
    shares = defaultdict(list)
    for weights in page_weights:
        total = sum(weights.values())
        for node, weight in weights.items():
            shares[slots[node]].append(weight / total)
    return [
        max(weights, key=lambda node: fmean(shares[slots[node]]), default=tree)
        for weights, tree in zip(page_weights, trees)
    ]


def _container_weights(tree: Node) -> dict[Node, float]:
    """Weight each container in the page's declared main content by the length of its direct and paragraph text.

    Text in similar siblings gets half weight, because repeated containers may be either sections or comments.
    """
    titled_articles = (
        node for node in tree.walk() if node.tag == "article" and node.holds("h1")
    )
    candidate_scopes = [
        *titled_articles,
        *(node for node in tree.walk() if node.tag == "main"),
    ]
    scope = next(filter(Node.weight, candidate_scopes), tree)
    titles = _title_blocks(tree) or _title_blocks(tree, "h2")
    after_title = (
        block
        for block in scope.all_blocks()
        if titles and block.order > titles[0].order
    )
    lead = min(
        (block for block in after_title if block.unlinked >= LEAD_CHARS), default=None
    )

    sibling_groups = defaultdict(list, {None: [scope]})
    for parent in scope.walk():
        for child in parent.children:
            if child.tag not in PROSE_TAGS:
                sibling_groups[parent, _sibling_signature(child)].append(child)
    weights = {}
    for siblings in sibling_groups.values():
        texts = {node: _body_text_blocks(node) for node in siblings}
        lengths = {
            node: sum(block.unlinked for block in blocks)
            for node, blocks in texts.items()
        }
        total, factor = sum(lengths.values()), (
            LEAD_FACTOR if any(lead in blocks for blocks in texts.values()) else 1
        )
        weights |= {
            node: factor * (length + total) / 2
            for node, length in lengths.items()
            if length
        }
    return weights


def _sibling_signature(container: Node) -> object:
    """Return a grouping key for siblings that continue the same text: their names or, if unnamed, their structure."""
    if container.tag in ("article", "td"):
        return container
    if container.kind or container.tag == "section":
        return container.label, container.names
    return container.label, frozenset(child.tag for child in container.children) - (
        HEADING_TAGS - {"h1"}
    )


def _body_text_blocks(container: Node) -> list[TextBlock]:
    paragraphs = (child for child in container.children if child.tag in _BODY_TEXT_TAGS)
    return container.blocks + [
        block for paragraph in paragraphs for block in paragraph.all_blocks()
    ]


def _title_blocks(tree: Node, tag: str = "h1") -> list[TextBlock]:
    return [block for node in tree.walk() if node.tag == tag for block in node.blocks]


def _expand_to_article(tree: Node, core: Node) -> list[TextBlock]:
    """Return the blocks of the ``<article>`` enclosing ``core``, falling back to ``core`` and its similar siblings."""
    parents = {child: node for node in tree.walk() for child in node.children}
    article = core
    while article and article.tag != "article":
        article = parents.get(article)
    region = article or (
        tree if core is tree else _merge_similar_siblings(core, parents[core])
    )
    blocks = _drop_link_lists(region)
    titles = _title_blocks(tree)
    if blocks and set(titles).isdisjoint(blocks):
        first_block = min(blocks)
        blocks += [title for title in titles if title < first_block][-1:]
    return blocks


def _merge_similar_siblings(core: Node, parent: Node) -> Node:
    signature = _sibling_signature(core)
    nodes = [
        node
        for node in parent.children
        if node.tag in _BODY_TEXT_TAGS or _sibling_signature(node) == signature
    ]
    return Node(parent.tag, children=nodes)


def _drop_link_lists(node: Node) -> list[TextBlock]:
    blocks = list(node.blocks)
    for child in node.children:
        child_blocks = _drop_link_lists(child)
        mostly_links = 4 * sum(block.unlinked for block in child_blocks) < sum(
            len(block.text) for block in child_blocks
        )
        if not (mostly_links and child.tag in ("div", "ol", "section", "table", "ul")):
            blocks += child_blocks
    return blocks
