"""DOM tree alignment against an incrementally built template, using simple tree matching (Yang, 1991)."""

from dataclasses import dataclass, field

from tickloom.llm.dom import Node

# Children whose indices differ by more than this are not matched, which keeps matching linear in the child count.
# Unmatched children get new slots, so no text is lost.
MAX_DRIFT = 32


@dataclass(eq=False, slots=True)
class Slot:
    """A template node. ``sample`` holds the first text seen at this position."""

    label: tuple[str, str]
    sample: str | None = None
    children: list["Slot"] = field(default_factory=list)


Matching = tuple[int, list[tuple[Slot, Node, "Matching"]]]


def align_pages(trees: list[Node]) -> dict[Node, Slot]:
    """Merge the trees into a shared template and return a mapping from each node to its slot."""
    template, node_to_slot = Slot(("body", "")), {}
    for tree in trees:
        _merge_into_template(
            template, tree, simple_tree_matching(template, tree), node_to_slot
        )
    return node_to_slot


def simple_tree_matching(slot: Slot, node: Node) -> Matching:
    """Return the score and child pairs of the best matching between two trees that preserves order and ancestry.

    Each pair with equal labels scores one, plus one for equal text to break ties between siblings with the same label.
    """
    labels = [child.label for child in node.children]
    # best[j] holds the score and linked list of pairs for the slot's children so far and the node's first j children.
    best = [(0, None)] * (len(labels) + 1)
    for row, child_slot in enumerate(slot.children):
        start = max(row - MAX_DRIFT, 0)
        end = min(row + MAX_DRIFT + 1, len(labels))
        diagonal = best[min(start, end)]
        for column in range(start, end):
            above = best[column + 1]
            current = above if above[0] >= best[column][0] else best[column]
            if child_slot.label == labels[column]:
                submatch = simple_tree_matching(child_slot, node.children[column])
                if diagonal[0] + submatch[0] > current[0]:
                    current = diagonal[0] + submatch[0], (
                        (child_slot, node.children[column], submatch),
                        diagonal[1],
                    )
            diagonal, best[column + 1] = above, current
    (score, backpointer), pairs = max(best, key=lambda entry: entry[0]), []
    while backpointer:
        pair, backpointer = backpointer
        pairs.append(pair)
    return (
        score + 1 + bool(node.blocks and node.blocks[0].text == slot.sample),
        pairs[::-1],
    )


def _merge_into_template(
    slot: Slot, node: Node, matching: Matching, node_to_slot: dict[Node, Slot]
) -> None:
    """Record each node's slot in ``node_to_slot``, inserting new template slots for unmatched nodes."""
    node_to_slot[node] = slot
    matched = {
        child: (child_slot, submatch) for child_slot, child, submatch in matching[1]
    }
    insertions: dict[Slot | None, list[Slot]] = {}
    anchor = None
    for child in node.children:
        if child in matched:
            anchor, submatch = matched[child]
            _merge_into_template(anchor, child, submatch, node_to_slot)
        else:
            new_slot = Slot(child.label, child.blocks[0].text if child.blocks else None)
            insertions.setdefault(anchor, []).append(new_slot)
            _merge_into_template(new_slot, child, (0, []), node_to_slot)
    merged = [
        child_slot
        for existing in slot.children
        for child_slot in (existing, *insertions.get(existing, ()))
    ]
    slot.children = insertions.get(None, []) + merged
