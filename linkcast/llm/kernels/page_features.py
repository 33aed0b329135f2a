"""Extract structural and positional features of DOM nodes for the tree model.

Positions are relative to three anchors: the container with the highest prose score, the story under
the headline, and the ``article`` element enclosing that headline. Any anchor can be wrong, such as
when the comments are longer than the article, so the model learns how to weight each one.
"""

from itertools import islice, takewhile

from linkcast.llm.kernels.dom import PARAGRAPH_TAGS, TEXT_TAG, Node

_PROSE_WEIGHTS = {"furniture": 0.01, "content": 3}
# Shorter text under a heading may just be the site's tagline.
_STORY_CHARS = 120
# A leading block up to this length may be a comment author's name.
_BYLINE_CHARS = 32


def features(nodes: list[Node]) -> list[tuple]:
    """Return a fixed-length tuple of categorical features for each node."""
    containers = list(range(len(nodes)))
    context_hints = [""] * len(nodes)
    prose_scores = [0] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        inherited = context_hints[node.parent]
        context_hints[index] = (
            inherited if inherited == "furniture" else node.hint or inherited
        )
        if (
            node.tag == TEXT_TAG
            or node.tag in PARAGRAPH_TAGS
            or (node.blocks == 1 and not node.hint)
        ):
            containers[index] = containers[node.parent]
        if node.tag == TEXT_TAG:
            weight = _PROSE_WEIGHTS.get(context_hints[index], 1)
            prose_scores[containers[index]] += weight * (node.chars - node.link_chars)

    top_container = max(range(len(nodes)), key=prose_scores.__getitem__)
    headline, body = _find_headline_and_body(nodes, containers, prose_scores) or (
        0,
        top_container,
    )
    ancestors = _ancestor_path(nodes, headline or body)
    story = max(set(ancestors) & set(_ancestor_path(nodes, body)))
    article = next((index for index in ancestors if nodes[index].tag == "article"), 0)
    rel_top, rel_story, rel_body, rel_article = (
        _relative_positions(nodes, anchor)
        for anchor in (top_container, story, body, article)
    )
    tags = [node.tag for node in nodes]
    headline_tag, tags[headline] = tags[headline], "#headline"
    has_content = any(node.hint == "content" for node in nodes)
    leading_types = _classify_leading_content(nodes)

    rows = []
    for index, node in enumerate(nodes):
        kind = (
            "leaf"
            if node.tag == TEXT_TAG
            else "line" if node.tag in PARAGRAPH_TAGS else "box"
        )
        rows.append(
            (
                (tags[index], tags[node.parent] if node.tag == TEXT_TAG else ""),
                (kind, node.hint, context_hints[node.parent]),
                (kind, node.hint, node.has_control),
                (kind, rel_top[index], index in ancestors),
                (kind, context_hints[index], has_content),
                (kind, min(node.chars.bit_length() // 2, 5)),
                (kind, 4 * node.link_chars // (node.chars + 1)),
                (kind, 4 * node.chars // (nodes[0].chars + 1)),
                (kind, rel_top[index], min(node.blocks, 3), node.link_chars > 0),
                (
                    kind,
                    headline_tag,
                    rel_story[index],
                    rel_body[index],
                    index in ancestors,
                ),
                (kind, article > 0, rel_article[index], node.tag == "article"),
                (kind, leading_types[index], min(node.blocks, 4), headline > 0),
                (kind, leading_types[index], rel_story[index], nodes[node.parent].hint),
                (kind, rel_story[index], nodes[story].hint, rel_story[node.parent]),
                (
                    kind,
                    rel_story[index],
                    nodes[story].tag,
                    node.parent == nodes[story].parent,
                ),
                (
                    kind,
                    rel_story[index],
                    _has_same_tag_and_classes(node, nodes[story]),
                    context_hints[node.parent],
                ),
                (
                    kind,
                    rel_story[index],
                    node.chars >= _STORY_CHARS,
                    node.link_chars > 0,
                ),
                (kind, rel_story[index], leading_types[index]),
            )
        )
    return rows


def _find_headline_and_body(
    nodes: list[Node], containers: list[int], scores: list[float]
) -> tuple[int, int] | None:
    """Return the indices of the most likely headline and its body container, if any."""
    blocks = [index for index, node in enumerate(nodes) if node.tag == TEXT_TAG]
    best_key, best_match = (), None
    for i, block in enumerate(blocks):
        heading = nodes[block].parent
        if nodes[heading].tag not in ("h1", "h2"):
            continue
        # Check the next two blocks, since the first may be a byline.
        following = takewhile(
            lambda index: nodes[nodes[index].parent].tag != "h1", blocks[i + 1 : i + 3]
        )
        body = max(
            (containers[index] for index in following),
            key=scores.__getitem__,
            default=None,
        )
        if body is not None:
            is_title = nodes[heading].tag == "h1"
            key = (
                scores[body] >= _STORY_CHARS,
                is_title,
                scores[body] if is_title else -heading,
            )
            if key > best_key:
                best_key, best_match = key, (heading, body)
    return best_match


def _ancestor_path(nodes: list[Node], index: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _relative_positions(nodes: list[Node], anchor: int) -> list[str]:
    """Return each node's position relative to the ``anchor`` node."""
    depth = nodes[anchor].depth
    descendants = takewhile(
        lambda node: node.depth > depth, islice(nodes, anchor + 1, None)
    )
    relations = ["before"] * anchor + ["self"] + ["inside" for _ in descendants]
    for index in _ancestor_path(nodes, anchor)[1:]:
        relations[index] = "above"
    return relations + ["after"] * (len(nodes) - len(relations))


def _has_same_tag_and_classes(node: Node, other: Node) -> bool:
    """Check whether two nodes share a tag and classes, as sections of one article tend to.

    A div without classes is too generic to count as a match.
    """
    return (node.tag, node.classes) == (other.tag, other.classes) != ("div", "")


def _classify_leading_content(nodes: list[Node]) -> list[str]:
    """Classify the content that each node starts with.

    Article sections typically start with a heading, and comments with a byline.
    """
    leading_types = [""] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        if node.tag == TEXT_TAG:
            leading_types[index] = "byline" if node.chars <= _BYLINE_CHARS else "prose"
        elif node.tag in PARAGRAPH_TAGS and node.blocks:
            leading_types[index] = node.tag
        leading_types[node.parent] = leading_types[index] or leading_types[node.parent]
    return leading_types
