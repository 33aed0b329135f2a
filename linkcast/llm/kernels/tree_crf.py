"""A tree-structured conditional random field (CRF) over a page's DOM.

Each node is labelled boilerplate, content, or a wrapper around the content. Node features define
the unary potentials, and pairwise potentials link each node's state to its parent's. Upward and
downward sum-product passes give exact marginals. Pages are batched and processed level by level.
"""

from collections.abc import Callable, Iterable, Iterator
from difflib import SequenceMatcher
from functools import reduce

import numpy as np
import pyarrow as pa

from linkcast.llm.kernels import dom
from linkcast.llm.kernels.page_features import features
from linkcast.llm.kernels.ragged import byte_sizes, slice_by_size

EXTRACTION_SCHEMA = (
    "text string, n_blocks long, n_content_blocks long, confidence double"
)

_BOILERPLATE, _CONTENT, _WRAPPER = _STATES = range(3)
# One parent-child transition matrix for elements and one for text blocks.
_EDGE_SHAPE = (2, len(_STATES), len(_STATES))
_SLICE_BYTES = 1 << 20


class TreeModel:
    """A tree CRF with node weights per feature and state, and edge weights per state pair."""

    def __init__(self, vocabulary: dict[tuple, int], weights: np.ndarray):
        self.vocabulary = vocabulary
        edge_weights, node_weights = np.split(weights, [np.prod(_EDGE_SHAPE)])
        self.edge_weights = edge_weights.reshape(_EDGE_SHAPE)
        self.node_weights = node_weights.reshape(-1, len(_STATES))

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, str]], l2_penalty: float = 1.0
    ) -> "TreeModel":
        """Fit on ``(html, main_text)`` pairs by maximising the L2-regularised log-likelihood."""
        pages, states = [], []
        for html, main_text in examples:
            pages.append(dom.parse_html(html))
            states += _ground_truth_states(pages[-1], main_text)
        if not pages:
            raise ValueError("there are no labelled pages to learn from")
        vocabulary = {(): 0}
        forest = Forest(
            pages, lambda feature: vocabulary.setdefault(feature, len(vocabulary))
        )
        one_hot = np.eye(len(_STATES))[states]
        observed_counts = forest.counts(
            one_hot, one_hot[forest.parent, :, None] * one_hot[:, None, :]
        )

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, node_probs, edge_probs = cls(vocabulary, weights).marginals(
                forest
            )
            loss = (
                log_partition
                - weights @ observed_counts
                + l2_penalty / 2 * weights @ weights
            )
            return (
                loss,
                forest.counts(node_probs, edge_probs)
                - observed_counts
                + l2_penalty * weights,
            )

        return cls(
            vocabulary,
            _minimise_lbfgs(loss_and_gradient, np.zeros(len(observed_counts))),
        )

    def marginals(self, forest: "Forest") -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, node marginals and parent-child edge marginals."""
        edge_scores = self.edge_weights[forest.is_text.astype(int)]
        subtree_scores = self.node_weights[forest.features].sum(axis=1)[forest.kind]
        conditionals = np.zeros_like(edge_scores)
        for level in reversed(forest.levels[1:]):
            message, conditionals[level] = _logsumexp_and_softmax(
                edge_scores[level] + subtree_scores[level, None, :]
            )
            np.add.at(subtree_scores, forest.parent[level], message)

        node_probs = np.zeros_like(subtree_scores)
        edge_probs = np.zeros_like(edge_scores)
        log_partitions, node_probs[forest.levels[0]] = _logsumexp_and_softmax(
            subtree_scores[forest.levels[0]]
        )
        for level in forest.levels[1:]:
            edge_probs[level] = (
                node_probs[forest.parent[level], :, None] * conditionals[level]
            )
            node_probs[level] = edge_probs[level].sum(axis=1)
        return log_partitions.sum(), node_probs, edge_probs

    def extract(self, htmls: pa.Array) -> Iterator[dict]:
        """Yield an ``EXTRACTION_SCHEMA`` row per page, keeping blocks with P(content) > 0.5."""
        for row_slice in slice_by_size(byte_sizes(htmls), _SLICE_BYTES):
            pages = [dom.parse_html(html) for html in htmls[row_slice].to_pylist()]
            forest = Forest(pages, lambda feature: self.vocabulary.get(feature, 0))
            content_probs = iter(self.marginals(forest)[1][:, _CONTENT].tolist())
            for nodes in pages:
                blocks = [
                    (node.text, prob)
                    for node, prob in zip(nodes, content_probs)
                    if node.text
                ]
                content_blocks = [text for text, prob in blocks if prob > 0.5]
                yield {
                    "text": "\n".join(content_blocks),
                    "n_blocks": len(blocks),
                    "n_content_blocks": len(content_blocks),
                    "confidence": min((max(p, 1 - p) for _, p in blocks), default=1.0),
                }


class Forest:
    """The DOM nodes of several pages as flat arrays, with features indexed by ``feature_to_id``.

    Most nodes have the same features as others, so ``features`` stores only the distinct rows and
    ``kind`` maps each node to its row.
    """

    def __init__(
        self, pages: list[list[dom.Node]], feature_to_id: Callable[[tuple], int]
    ):
        page_sizes = [len(nodes) for nodes in pages]
        nodes = [node for page in pages for node in page]
        feature_rows = (row for page in pages for row in features(page))
        row_to_id: dict[tuple, int] = {}
        self.kind = np.array(
            [row_to_id.setdefault(row, len(row_to_id)) for row in feature_rows]
        )
        self.features = np.array(
            [list(map(feature_to_id, enumerate(row))) for row in row_to_id]
        )
        self.parent = np.repeat(np.cumsum(page_sizes) - page_sizes, page_sizes) + [
            node.parent for node in nodes
        ]
        self.is_text = np.array([node.tag == dom.TEXT_TAG for node in nodes])
        self.depth = np.array([node.depth for node in nodes])
        depth_order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(depth_order, np.cumsum(np.bincount(self.depth))[:-1])

    def counts(self, node_probs: np.ndarray, edge_probs: np.ndarray) -> np.ndarray:
        """Return the expected feature count for each weight, given node and edge marginals."""
        edge_counts = [
            edge_probs[(self.is_text == is_text) & (self.depth > 0)].sum(axis=0)
            for is_text in (0, 1)
        ]
        kind_counts = (
            np.bincount(self.kind, probs).repeat(self.features.shape[1])
            for probs in node_probs.T
        )
        node_counts = np.column_stack(
            [np.bincount(self.features.ravel(), counts) for counts in kind_counts]
        )
        return np.concatenate([np.ravel(edge_counts), node_counts.ravel()])


def _ground_truth_states(nodes: list[dom.Node], main_text: str) -> list[int]:
    """Label nodes by aligning text blocks with the lines of ``main_text`` and propagating upward."""
    leaf_indices = [i for i, node in enumerate(nodes) if node.text]
    blocks = [nodes[i].text for i in leaf_indices]
    content_counts = np.zeros(len(nodes), int)
    alignment = SequenceMatcher(None, blocks, main_text.split("\n"), autojunk=False)
    for start, _, size in alignment.get_matching_blocks():
        content_counts[leaf_indices[start : start + size]] = 1
    for i in range(len(nodes) - 1, 0, -1):
        content_counts[nodes[i].parent] += content_counts[i]
    states = np.where(content_counts > 0, _CONTENT, _BOILERPLATE)
    has_all_content = (content_counts == max(content_counts[0], 1)) & [
        not node.text for node in nodes
    ]
    states[np.flatnonzero(has_all_content)[:-1]] = _WRAPPER
    return states.tolist()


def _logsumexp_and_softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax along the last axis."""
    # NumPy reductions are slow on an axis this short, so combine its slices elementwise instead.
    max_score = reduce(np.maximum, np.moveaxis(scores, -1, 0))
    weights = np.exp(scores - max_score[..., None])
    total = sum(np.moveaxis(weights, -1, 0))
    return np.log(total) + max_score, weights / total[..., None]


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Run L-BFGS with backtracking until the relative improvement is within ``tolerance``."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        params = params + direction
        if loss - trial[0] <= tolerance * max(trial[0], 1):
            return params
        history = [*history[-19:], (direction, trial[1] - gradient)]
        loss, gradient = trial
