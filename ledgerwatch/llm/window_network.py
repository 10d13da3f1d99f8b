"""A small NumPy neural network that predicts a token from its left and right context."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np

NUM_SUBTREES = 64

_MAX_LOGIT = 20
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class HuffmanTree:
    """A Huffman tree over the vocabulary, with its top removed to leave `NUM_SUBTREES` subtrees.

    Token t belongs to subtree `roots[t]`, and its path is the steps `offsets[t]:offsets[t + 1]`,
    each of which branches right (1) or left (-1) at an internal node.
    """

    roots: np.ndarray
    offsets: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, trees: int = NUM_SUBTREES) -> HuffmanTree:
        heap = [(count + 0.5, [token]) for token, count in enumerate(counts.tolist())]
        heapq.heapify(heap)
        paths, log_odds = [[] for _ in counts], []
        while len(heap) > trees:
            (left_freq, left), (right_freq, right) = heapq.heappop(heap), heapq.heappop(
                heap
            )
            for turn, tokens in ((-1, left), (1, right)):
                for token in tokens:
                    paths[token].append((len(log_odds), turn))
            log_odds.append(np.log(right_freq / left_freq))
            heapq.heappush(heap, (left_freq + right_freq, left + right))
        roots = np.empty(len(counts), np.intp)
        for root, (_, tokens) in enumerate(heap):
            roots[tokens] = root
        nodes, turns = (
            np.array(list(chain.from_iterable(paths)), np.int32).reshape(-1, 2).T
        )
        offsets = np.cumsum([0, *map(len, paths)])
        return cls(
            roots, offsets, nodes.copy(), turns.astype(np.int8), np.array(log_odds)
        )

    def paths(
        self, tokens: np.ndarray
    ) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray]:
        """Return the indices that sort the tokens by descending depth, the number of tokens active
        at each path step, and the nodes and turns of all paths in step-major order.

        In this order the tokens active at a step form a prefix, so no gather or scatter is needed.
        """
        starts = self.offsets.take(tokens)
        depths = (self.offsets.take(tokens + 1) - starts).astype(np.int8)
        order = np.argsort(-depths, kind="stable")
        counts = (len(tokens) - np.cumsum(np.bincount(depths))).tolist()
        starts = starts.take(order)
        steps = np.concatenate(
            [starts[:count] + step for step, count in enumerate(counts)]
        )
        return (
            order,
            counts,
            self.nodes.take(steps).astype(np.intp),
            self.turns.take(steps),
        )


class WindowNetwork:
    """Embeds the context window, applies one ReLU layer, and predicts the masked token with a
    hierarchical softmax. A dense layer selects a subtree of the `HuffmanTree`, followed by a binary
    logistic decision at each node on the token's path. This is cheap and still exactly normalised.

    The first hidden unit is fixed at 1, so its weights act as biases. `squares` holds the Adagrad
    accumulators: the running sum of squared gradients for each row of weights.
    """

    def __init__(
        self,
        tree: HuffmanTree,
        weights: dict[str, np.ndarray],
        squares: dict[str, np.ndarray] | None = None,
    ):
        squares = squares or {
            name: np.ones(len(values)) for name, values in weights.items()
        }
        self.tree = tree
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        self.squares = {
            name: values.astype(np.float32) for name, values in squares.items()
        }

    def copy(self) -> WindowNetwork:
        return WindowNetwork(self.tree, self.weights, self.squares)

    @classmethod
    def initial(
        cls,
        counts: np.ndarray,
        window_size: int,
        embedding_size: int,
        hidden_size: int,
        seed: int,
        context_only: int = 0,
        trees: int = NUM_SUBTREES,
    ) -> WindowNetwork:
        """Initialise a network that predicts the unigram distribution regardless of context.

        The vocabulary is followed by `context_only` ids that occur in windows but are not predicted.
        """
        tree = HuffmanTree.of(counts, trees)
        input_size = window_size * embedding_size
        rng = np.random.default_rng(seed)
        embedding = rng.normal(0, 0.3, (len(counts), embedding_size))
        subtree_counts = np.bincount(tree.roots, counts + 0.5)
        biases = {
            "root": np.log(subtree_counts / subtree_counts.mean()),
            "node": tree.log_odds,
        }
        weights = {
            "embedding": np.pad(embedding, ((0, context_only), (0, 0))),
            "hidden": rng.normal(0, input_size**-0.5, (input_size, hidden_size)),
            **{
                name: np.outer(bias, np.eye(hidden_size)[0])
                for name, bias in biases.items()
            },
        }
        return cls(tree, weights)

    def log_probabilities(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return log P(token | window) for each row."""
        order, counts, nodes, turns = self.tree.paths(tokens)
        hidden = self._hidden(windows.take(order, axis=0))[1]
        step_hidden = np.concatenate([hidden[:count] for count in counts])
        odds_against = _odds_against(
            step_hidden, self.weights["node"].take(nodes, axis=0), turns
        )
        odds, target_idx = self._root_odds(hidden, tokens.take(order))
        log_probs = np.log(odds.take(target_idx)) - np.log(_row_sums(odds))
        _accumulate_path_steps(log_probs, counts, -np.log(1 + odds_against))
        log_probs[order] = log_probs.copy()
        return log_probs

    def learn(
        self, windows: np.ndarray, tokens: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one row-wise Adagrad update for a batch."""
        for name, (rows, gradient) in self.gradients(windows, tokens).items():
            squared_grads = (
                np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            squared_grads += self.squares[name].take(rows)
            gradient *= (learning_rate / np.sqrt(squared_grads))[:, None]
            self.squares[name][rows] = squared_grads
            updated = np.subtract(
                self.weights[name].take(rows, axis=0), gradient, out=gradient
            )
            row_dtype = f"V{updated.shape[1] * updated.itemsize}"
            self.weights[name].view(row_dtype).ravel()[rows] = updated.view(
                row_dtype
            ).ravel()

    def gradients(self, windows: np.ndarray, tokens: np.ndarray) -> dict[str, tuple]:
        """Return sparse gradients of the summed batch loss as `(rows, gradient)` per weight."""
        order, counts, nodes, turns = self.tree.paths(tokens)
        windows = windows.take(order, axis=0)
        inputs, hidden = self._hidden(windows)
        root_grads, target_idx = self._root_odds(hidden, tokens.take(order))
        root_grads *= 1 / _row_sums(root_grads)[:, None]
        root_grads.ravel()[target_idx] -= 1

        step_hidden = np.concatenate([hidden[:count] for count in counts])
        node_weights = self.weights["node"].take(nodes, axis=0)
        odds_against = _odds_against(step_hidden, node_weights, turns)
        step_grads = (
            (-turns * odds_against / (1 + odds_against))
            .repeat(hidden.shape[1])
            .reshape(step_hidden.shape)
        )

        hidden_grads = _blocked_matmul(root_grads, self.weights["root"])
        _accumulate_path_steps(
            hidden_grads,
            counts,
            np.multiply(step_grads, node_weights, out=node_weights),
        )
        hidden_grads *= hidden > 0
        hidden_grads[:, 0] = 0
        input_grads = _blocked_matmul(hidden_grads, self.weights["hidden"].T).reshape(
            windows.size, -1
        )
        return {
            "embedding": _sum_by_key(windows.ravel(), input_grads),
            "hidden": (
                np.arange(inputs.shape[1]),
                _sum_outer_products(inputs, hidden_grads),
            ),
            "root": (
                np.arange(root_grads.shape[1]),
                _sum_outer_products(root_grads, hidden),
            ),
            "node": _sum_by_key(
                nodes, np.multiply(step_grads, step_hidden, out=step_hidden)
            ),
        }

    def _root_odds(
        self, hidden: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exp(logits) as (examples, subtrees), and the flat index of each token's subtree."""
        logits = _blocked_matmul(hidden, self.weights["root"].T)
        odds = np.exp(
            logits.clip(-3 * _MAX_LOGIT, 3 * _MAX_LOGIT, out=logits), out=logits
        )
        return odds, np.arange(0, odds.size, odds.shape[1]) + self.tree.roots.take(
            tokens
        )

    def _hidden(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        hidden = np.maximum(_blocked_matmul(inputs, self.weights["hidden"]), 0)
        hidden[:, 0] = 1
        return inputs, hidden


def _split_into_blocks(matrix: np.ndarray) -> np.ndarray:
    """Split into row blocks, which makes BLAS about twice as fast on matrices this narrow."""
    return (
        matrix[None]
        if len(matrix) % _BLOCK_ROWS
        else matrix.reshape(-1, _BLOCK_ROWS, matrix.shape[1])
    )


def _blocked_matmul(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (_split_into_blocks(matrix) @ np.ascontiguousarray(weights)).reshape(
        len(matrix), -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        _split_into_blocks(left).transpose(0, 2, 1) @ _split_into_blocks(right)
    ).sum(axis=0)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _odds_against(
    hidden: np.ndarray, node_weights: np.ndarray, turns: np.ndarray
) -> np.ndarray:
    return np.exp(
        np.minimum(-turns * np.einsum("ij,ij->i", hidden, node_weights), _MAX_LOGIT)
    )


def _accumulate_path_steps(
    totals: np.ndarray, counts: list[int], values: np.ndarray
) -> None:
    """Add per-step values, ordered as in `HuffmanTree.paths`, to each token's total in place."""
    for count, end in zip(counts, accumulate(counts)):
        totals[:count] += values[end - count : end]


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys (small integers) and the sum of the `values` rows for each key.

    Most keys are rare, so one row per key is copied and only the remaining rows are scatter-added.
    """
    positions = np.arange(len(keys), dtype=np.int32)
    slots = np.empty(keys.max(initial=0) + 1, np.int32)
    slots[keys] = positions
    is_last = slots[keys] == positions
    last_idx = np.flatnonzero(is_last)
    duplicate_idx = np.flatnonzero(~is_last)
    unique_keys = keys.take(last_idx)
    sums = values.take(last_idx, axis=0)
    slots[unique_keys] = positions[: len(last_idx)]
    # Viewing the rows as complex numbers halves the number of additions.
    view_dtype = values.dtype if values.shape[1] % 2 else f"c{2 * values.itemsize}"
    totals = sums.view(view_dtype)
    updates = values.take(duplicate_idx, axis=0).view(view_dtype)
    flat_idx = (
        np.arange(totals.size)
        .reshape(totals.shape)
        .take(slots.take(keys.take(duplicate_idx)), axis=0)
    )
    np.add.at(totals.ravel(), flat_idx.ravel(), updates.ravel())
    return unique_keys, sums
