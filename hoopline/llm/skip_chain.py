"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Nodes are tokens. Chain edges connect adjacent tokens, and skip edges connect distant mentions of a
word so that they share evidence. The graph has cycles, so marginals are estimated with loopy belief
propagation. Documents are batched as disconnected components of a single graph.
"""

from dataclasses import dataclass

import numpy as np

from hoopline.llm.ragged import softmax

CHAIN, SKIP = 0, 1

_SWEEPS = 8
_DAMPING = 0.2


@dataclass(frozen=True)
class Graph:
    """A token graph with feature indices per node, and the endpoints and kind of each edge."""

    features: np.ndarray
    tails: np.ndarray
    heads: np.ndarray
    kinds: np.ndarray


def _scatter_sum(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack([np.bincount(index, column, size) for column in values.T])


@dataclass(frozen=True)
class SkipChainCRF:
    """CRF log potentials, indexed by (feature, label) and (edge kind, tail label, head label)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return the label marginals of each node and the pairwise marginals of each edge.

        The iteration count is fixed, so a document's result is independent of the rest of the batch.
        """
        unary_scores = self.node_weights[graph.features].sum(axis=1)
        n_edges = len(graph.kinds)
        n_labels = unary_scores.shape[1]
        senders = np.concatenate([graph.tails, graph.heads])
        receivers = np.concatenate([graph.heads, graph.tails])
        forward_potentials = np.exp(self.edge_weights)[graph.kinds]
        potentials = np.concatenate(
            [forward_potentials, forward_potentials.transpose(0, 2, 1)]
        )

        messages = np.zeros((2 * n_edges, n_labels))
        beliefs = unary_scores
        cavity_probs = softmax(unary_scores[senders])
        for _ in range(_SWEEPS):
            new_messages = np.log(np.einsum("es,esr->er", cavity_probs, potentials))
            messages = _DAMPING * messages + (1 - _DAMPING) * new_messages
            beliefs = unary_scores + _scatter_sum(
                receivers, messages, len(unary_scores)
            )
            cavity_probs = softmax(
                beliefs[senders] - np.roll(messages, n_edges, axis=0)
            )
        edge_beliefs = (
            cavity_probs[:n_edges, :, None]
            * forward_potentials
            * cavity_probs[n_edges:, None, :]
        )
        return softmax(beliefs), edge_beliefs / edge_beliefs.sum(
            axis=(1, 2), keepdims=True
        )


def fit_crf(
    graph: Graph,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    n_steps: int = 80,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.1,
) -> SkipChainCRF:
    """Maximise the L2-regularised log-likelihood with AdaGrad, using belief propagation marginals."""
    model = SkipChainCRF(
        np.zeros((n_features, n_labels)), np.zeros((2, n_labels, n_labels))
    )
    weights = (model.node_weights, model.edge_weights)
    accumulators = [np.ones_like(w) for w in weights]
    node_targets = np.eye(n_labels)[labels]
    edge_targets = (
        node_targets[graph.tails, :, None] * node_targets[graph.heads, None, :]
    )
    for _ in range(n_steps):
        node_probs, edge_probs = model.marginals(graph)
        gradients = (
            sum(
                _scatter_sum(column, node_targets - node_probs, n_features)
                for column in graph.features.T
            ),
            np.stack(
                [
                    (edge_targets - edge_probs)[graph.kinds == k].sum(axis=0)
                    for k in (CHAIN, SKIP)
                ]
            ),
        )
        for weight, accumulator, gradient in zip(weights, accumulators, gradients):
            gradient = gradient - l2_penalty * weight
            accumulator += gradient**2
            weight += learning_rate * gradient / np.sqrt(accumulator)
    return model
