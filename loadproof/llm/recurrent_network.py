"""Forward and backward passes of a bidirectional GRU with attention pooling.

The network takes ``windows``, a matrix with one row per time step and one column per window. Each entry is a row
index into ``embeddings``, or `PADDING`. The first weight axis covers the update gate, reset gate and candidate
state. The second covers the two directions, which are computed together.
"""

from typing import NamedTuple

import numpy as np

from loadproof.llm.arrays import sigmoid, softmax

Parameters = dict[str, np.ndarray]

PADDING = -1

# Update gate input for padding. It keeps the gate closed, so the hidden state passes through unchanged.
_CLOSED_GATE_LOGIT = -40.0


class _StepCache(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    return {
        "input": sample_normal(input_size**-0.5, 3, 2, input_size, hidden_size),
        "recurrent": sample_normal(
            0.5 * hidden_size**-0.5, 3, 2, hidden_size, hidden_size
        ),
        "gate_bias": sample_normal(0, 3, 2, 1, hidden_size),
        "attention": sample_normal(0.1, 2 * hidden_size),
        "output": sample_normal(0.1, 2 * hidden_size),
        "output_bias": sample_normal(0, 1),
    }


def compute_gate_inputs(parameters: Parameters, embeddings: np.ndarray) -> np.ndarray:
    """Precompute each gate's input for padding and every embedding: forward direction first, then backward."""
    padded = np.vstack(
        [np.zeros((1, embeddings.shape[1]), embeddings.dtype), embeddings]
    )
    gate_inputs = padded @ parameters["input"]
    gate_inputs += parameters["gate_bias"]
    gate_inputs[0, :, 0] = _CLOSED_GATE_LOGIT
    return gate_inputs.reshape(3, -1, gate_inputs.shape[-1])


def compute_logits(
    parameters: Parameters, gate_inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the logit of each window, given the lookup table from `compute_gate_inputs`."""
    states = _compute_hidden_states(parameters, gate_inputs, windows)
    attention = _compute_attention_weights(parameters, states, windows)
    return (attention * (states @ parameters["output"])).sum(axis=0) + parameters[
        "output_bias"
    ]


def compute_gradients(
    parameters: Parameters,
    embeddings: np.ndarray,
    windows: np.ndarray,
    targets: np.ndarray,
) -> tuple[Parameters, np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to the parameters and the embeddings."""
    step_caches: list[_StepCache] = []
    states = _compute_hidden_states(
        parameters, compute_gate_inputs(parameters, embeddings), windows, step_caches
    )
    attention = _compute_attention_weights(parameters, states, windows)
    step_logits = states @ parameters["output"]
    pooled = (attention * step_logits).sum(axis=0)
    grad_logits = (
        (sigmoid(pooled + parameters["output_bias"]) - targets) / len(targets)
    ).astype(embeddings.dtype)
    grad_step_logits = grad_logits * attention
    grad_attention_scores = grad_step_logits * (step_logits - pooled)
    grad_states = (
        grad_step_logits[..., None] * parameters["output"]
        + grad_attention_scores[..., None] * parameters["attention"]
    )
    grad_forward, grad_backward = np.split(grad_states, 2, axis=-1)

    grad_gates, grad_recurrent = _backprop_through_time(
        parameters, step_caches, np.stack([grad_forward, grad_backward[::-1]], axis=1)
    )
    input_ids = np.stack([windows.ravel(), windows[::-1].ravel()])
    grad_gates = (
        grad_gates.reshape(3, 2, windows.size, -1) * (input_ids != PADDING)[..., None]
    )
    grad_embeddings = np.zeros_like(embeddings)
    np.add.at(
        grad_embeddings, input_ids, (grad_gates @ parameters["input"].mT).sum(axis=0)
    )
    return {
        "input": embeddings[input_ids].mT @ grad_gates,
        "recurrent": grad_recurrent,
        "gate_bias": grad_gates.sum(axis=2, keepdims=True),
        "attention": np.tensordot(grad_attention_scores, states, 2),
        "output": np.tensordot(grad_step_logits, states, 2),
        "output_bias": grad_logits.sum(keepdims=True),
    }, grad_embeddings


def _compute_hidden_states(
    parameters: Parameters,
    gate_inputs: np.ndarray,
    windows: np.ndarray,
    step_caches: list[_StepCache] | None = None,
) -> np.ndarray:
    """Return all hidden states in both directions. If given, ``step_caches`` collects activations for backprop."""
    num_steps = len(windows)
    hidden_size = gate_inputs.shape[-1]
    row_indices = np.stack(
        [windows + 1, windows[::-1] + 1 + gate_inputs.shape[1] // 2], axis=1
    )
    state = np.zeros((2, windows.shape[1], hidden_size), gate_inputs.dtype)
    states = np.empty((*windows.shape, 2 * hidden_size), gate_inputs.dtype)
    for t in range(num_steps):
        input_proj = gate_inputs.take(row_indices[t], axis=1)
        hidden_proj = state @ parameters["recurrent"]
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        if step_caches is not None:
            step_caches.append(
                _StepCache(state, update, reset, hidden_proj[2], candidate)
            )
        state = state + update * (candidate - state)
        states[t, :, :hidden_size], states[num_steps - 1 - t, :, hidden_size:] = state
    return states


def _compute_attention_weights(
    parameters: Parameters, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    return softmax(
        np.where(windows == PADDING, -np.inf, states @ parameters["attention"]), axis=0
    )


def _backprop_through_time(
    parameters: Parameters, step_caches: list[_StepCache], grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to each step's gate inputs and the recurrent weights."""
    grad_gates = np.empty(
        (3, 2, len(step_caches), *grad_states.shape[2:]), grad_states.dtype
    )
    grad_recurrent = np.zeros_like(parameters["recurrent"])
    grad_from_next = np.zeros_like(grad_states[0])
    for t, step in reversed(list(enumerate(step_caches))):
        grad_hidden = grad_states[t] + grad_from_next
        grad_candidate = grad_hidden * step.update * (1 - step.candidate**2)
        grad_update = (
            grad_hidden
            * (step.candidate - step.before)
            * step.update
            * (1 - step.update)
        )
        grad_reset = grad_candidate * step.recalled * step.reset * (1 - step.reset)
        grad_gates[:, :, t] = grad_update, grad_reset, grad_candidate
        grad_hidden_proj = np.stack(
            [grad_update, grad_reset, grad_candidate * step.reset]
        )
        grad_recurrent += step.before.mT @ grad_hidden_proj
        grad_from_next = grad_hidden * (1 - step.update) + (
            grad_hidden_proj @ parameters["recurrent"].mT
        ).sum(axis=0)
    return grad_gates, grad_recurrent
