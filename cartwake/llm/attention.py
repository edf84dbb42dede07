"""A small causal self-attention network in numpy, with a hand-written backward pass.

It has one attention head with a residual connection, a ReLU layer and a softmax. Each text is split into overlapping
windows. The first `context` positions of a window only provide context and the rest are predicted, so every
token is predicted exactly once, from at least `context` tokens.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartwake.llm.arrays import Ragged, concat_ranges, slice_by_rows

# exp2 is faster than exp, so the weights that produce softmax logits are pre-scaled by log2(e).
_LOG2_E = math.log2(math.e)

# Logits are clipped to this magnitude, which is cheaper than subtracting each row's maximum.
_EXPONENT_LIMIT = 30.0 * _LOG2_E
_WINDOWS_PER_STEP = 64
_PREFETCH_BATCHES = 32

# Blocks of this many windows are small enough for BLAS to multiply without repacking.
_WINDOWS_PER_BLOCK = 16

# The last two layers are the widest, so they run in chunks of this many windows to stay in the CPU cache.
_WINDOWS_PER_PART = 32
_CACHE_LINE_BYTES = 64
_UFUNC_BUFFER_SIZE = 256

# ReLU mask scale: active hidden units exceed any per-token gradient weight, while inactive ones stay 0.
_ACTIVE_SCALE = 2.0**100


@dataclass(frozen=True)
class NetworkConfig:
    """Layer and window sizes. Leave `inputs` unset to derive the input vocabulary size from the training text."""

    inputs: int | None = None
    outputs: int = 96
    width: int = 16
    hidden: int = 32
    window: int = 24
    context: int = 6

    @property
    def stride(self) -> int:
        return self.window - self.context


class Weights(NamedTuple):
    """A network's parameters, or their gradients."""

    embeddings: np.ndarray
    places: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    hidden: np.ndarray
    output: np.ndarray


class Windows:
    """Sliding windows over tokenised texts, built from each token's input id and output id.

    Each position holds the token preceding its target. Texts are left-padded with the `padding` id.
    """

    def __init__(
        self, inputs: Ragged, outputs: np.ndarray, padding: int, config: NetworkConfig
    ):
        window_counts = -(-inputs.lengths // config.stride)
        self.text = np.repeat(np.arange(len(inputs)), window_counts)
        self._firsts = inputs.offsets[self.text] + config.stride * concat_ranges(
            window_counts
        )
        self._tokens_left = inputs.offsets[self.text + 1] - self._firsts
        self._padded_firsts = self._firsts + (config.context + 1) * self.text
        pad_indices = np.r_[
            np.repeat(inputs.offsets[:-1], config.context + 1),
            np.full(config.window, len(outputs)),
        ]
        self._inputs = sliding_window_view(
            np.insert(inputs.values, pad_indices, padding), config.window
        )
        self._outputs = sliding_window_view(
            np.pad(outputs, (0, config.stride)), config.stride
        )

    def __len__(self) -> int:
        return len(self.text)

    def batch(
        self, indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs, outputs and a mask of valid outputs. The causal mask hides inputs past the end of a text."""
        outputs = self._outputs[self._firsts[indices]]
        token_mask = np.arange(outputs.shape[1]) < self._tokens_left[indices, None]
        return self._inputs[self._padded_firsts[indices]], outputs, token_mask

    def batches(
        self, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield one `batch` per row of `order`, prefetching several at a time and casting ids to the index dtype."""
        for chunk in slice_by_rows(len(order), _PREFETCH_BATCHES):
            inputs, outputs, token_mask = self.batch(order[chunk].ravel())
            arrays = inputs.astype(np.intp), outputs.astype(np.intp), token_mask
            yield from zip(
                *(array.reshape(*order[chunk].shape, -1) for array in arrays),
                strict=True,
            )


@contextmanager
def _fast_numpy_settings() -> Iterator[None]:
    """Shrink the ufunc buffer to broadcast a window without copying, and ignore overflow, which is clipped later."""
    with np.errstate(over="ignore"):
        np.setbufsize(_UFUNC_BUFFER_SIZE)
        yield


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that no SIMD access spans two cache lines."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    return np.positive(values, out=_aligned_zeros(values.shape, values.dtype))


class _TokenBuffer:
    """A buffer of `width` values per predicted token in a batch, with `flat`, `by_window` and `by_block` views."""

    def __init__(self, by_window: np.ndarray):
        num_windows, stride, width = by_window.shape
        self.by_window = by_window
        self.by_block = by_window.reshape(
            -1, math.gcd(num_windows, _WINDOWS_PER_BLOCK) * stride, width
        )
        self.flat = by_window.reshape(-1, width)


def _allocate_shared_buffers(
    dtype: np.dtype, *phases: list[tuple[int, ...]]
) -> Iterator[list[np.ndarray]]:
    """Yield arrays of the shapes listed for each phase. Phases run sequentially, so they share one allocation."""
    end_offsets = [np.cumsum(list(map(math.prod, shapes))) for shapes in phases]
    buffer = _aligned_zeros((max(map(max, end_offsets)),), dtype)
    for shapes, split_points in zip(phases, end_offsets, strict=True):
        yield list(map(np.reshape, np.split(buffer, split_points), shapes))


class Pass:
    """Forward and backward pass over `batch_size` windows. Each `forward` overwrites the previous activations.

    Keys and values are never materialised: key weights are folded into the query weights, and value weights are applied
    after attention. Neither softmax is normalised directly, as dividing the narrower adjacent arrays is equivalent.
    """

    def __init__(self, network: "Network", batch_size: int):
        config = network.shape
        dtype = network.parameters.dtype
        chunk_size = math.gcd(batch_size, _WINDOWS_PER_PART)
        token_shape = (batch_size, config.stride)
        state_shape = (batch_size, config.window, config.width)
        self._context = config.context
        self._parts = batch_size // chunk_size
        self._states = _aligned_zeros(state_shape, dtype)
        self._columns = _aligned_zeros((batch_size, config.width, config.window), dtype)
        (
            self._predicting,
            self._queries,
            self._totals,
            self._attended,
            self._mixed,
            self._attention,
        ) = (
            _TokenBuffer(_aligned_zeros((*token_shape, width), dtype))
            for width in [config.width] * 5 + [config.window]
        )
        chunk_shapes = [
            (chunk_size, config.stride, width)
            for width in (config.outputs, config.hidden, config.hidden)
        ]
        output_buffers, (*attention_buffers, self._of_states) = (
            _allocate_shared_buffers(
                dtype,
                [*chunk_shapes, (*token_shape, config.hidden)],
                [
                    (*token_shape, config.window),
                    (*token_shape, config.window),
                    state_shape,
                ],
            )
        )
        self._odds, self._hidden, self._gate, self._of_hidden = map(
            _TokenBuffer, output_buffers
        )
        self._of_scores, self._expected = map(_TokenBuffer, attention_buffers)
        self._shares = _aligned_zeros((chunk_size * config.stride, 2), dtype)
        self._output = _aligned_zeros((config.hidden, config.outputs), dtype)
        self._transposed = _aligned_zeros((config.outputs, config.hidden), dtype)
        self._of_output = _aligned_zeros(
            (len(self._mixed.by_block), config.hidden, config.outputs), dtype
        )
        self._mixed_parts, self._of_hidden_parts, self._of_output_parts = (
            np.split(array, self._parts)
            for array in (self._mixed.flat, self._of_hidden.by_block, self._of_output)
        )
        self._first_outputs = config.outputs * np.arange(chunk_size * config.stride)

        # For short rows, a matmul with ones is several times faster than numpy's sums and broadcasts.
        self._window_ones = _aligned_copy(np.ones((config.window, config.width), dtype))
        self._hidden_ones = np.ones((2, config.hidden), dtype)
        self._output_ones = np.ones(config.outputs, dtype)

        # Clipping bounds are window-sized arrays, which numpy applies several times faster than scalars.
        self._least_scores, self._least_logits, self._least_hidden = (
            _aligned_copy(np.full((config.stride, width), lower_bound, dtype))
            for width, lower_bound in [
                (config.window, -_EXPONENT_LIMIT),
                (config.outputs, -_EXPONENT_LIMIT),
                (config.hidden, 0),
            ]
        )
        self._least_odds, self._most_odds = np.exp2(
            np.array([-_EXPONENT_LIMIT, _EXPONENT_LIMIT], dtype)
        )
        self._least_total = 4 * config.outputs * self._least_odds / np.finfo(dtype).eps
        self._needs_limits = False
        self._causal_limits = _aligned_copy(
            self._most_odds
            * np.tri(config.stride, config.window, config.context, dtype)
        )

        self.gradient = _aligned_zeros(network.parameters.shape, dtype)
        self._gradients = Network(config, self.gradient).weights()

        # View adjacent embedding values as one complex number, so the scatter-add handles two at a time.
        self._cell = (
            np.result_type(dtype, np.complex64) if config.width % 2 == 0 else dtype
        )
        self._cells = np.arange(
            self._gradients.embeddings.view(self._cell).size
        ).reshape(config.inputs, -1)

    def use(self, weights: Weights) -> "Pass":
        """Set the `weights` for subsequent batches. Must be called again whenever they change."""
        self._weights, self._matching = weights, weights.query @ weights.key.T
        self._query = self._matching * _LOG2_E
        np.multiply(weights.output, _LOG2_E, out=self._output)
        return self

    def forward(self, inputs: np.ndarray) -> "Pass":
        """Run the forward pass on the `inputs` windows, stopping before the last two layers."""
        weights, self._inputs = self._weights, inputs
        states = self._states
        attention = self._attention.by_window
        attended = self._attended
        residual = self._mixed.flat
        weights.embeddings.take(inputs, axis=0, out=states, mode="clip")
        states += weights.places
        self._columns[:], self._predicting.by_window[:] = (
            states.mT,
            states[:, self._context :],
        )

        np.matmul(self._predicting.flat, self._query, out=self._queries.flat)
        np.matmul(self._queries.by_window, self._columns, out=attention)
        np.exp2(np.maximum(attention, self._least_scores, out=attention), out=attention)
        np.minimum(attention, self._causal_limits, out=attention)
        np.matmul(attention, states, out=attended.by_window)
        attended.flat /= np.matmul(
            self._attention.flat, self._window_ones, out=self._totals.flat
        )
        np.matmul(attended.flat, weights.value, out=residual)
        residual += self._predicting.flat
        return self

    def _logits(self, chunk: int) -> np.ndarray:
        """Run the last two layers on one `chunk` of the batch and return the base-2 logits."""
        hidden = self._hidden
        np.matmul(self._mixed_parts[chunk], self._weights.hidden, out=hidden.flat)
        np.maximum(hidden.by_window, self._least_hidden, out=hidden.by_window)
        np.matmul(hidden.by_block, self._output, out=self._odds.by_block)
        return self._odds.by_window

    def _limited_odds(self, chunk: int) -> np.ndarray:
        """Exponentiate the logits of one `chunk` with clipping, and return each token's softmax denominator."""
        logits = self._logits(chunk)
        exp_logits = self._odds.flat
        np.exp2(np.maximum(logits, self._least_logits, out=logits), out=logits)
        exp_sums = exp_logits @ self._output_ones
        if exp_sums[exp_sums.argmax()] <= self._most_odds:
            return exp_sums
        return exp_logits.clip(0, self._most_odds, out=exp_logits) @ self._output_ones

    def _free_odds(self, chunk: int) -> np.ndarray:
        """Like `_limited_odds`, but skip clipping while its effect on every denominator is within rounding error."""
        if not self._needs_limits:
            np.exp2(self._logits(chunk), out=self._odds.by_window)
            exp_sums = self._odds.flat @ self._output_ones
            if (
                self._least_total <= exp_sums[exp_sums.argmin()]
                and exp_sums[exp_sums.argmax()] <= self._most_odds
            ):
                return exp_sums
            self.keep_limits()
        return self._limited_odds(chunk)

    def keep_limits(self, *_: object) -> None:
        """Always clip from now on. Extreme logits change the softmax denominators and also underflow, which is slow."""
        self._needs_limits = True

    def log_probabilities(self, outputs: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each output."""
        target_indices = self._first_outputs + outputs.reshape(self._parts, -1)
        exp_logits, exp_sums = np.empty((2, *target_indices.shape), self.gradient.dtype)
        for chunk in range(self._parts):
            exp_sums[chunk] = self._free_odds(chunk)
            self._odds.flat.take(
                target_indices[chunk], out=exp_logits[chunk], mode="clip"
            )
        return np.log(np.maximum(exp_logits, self._least_odds) / exp_sums).reshape(
            outputs.shape
        )

    def gradients(self, outputs: np.ndarray, token_mask: np.ndarray) -> Weights:
        """Return the gradients of the mean negative log-likelihood of the outputs selected by `token_mask`.

        The results are views into the tail of the `gradient` vector. The backward pass overwrites the activations.
        """
        self._back_through_output(outputs, token_mask)
        self._back_through_attention()
        np.add.reduce(self._of_states, out=self._gradients.places)
        grad_embeddings = self._gradients.embeddings[-len(self._weights.embeddings) :]
        grad_embeddings.fill(0)
        scatter_indices = self._cells.take(self._inputs, axis=0).ravel()
        np.add.at(
            grad_embeddings.view(self._cell).ravel(),
            scatter_indices,
            self._of_states.view(self._cell).ravel(),
        )
        return Weights(grad_embeddings, *self._gradients[1:])

    def _back_through_output(self, outputs: np.ndarray, token_mask: np.ndarray) -> None:
        """Backpropagate through the last two layers, overwriting their input with its gradient."""
        weights = self._weights
        gradients = self._gradients
        errors = self._odds
        hidden = self._hidden
        gate = self._gate
        target_indices = self._first_outputs + outputs.reshape(self._parts, -1)
        num_tokens = int(np.count_nonzero(token_mask))
        loss_mask = token_mask.reshape(target_indices.shape).astype(self.gradient.dtype)
        self._transposed[:] = weights.output.T
        for chunk, grad_hidden in enumerate(self._of_hidden_parts):
            exp_sums = self._limited_odds(chunk)
            np.subtract.at(errors.flat.ravel(), target_indices[chunk], exp_sums)
            np.divide(loss_mask[chunk], exp_sums * num_tokens, out=self._shares[:, 0])
            np.matmul(self._shares, self._hidden_ones, out=gate.flat)
            np.minimum(
                gate.by_block,
                np.multiply(hidden.by_block, _ACTIVE_SCALE, out=grad_hidden),
                out=gate.by_block,
            )

            np.matmul(errors.by_block, self._transposed, out=grad_hidden)
            grad_hidden *= gate.by_block
            hidden.flat *= gate.flat
            np.matmul(
                hidden.by_block.mT, errors.by_block, out=self._of_output_parts[chunk]
            )
        np.add.reduce(self._of_output, out=gradients.output)
        np.matmul(self._mixed.flat.T, self._of_hidden.flat, out=gradients.hidden)
        np.matmul(self._of_hidden.flat, weights.hidden.T.copy(), out=self._mixed.flat)

    def _back_through_attention(self) -> None:
        """Backpropagate through the attention layer to its weights and input states."""
        weights = self._weights
        gradients = self._gradients
        grad_residual = self._mixed.flat
        attention = self._attention
        attended = self._attended
        grad_scores = self._of_scores
        grad_states = self._of_states
        # Reuse buffers that are no longer needed, to keep the working set in the CPU cache.
        grad_attended = self._totals
        grad_queries = attended
        np.matmul(attended.flat.T, grad_residual, out=gradients.value)
        scratch = grad_states.reshape(-1, grad_residual.shape[1])[: len(grad_residual)]
        np.divide(
            np.matmul(grad_residual, weights.value.T.copy(), out=scratch),
            self._totals.flat,
            out=grad_attended.flat,
        )

        attended.flat *= grad_attended.flat
        np.matmul(grad_attended.by_window, self._columns, out=grad_scores.by_window)
        ones = self._window_ones.reshape(self._columns.shape[1:])
        grad_scores.flat -= np.matmul(attended.flat, ones, out=self._expected.flat)
        grad_scores.flat *= attention.flat
        np.matmul(grad_scores.by_window, self._states, out=grad_queries.by_window)
        grad_query_key = self._predicting.flat.T @ grad_queries.flat
        np.matmul(grad_query_key, weights.key, out=gradients.query)
        np.matmul(grad_query_key.T, weights.query, out=gradients.key)
        grad_residual += np.matmul(
            grad_queries.flat, self._matching.T.copy(), out=scratch
        )

        self._queries.flat *= 1 / _LOG2_E
        np.matmul(attention.by_window.mT, grad_attended.by_window, out=grad_states)
        grad_states[:, self._context :] += self._mixed.by_window
        grad_states += np.matmul(
            grad_scores.by_window.mT, self._queries.by_window, out=self._states
        )


def _unique_with_inverse(
    inputs: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique `inputs` and inverse indices. Avoids sorting by overwriting `scratch` as a lookup table."""
    flat_inputs = inputs.ravel()
    positions = np.arange(inputs.size)
    scratch[flat_inputs] = positions
    unique_ids = flat_inputs.compress(scratch.take(flat_inputs) == positions)
    scratch[unique_ids] = positions[: len(unique_ids)]
    return unique_ids, scratch.take(flat_inputs).reshape(inputs.shape)


def _reindex_batches(
    batches: Iterator[tuple[np.ndarray, ...]], inputs: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Remap inputs to batch-local ids, several batches at a time because a training step evicts the CPU cache."""
    scratch = np.zeros(inputs, np.intp)
    for prefetched in batched(batches, _PREFETCH_BATCHES):
        yield from [
            (*_unique_with_inverse(input_ids, scratch), *targets)
            for input_ids, *targets in prefetched
        ]


def _adam_step(
    parameters: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    gradient: np.ndarray,
    step_size: float,
) -> None:
    """Apply one Adam update in place, overwriting `gradient`. The two moments are stored scaled by 10 and 100."""
    exp_avg *= 0.9
    exp_avg += gradient
    # The epsilon keeps the moving averages of inactive weights from decaying into slow subnormal numbers.
    exp_avg += 1e-20
    exp_avg_sq *= 0.99
    exp_avg_sq += np.square(gradient, out=gradient)
    update = np.sqrt(exp_avg_sq, out=gradient)
    update += 1e-5
    np.divide(exp_avg, update, out=update)
    update *= step_size
    parameters -= update


class Network:
    """A network whose `parameters` are one flat vector, which makes them easy to update, serialise and average."""

    def __init__(self, config: NetworkConfig, parameters: np.ndarray | None = None):
        qkv_shape = (config.width, config.width)
        shapes = [
            (config.inputs, config.width),
            (config.window, config.width),
            qkv_shape,
            qkv_shape,
            qkv_shape,
        ]
        shapes += [(config.width, config.hidden), (config.hidden, config.outputs)]
        end_offsets = np.cumsum(np.prod(shapes, axis=1))
        if parameters is None:
            parameters = (
                np.random.default_rng(0)
                .normal(0, 0.15, end_offsets[-1])
                .astype(np.float32)
            )
        self.shape = config
        self.parameters = parameters
        self._sizes = shapes
        self._cuts = end_offsets[:-1]

    def weights(self) -> Weights:
        return Weights(
            *map(np.reshape, np.split(self.parameters, self._cuts), self._sizes)
        )

    def run(self, inputs: np.ndarray) -> Pass:
        return Pass(self, len(inputs)).use(self.weights()).forward(inputs)

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the total natural log-probability of each window's tokens."""
        weights = Network(self.shape, _aligned_copy(self.parameters)).weights()
        activations = Pass(self, _WINDOWS_PER_STEP).use(weights)
        order = np.resize(
            np.arange(len(windows)),
            (-(-len(windows) // _WINDOWS_PER_STEP), _WINDOWS_PER_STEP),
        )
        log_probs = np.zeros(order.shape)
        with _fast_numpy_settings(), np.errstate(
            under="call", call=activations.keep_limits
        ):
            for batch_log_probs, (inputs, outputs, token_mask) in zip(
                log_probs, windows.batches(order), strict=True
            ):
                batch_log_probs[:] = np.vecdot(
                    activations.forward(inputs).log_probabilities(outputs), token_mask
                )
        return log_probs.ravel()[: len(windows)]

    def trained(
        self, windows: Windows, learning_rate: float, steps: int | None = None
    ) -> "Network":
        """Return a copy trained for `steps` Adam steps (default: one epoch), decaying the learning rate linearly to 0.

        Embedding updates are sparse, so the cost of a step does not grow with the vocabulary.
        """
        steps = (
            -(-len(windows) // _WINDOWS_PER_STEP)
            if steps is None or not len(windows)
            else steps
        )
        order = np.resize(
            np.random.default_rng(0).permutation(len(windows)),
            (steps, _WINDOWS_PER_STEP),
        )
        # Parameters and both Adam moments. Each step gathers its embeddings directly in front of the dense parameters.
        state = _aligned_zeros((3, len(self.parameters)), self.parameters.dtype)
        state[0] = self.parameters
        weights = Network(self.shape, state[0]).weights()
        activations = Pass(self, _WINDOWS_PER_STEP)
        embedding_rows = state[:, : weights.embeddings.size].view(
            f"V{weights.embeddings[0].nbytes}"
        )
        tables = list(embedding_rows.copy())
        batches = _reindex_batches(windows.batches(order), self.shape.inputs)
        with _fast_numpy_settings():
            for step, (unique_ids, local_inputs, outputs, token_mask) in enumerate(
                batches, 1
            ):
                batch_tables, start = (
                    list(embedding_rows[:, -len(unique_ids) :]),
                    (self.shape.inputs - len(unique_ids)) * self.shape.width,
                )
                for table, batch_table in zip(tables, batch_tables, strict=True):
                    table.take(unique_ids, out=batch_table, mode="clip")
                activations.use(
                    Weights(weights.embeddings[-len(unique_ids) :], *weights[1:])
                ).forward(local_inputs)
                activations.gradients(outputs, token_mask)
                step_size = (
                    learning_rate
                    * (1 - (step - 1) / steps)
                    * (1 - 0.99**step) ** 0.5
                    / (1 - 0.9**step)
                )
                _adam_step(*state[:, start:], activations.gradient[start:], step_size)
                for table, batch_table in zip(tables, batch_tables, strict=True):
                    table.put(unique_ids, batch_table, mode="clip")
        embedding_rows[0] = tables[0]
        return Network(self.shape, state[0].copy())
