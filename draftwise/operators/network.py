"""Training steps of the win network inside Spark tasks.

A state is one array of three rows: all weights, and the running means of their
gradients and of the squared gradients (the Adam method). Weights have MLlib's
order: of each layer the matrix ``(in, out)``, then its bias.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BATCH = 128


def packed(batches):
    """Examples in blocks: their labels, and their flags as bits."""
    for batch in batches:
        if batch.num_rows:
            if "flags" in batch.schema.names:
                bits = b"".join(batch.column("flags").to_pylist())
            else:
                flags = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1) != 0
                bits = np.packbits(flags, axis=1).tobytes()
            labels = batch.column("label").to_numpy() == 1
            yield pa.record_batch([pa.array([x]) for x in (labels.tobytes(), bits)], ["labels", "flags"])


def _unpacked(block: tuple[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    labels = np.frombuffer(block[0], bool)
    return labels, np.frombuffer(block[1], np.uint8).reshape(len(labels), -1)


def size(block: tuple[bytes, bytes]) -> tuple[int, int]:
    """The number of examples in a block, and of flags set in them."""
    return len(block[0]), int(np.unpackbits(np.frombuffer(block[1], np.uint8)).sum())


def _layers(flat: np.ndarray, sizes: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's matrix and bias in a flat array."""
    found, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        end = at + n_in * n_out
        found.append((flat[at:end].reshape(n_in, n_out), flat[end : end + n_out]))
        at = end + n_out
    return found


def first_state(sizes: tuple[int, ...], seed: int, share: float) -> np.ndarray:
    """Random weights, with biases that centre every unit; ``share`` of the flags are set."""
    draw = np.random.default_rng(seed)
    state = np.zeros((3, sum((a + 1) * b for a, b in zip(sizes, sizes[1:]))), np.float32)
    for k, (matrix, bias) in enumerate(_layers(state[0], sizes)):
        matrix[:] = draw.uniform(-1, 1, matrix.shape) * 2 * np.sqrt(6 / sum(matrix.shape))
        bias[:] = -matrix.sum(0) * (0.5 if k else share)
    return state


def weights(state: np.ndarray) -> np.ndarray:
    return state[0]


def step_size(progress: float) -> float:
    """Large at first, and small near the end of a fit."""
    return 1e-3 * (1 + np.cos(np.pi * progress)) + 1e-5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The sigmoid of ``x``, written in its place."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _gradient(layers, slopes, flags: np.ndarray, labels: np.ndarray) -> None:
    """Write the slopes of the mean log loss of a batch."""
    inputs = [flags]
    for matrix, bias in layers[:-1]:
        x = inputs[-1] @ matrix
        x += bias
        inputs.append(_sigmoid(x))
    out = inputs[-1] @ layers[-1][0] + layers[-1][1]
    error = (1 / (1 + np.exp(out[:, 0] - out[:, 1])) - labels) / np.float32(len(labels))
    error = np.stack([-error, error], 1).astype(np.float32)
    for k in reversed(range(len(layers))):
        np.matmul(inputs[k].T, error, out=slopes[k][0])
        error.sum(0, out=slopes[k][1])
        if k:
            error = error @ layers[k][0].T
            error *= inputs[k]
            error *= np.subtract(1, inputs[k], out=inputs[k])


def _step(state: np.ndarray, slope: np.ndarray, size: float, spare: np.ndarray) -> None:
    """Change the weights by one step of the Adam method; ``slope`` and ``spare`` are overwritten."""
    weights, mean, square = state
    np.subtract(slope, mean, out=spare)
    spare *= np.float32(0.1)
    mean += spare
    np.multiply(slope, slope, out=spare)
    spare -= square
    spare *= np.float32(0.001)
    square += spare
    np.sqrt(square, out=spare)
    spare += np.float32(1e-8)
    np.multiply(mean, np.float32(size), out=slope)
    slope /= spare
    weights -= slope


def improver(shared, sizes: tuple[int, ...], seed: int, step: float):
    """A function that improves the shared state on a task's blocks and gives it times the number of its examples."""

    def improve(part: int, blocks):
        state, count = shared.value.copy(), 0
        slope, spare = np.zeros_like(state[0]), np.zeros_like(state[0])
        layers, slopes = _layers(state[0], sizes), _layers(slope, sizes)
        draw = np.random.default_rng([seed, part])
        for block in blocks:
            labels, bits = _unpacked(block)
            order = draw.permutation(len(labels))
            for rows in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
                flags = np.unpackbits(bits[rows], axis=1, count=sizes[0]).astype(np.float32)
                _gradient(layers, slopes, flags, labels[rows])
                _step(state, slope, step, spare)
            count += len(labels)
        if count:
            yield count, state * np.float32(count)

    return improve
