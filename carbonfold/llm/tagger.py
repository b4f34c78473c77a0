"""A character-level bidirectional LSTM with a CRF on top, in numpy.

Small enough to train in seconds on some thousand windows of text. A tag is a
number: 0 for plain text, others for kinds of spans. Both directions run in one
pass: index 0 reads a window forwards, index 1 backwards.
"""

from __future__ import annotations

import numpy as np

#: ASCII characters keep their own code; other letters, other blanks and the rest share one each.
OTHER_LETTER, OTHER_SPACE, OTHER, PADDING = 128, 129, 130, 131
CODES = 132


def encode(text: str) -> np.ndarray:
    """Character codes of ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    for i in np.flatnonzero(codes > 127):
        codes[i] = OTHER_LETTER if text[i].isalpha() else OTHER_SPACE if text[i].isspace() else OTHER
    return codes


def _turned(x: np.ndarray) -> np.ndarray:
    """(step, direction, ...) with the second direction's steps reversed."""
    return np.stack([x[:, 0], x[::-1, 1]], 1)


class Tagger:
    """Weights of a model with ``tags`` tags and ``size`` hidden units a direction."""

    def __init__(self, tags: int, size: int = 16, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.size, self.seed = size, seed

        def small(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)

        self.weights = {
            "table": small(2, CODES, 4 * size),
            "loop": small(2, size, 4 * size),
            "out": small(2 * size, tags),
            "bias": np.zeros(tags, np.float32),
            "change": np.zeros((tags, tags), np.float32),
        }
        self.weights["table"][:, :, size : 2 * size] += 0.5  # remember at first

    def _hidden(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """(step, row, unit) states of both directions for (step, row) codes."""
        w, size = self.weights, self.size
        both = _turned(np.stack([codes, codes], 1))
        side = np.arange(2)[:, None]
        h = c = np.zeros((2, codes.shape[1], size), w["loop"].dtype)
        out = np.empty((len(codes), *h.shape), h.dtype)
        for t, own in enumerate(both):
            # One tanh serves all gates: a sigmoid is (1 + tanh(x / 2)) / 2.
            z = np.tanh(w["table"][side, own] + h @ w["loop"])
            gates = 0.5 + 0.5 * z[..., : 3 * size]
            i, f, o, g = gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size :], z[..., 3 * size :]
            before = h, c
            c = f * c + i * g
            squashed = np.tanh(c)
            h = out[t] = o * squashed
            if keep is not None:
                keep.append((own, before, i, f, o, g, squashed))
        return np.concatenate(list(_turned(out).transpose(1, 0, 2, 3)), 2)

    def _backward(self, kept: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the input table and the recurrent weights."""
        w, size = self.weights, self.size
        grad = _turned(np.stack([grad[:, :, :size], grad[:, :, size:]], 1))
        loop_grad = np.zeros_like(w["loop"])
        dz = np.empty((len(kept), 2, grad.shape[2], 4 * size), grad.dtype)
        dh = dc = np.zeros_like(grad[0])
        for t in range(len(kept) - 1, -1, -1):
            _, (h, c), i, f, o, g, squashed = kept[t]
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - squashed**2)
            # The sigmoids' inputs are halved already, hence the factor 2.
            dz[t, ..., :size] = dc * g * i * (1 - i) * 2
            dz[t, ..., size : 2 * size] = dc * c * f * (1 - f) * 2
            dz[t, ..., 2 * size : 3 * size] = dh * squashed * o * (1 - o) * 2
            dz[t, ..., 3 * size :] = dc * i * (1 - g**2)
            loop_grad += h.transpose(0, 2, 1) @ dz[t]
            dh, dc = dz[t] @ w["loop"].transpose(0, 2, 1), dc * f
        table_grad = np.zeros_like(w["table"])
        codes = np.stack([k[0] for k in kept])
        for side in range(2):
            own = codes[:, side].ravel()
            order = np.argsort(own, kind="stable")
            heads = np.flatnonzero(np.r_[True, np.diff(own[order]) > 0])
            sums = np.add.reduceat(dz[:, side].reshape(len(own), -1)[order], heads, axis=0)
            table_grad[side, own[order[heads]]] = sums
        return table_grad, loop_grad

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of (step, row) ``tags`` for ``codes``, and its gradients."""
        w, (steps, rows) = self.weights, codes.shape
        kept: list = []
        hidden = self._hidden(codes, kept)
        scores = hidden @ w["out"] + w["bias"]
        top = scores.max(2, keepdims=True)
        own, change = np.exp(scores - top), np.exp(w["change"])
        ahead, back, scale = np.empty_like(own), np.ones_like(own), np.empty((steps, rows, 1), own.dtype)
        now = own[0]
        for t in range(steps):
            if t:
                now = (now @ change) * own[t]
            scale[t] = now.sum(1, keepdims=True)
            now = ahead[t] = now / scale[t]
        for t in range(steps - 1, 0, -1):
            back[t - 1] = (own[t] * back[t]) @ change.T / scale[t]
        total = np.log(scale).sum() + top.sum()
        at = np.arange(steps)[:, None], np.arange(rows)[None], tags
        gold = scores[at].sum() + w["change"][tags[:-1], tags[1:]].sum()
        pairs = np.einsum("tri,trj->ij", ahead[:-1], own[1:] * back[1:] / scale[1:]) * change
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        grad = ahead * back
        grad[at] -= 1
        grad /= rows
        table, loop = self._backward(kept, grad @ w["out"].T)
        return float(total - gold) / rows, {
            "table": table,
            "loop": loop,
            "out": hidden.reshape(-1, hidden.shape[2]).T @ grad.reshape(-1, grad.shape[2]),
            "bias": grad.sum((0, 1)),
            "change": pairs / rows,
        }

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, rows: int = 32, rate: float = 0.02) -> float:
        """Fit to (window, position) codes and tags with Adam; returns the last batch's loss."""
        rng = np.random.default_rng(self.seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        loss = 0.0
        for n in range(1, steps + 1):
            pick = rng.integers(0, len(codes), rows)
            loss, grads = self.gradients(codes[pick].T, tags[pick].T)
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            now = rate * (1 - 0.95 * n / steps)
            for k, g in grads.items():
                g = g * min(1.0, 5.0 / (norm + 1e-9))
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g**2 - second[k])
                mean, square = first[k] / (1 - 0.9**n), second[k] / (1 - 0.99**n)
                self.weights[k] -= (now * mean / (np.sqrt(square) + 1e-8)).astype(self.weights[k].dtype)
        return loss

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tags of (window, position) codes."""
        scores = self._hidden(codes.T) @ self.weights["out"] + self.weights["bias"]
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.weights["change"]
            came[t] = ways.argmax(1)
            best = ways.max(1) + scores[t]
        tags = np.empty(codes.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = came[t][np.arange(len(codes)), tags[:, t]]
        return tags
