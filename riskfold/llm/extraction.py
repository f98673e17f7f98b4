"""Main text of web pages by a recurrent block labeller.

A bidirectional LSTM reads a page's blocks in order, each as a vector of its
hashed tag path and words, and decides for every block, knowing all others,
whether it belongs to the article.  It is trained in a few seconds on made-up
pages, so nothing about the pages to extract is needed beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.llm.blocks import WIDTH, made_up_page, page_matrix, text_blocks
from riskfold.llm.hashing import small_batches

HIDDEN_UNITS, INPUT_UNITS = 16, 24


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A shared input layer, an LSTM in each direction and a logistic output on both states and the input."""

    def __init__(self, seed: int = 0):
        random, h, i = np.random.Generator(np.random.PCG64(seed)), HIDDEN_UNITS, INPUT_UNITS
        draw = lambda *shape: (random.standard_normal(shape) * 0.2).astype(np.float32)
        self.weights = {"embed": draw(WIDTH, i), "out": draw(2 * h + i, 1), "bias": np.zeros(1, np.float32)}
        for way in ("forward", "backward"):
            self.weights[way] = draw(i + h + 1, 4 * h)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States (pages, blocks, units) in the order given, and what the gradient needs."""
        pages, steps, _ = x.shape
        h = c = np.zeros((pages, HIDDEN_UNITS), np.float32)
        out, tape, one = np.zeros((pages, steps, HIDDEN_UNITS), np.float32), [], np.ones((pages, 1), np.float32)
        for t in range(steps):
            joined = np.hstack([x[:, t], h, one])
            gates = joined @ self.weights[way]
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN_UNITS]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN_UNITS:])
            keep = mask[:, t:t + 1]
            before, c = c, keep * (f * c + i * g)  # padding resets the state
            h = keep * o * np.tanh(c)
            out[:, t] = h
            tape.append((joined, i, f, o, g, before, c, keep))
        return out, tape

    def _gradient(self, way: str, tape: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the weights and of the input, from the states' ``slope``."""
        total, inputs = np.zeros_like(self.weights[way]), np.zeros((*slope.shape[:2], INPUT_UNITS), np.float32)
        dh = dc = np.zeros_like(slope[:, 0])
        for t in range(len(tape) - 1, -1, -1):
            joined, i, f, o, g, before, c, keep = tape[t]
            dh = (dh + slope[:, t]) * keep
            squashed = np.tanh(c)
            dc = (dc + dh * o * (1 - squashed**2)) * keep
            gates = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
            total += joined.T @ gates
            back = gates @ self.weights[way].T
            inputs[:, t], dh, dc = back[:, :INPUT_UNITS], back[:, INPUT_UNITS:-1], dc * f
        return total, inputs

    def _forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, tuple]:
        inner = np.tanh(x @ self.weights["embed"])
        ahead, tape = self._run("forward", inner, mask)
        behind, back_tape = self._run("backward", inner[:, ::-1], mask[:, ::-1])
        joined = np.concatenate([ahead, behind[:, ::-1], inner], axis=2)
        return _sigmoid(joined @ self.weights["out"] + self.weights["bias"])[:, :, 0], (inner, tape, back_tape, joined)

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For every block of every page, the probability that it is main text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((n for n, p in enumerate(pages) if len(p)), key=lambda n: len(pages[n]))
        while order:
            width = len(pages[order[0]]) * 5 // 4 + 2  # pages of similar length together waste little padding
            group = [n for n in order[:256] if len(pages[n]) <= width]
            order = order[len(group):]
            found, _ = self._forward(*_padded([pages[n] for n in group]))
            for n, row in zip(group, found):
                out[n] = row[:len(pages[n])]
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int, rate: float = 0.01, batch: int = 32) -> None:
        """Adam on the mean log loss of the blocks."""
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            for at in range(0, len(pages), batch):
                x, mask = _padded([p for p, _ in pages[at:at + batch]])
                wanted = _padded([y[:, None].astype(np.float32) for _, y in pages[at:at + batch]])[0][:, :, 0]
                found, (inner, tape, back_tape, joined) = self._forward(x, mask)
                slope = ((found - wanted) * mask / mask.sum())[:, :, None]
                spread = slope @ self.weights["out"].T
                h = HIDDEN_UNITS
                ahead, from_ahead = self._gradient("forward", tape, spread[:, :, :h])
                behind, from_behind = self._gradient("backward", back_tape, spread[:, ::-1, h:2 * h])
                below = (from_ahead + from_behind[:, ::-1] + spread[:, :, 2 * h:]) * (1 - inner**2)
                slopes = {"forward": ahead, "backward": behind, "bias": slope.sum(axis=(0, 1)), "out": np.einsum("pti,pto->io", joined, slope),
                          "embed": x.reshape(-1, WIDTH).T @ below.reshape(-1, INPUT_UNITS)}
                step += 1
                for k, g in slopes.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((len(pages), steps, pages[0].shape[1]), np.float32), np.zeros((len(pages), steps), np.float32)
    for n, page in enumerate(pages):
        x[n, :len(page)], mask[n, :len(page)] = page, 1
    return x, mask


def train_labeller(pages: int = 1_500, epochs: int = 6, seed: int = 0) -> BlockLabeller:
    """A labeller fitted to ``pages`` made-up pages."""
    random = np.random.Generator(np.random.PCG64(seed))
    rows = [(page_matrix(blocks), labels) for blocks, labels in (made_up_page(random) for _ in range(pages))]
    model = BlockLabeller(seed)
    model.fit(rows, epochs)
    return model


def extract_text(pages: DataFrame, model: BlockLabeller | None = None, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``pages`` plus ``text_col``: the main blocks in page order, a blank line between.

    White space inside a block is one space and character references are
    decoded.  Null and empty pages, and pages without main text, give an empty
    string.  An input column named ``text_col`` is replaced.
    """
    pages = pages.drop(text_col)
    shared = pages.sparkSession.sparkContext.broadcast(model or train_labeller())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            blocks = [text_blocks(page or "") for page in batch.column("html").to_pylist()]
            chances = shared.value.probabilities([page_matrix(b) for b in blocks])
            texts = ["\n\n".join(b.text for b, chance in zip(own, found) if chance >= 0.5) for own, found in zip(blocks, chances)]
            yield pa.record_batch({"row": batch.column("row"), "text": pa.array(texts, pa.string())})

    held = pages.select(F.struct("*").alias("row"), F.col(html_col).cast("string").alias("html"))
    return held.mapInArrow(extracted, T.StructType([held.schema["row"], T.StructField("text", T.StringType())])).select("row.*", F.col("text").alias(text_col))
