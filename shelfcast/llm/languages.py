"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network is trained in NumPy by backpropagation through time on short
stretches of a bounded sample of texts. It gives every position of a text a
distribution over the languages; the mean over all letters is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 1_500
"""Texts of each language that the network learns from, at most."""
STRETCH = 160
"""Characters taken of each of them, from anywhere in the text."""
WIDTH = 64
"""Positions labelled in one reading."""
CONTEXT = 16
"""Positions read before and after them, so that none is labelled without its surroundings."""
BLOCK = 2_048
"""Windows read side by side."""
HIDDEN = 8
UNKNOWN = "und"

# bytes that can be part of a letter: A-Z, a-z and everything beyond ASCII
_IS_LETTER = np.array([65 <= (b & ~32) <= 90 or b >= 128 for b in range(256)])


@dataclass(frozen=True)
class Direction:
    """Weights of one reading direction: rows are update gate, reset gate and candidate."""

    inputs: np.ndarray  # (3, HIDDEN, 256)
    state: np.ndarray  # (3, HIDDEN, HIDDEN)
    labels: np.ndarray  # (languages, HIDDEN)


@dataclass(frozen=True)
class Network:
    languages: tuple[str, ...]
    forward: Direction
    backward: Direction
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    y = 0.5 * x
    np.tanh(y, out=y)
    y *= 0.5
    y += 0.5
    return y


def _read(d: Direction, steps: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Per step (state before, update, reset, candidate, state's part of it, state after); steps is (width, windows)."""
    h = np.zeros((HIDDEN, steps.shape[1]), d.state.dtype)
    inputs = np.ascontiguousarray(d.inputs.reshape(3 * HIDDEN, 256).T)
    state = d.state.reshape(3 * HIDDEN, HIDDEN)
    trace = []
    for codes in steps:
        x, s = np.ascontiguousarray(inputs[codes].T), state @ h
        gates = _sigmoid(x[:2 * HIDDEN] + s[:2 * HIDDEN])
        update, reset, own = gates[:HIDDEN], gates[HIDDEN:], s[2 * HIDDEN:]
        candidate = np.tanh(x[2 * HIDDEN:] + reset * own)
        after = h - candidate
        after *= update
        after += candidate
        trace.append((h, update, reset, candidate, own, after))
        h = after
    return trace


def label_positions(net: Network, steps: np.ndarray) -> tuple[np.ndarray, list, list]:
    """Language probabilities (width, languages, windows) of every position, and both traces."""
    ahead, back = _read(net.forward, steps), _read(net.backward, steps[::-1])
    scores = np.stack([net.forward.labels @ a[-1] + net.backward.labels @ b[-1] + net.bias[:, None]
                       for a, b in zip(ahead, back[::-1])])
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True), ahead, back


def _scored(d: Direction, steps: np.ndarray) -> np.ndarray:
    """One direction's share of the scores (width, languages, windows): ``_read`` in place, without its trace."""
    inputs, state = d.inputs.reshape(3 * HIDDEN, 256).copy(), d.state.reshape(3 * HIDDEN, HIDDEN).copy()
    inputs[:2 * HIDDEN] *= 0.5  # the gates' logistic function is a tanh of half its argument
    state[:2 * HIDDEN] *= 0.5
    h = np.zeros((HIDDEN, steps.shape[1]), "f4")
    x, s = (np.empty((3 * HIDDEN, steps.shape[1]), "f4") for _ in range(2))
    gates, candidate, own = x[:2 * HIDDEN], x[2 * HIDDEN:], s[2 * HIDDEN:]
    scores = np.empty((len(steps), len(d.labels), steps.shape[1]), "f4")
    for codes, score in zip(steps, scores):
        np.take(inputs, codes, axis=1, out=x, mode="clip")
        np.matmul(state, h, out=s)
        gates += s[:2 * HIDDEN]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        own *= gates[HIDDEN:]
        candidate += own
        np.tanh(candidate, out=candidate)
        h -= candidate
        h *= gates[:HIDDEN]
        h += candidate
        np.matmul(d.labels, h, out=score)
    return scores


def position_shares(net: Network, steps: np.ndarray) -> np.ndarray:
    """The probabilities of ``label_positions`` for a trained network, several times as fast."""
    scores = _scored(net.forward, steps)
    scores += _scored(net.backward, steps[::-1])[::-1]
    scores += net.bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _slopes(d: Direction, steps: np.ndarray, trace: list, errors: np.ndarray) -> list[np.ndarray]:
    """Gradients of one direction's weights, from the last step it read back to the first."""
    inputs, state, labels = np.zeros_like(d.inputs), np.zeros_like(d.state), np.zeros_like(d.labels)
    later = np.zeros_like(trace[0][0])
    for codes, (h, update, reset, candidate, own, after), error in zip(steps[::-1], trace[::-1], errors[::-1]):
        labels += error @ after.T
        g = d.labels.T @ error + later
        g_candidate = g * (1 - update) * (1 - candidate ** 2)
        g_update = g * (h - candidate) * update * (1 - update)
        g_reset = g_candidate * own * reset * (1 - reset)
        to_state = np.stack([g_update, g_reset, g_candidate * reset])
        to_input = np.stack([g_update, g_reset, g_candidate])
        state += to_state @ h.T
        one_hot = np.zeros((len(codes), 256), h.dtype)
        one_hot[np.arange(len(codes)), codes] = 1
        inputs += to_input @ one_hot
        later = g * update + np.einsum("ghk,ghn->kn", d.state, to_state)
    return [inputs, state, labels]


def gradients(net: Network, steps: np.ndarray, answers: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions and its gradient for every weight."""
    shares, ahead, back = label_positions(net, steps)
    windows = np.arange(steps.shape[1])
    loss = -np.log(shares[:, answers, windows] + 1e-9).mean()
    errors = shares.copy()
    errors[:, answers, windows] -= 1
    errors /= steps.size
    return float(loss), [*_slopes(net.forward, steps, ahead, errors), *_slopes(net.backward, steps[::-1], back, errors[::-1]),
                         errors.sum(axis=(0, 2))]


def untrained(languages: tuple[str, ...], seed: int = 7, kind: str = "f4") -> Network:
    rng = np.random.default_rng(seed)
    one = lambda: Direction(*(rng.normal(0, 0.3, shape).astype(kind) for shape in (
        (3, HIDDEN, 256), (3, HIDDEN, HIDDEN), (len(languages), HIDDEN))))
    return Network(languages, one(), one(), np.zeros(len(languages), kind))


def weights(net: Network) -> list[np.ndarray]:
    return [w for d in (net.forward, net.backward) for w in (d.inputs, d.state, d.labels)] + [net.bias]


def _windows(data: bytes, width: int) -> np.ndarray:
    codes = np.frombuffer(data, "u1")
    return np.pad(codes, (0, -len(codes) % width)).reshape(-1, width)


def _readings(data: bytes) -> np.ndarray:
    """Stretches of ``WIDTH`` positions with ``CONTEXT`` more on both sides, zeros beyond the text."""
    codes = np.frombuffer(data, "u1")
    codes = np.pad(codes, (CONTEXT, CONTEXT + -len(codes) % WIDTH))
    return np.lib.stride_tricks.sliding_window_view(codes, WIDTH + 2 * CONTEXT)[::WIDTH]


def train(samples: list[tuple[str, str]], rounds: int = 400, batch: int = 192, width: int = 32,
          rate: float = 0.02, seed: int = 7) -> Network:
    """Fit the network to (text, language) pairs; each batch holds all languages alike."""
    languages = tuple(sorted({lang for _, lang in samples}))
    net, rng = untrained(languages, seed), np.random.default_rng(seed)
    pools = [np.concatenate([_windows(t.encode("utf-8", "replace"), width) for t, lang in samples if lang == name])
             for name in languages]
    first = [np.zeros_like(w) for w in weights(net)]
    second = [np.zeros_like(w) for w in weights(net)]
    for step in range(1, rounds + 1):
        answers = rng.integers(0, len(languages), batch)
        steps = np.stack([pools[a][rng.integers(len(pools[a]))] for a in answers]).T
        _, slopes = gradients(net, steps, answers)
        now = rate * (1 - step / (rounds + 1))
        for w, g, m, v in zip(weights(net), slopes, first, second):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def identify(net: Network, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and its probability for whole texts; ``und`` and 0 for texts without a letter."""
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    pooled = np.zeros((len(texts), len(net.languages)))
    cuts = [_readings(texts[i].encode("utf-8", "replace")) for i in known]
    owner = np.repeat(known, [len(c) for c in cuts]) if cuts else np.empty(0, int)
    codes = np.concatenate(cuts) if cuts else np.empty((0, WIDTH + 2 * CONTEXT), "u1")
    for at in range(0, len(codes), BLOCK):
        steps = np.ascontiguousarray(codes[at:at + BLOCK].T)
        inner = slice(CONTEXT, CONTEXT + WIDTH)
        shares = np.einsum("tln,tn->ln", position_shares(net, steps)[inner], _IS_LETTER[steps[inner]].astype("f4"))
        for language, share in enumerate(shares):
            pooled[:, language] += np.bincount(owner[at:at + BLOCK], share, len(texts))
    total = pooled.sum(axis=1)
    best = pooled.argmax(axis=1)
    return ([net.languages[b] if t > 0 else UNKNOWN for b, t in zip(best, total)],
            np.clip(pooled.max(axis=1, initial=0) / np.where(total > 0, total, 1), 0, 1))


def sample(labelled: DataFrame) -> list[tuple[str, str]]:
    """At most ``SAMPLE`` stretches of text for each language, spread evenly over the rows of (key, text, lang)."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.xxhash64("key", F.lit("sample"))
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    chance = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, 1.2 * SAMPLE / n))),
                          F.col("lang")) if sizes else F.lit(0.0)
    start = F.pmod(place, F.greatest(F.length("text") - STRETCH, F.lit(1))).cast("int") + 1
    rows = (labelled.where(F.pmod(place, F.lit(1_000_003)) < chance * 1_000_003)
            .select(F.substring(F.col("text"), start, F.lit(STRETCH)).alias("text"), "lang", place.alias("place")).collect())
    kept: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.place, r.text)):
        if len(kept.setdefault(row.lang, [])) < SAMPLE:
            kept[row.lang].append(row.text)
    return [(text, lang) for lang, texts in kept.items() for text in texts]


def language(text: Column, net: Network) -> Column:
    """``struct<lang, score>`` of each whole text; no other column takes part."""
    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [identify(net, batch.iloc[i:i + 500].tolist()) for i in range(0, len(batch), 500)]
            yield pd.DataFrame({"lang": [x for names, _ in parts for x in names],
                                "score": np.concatenate([s for _, s in parts]) if parts else np.empty(0)})
    # otherwise a filter on the result would have every text read twice
    return predicted.asNondeterministic()(text)


def with_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, learning from ``labelled`` (key, text, lang).

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if nothing is labelled. Repeated rows are treated alike; other
    columns stay, but for the two added ones; an empty table gives an empty result.
    """
    samples = sample(labelled)
    if not samples:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    found = language(F.col("text"), train(samples))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, found.alias("_language")).select(
        *kept, F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score"))
