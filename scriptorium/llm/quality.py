"""Document quality from a conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.labels import labelled_sample

#: Documents of each label that the field is fitted on.
TRAINING_DOCS = 400
STEPS = 80
BATCH_CHARS = 1 << 21

_SPACE, _LINE, _LOWER, _UPPER, _DIGIT, _STOP, _MARK, _OTHER = range(8)


def _character_kinds() -> np.ndarray:
    """Kind of each character below 65536; those above count as letters."""
    kinds = np.full(65536, _OTHER, np.uint8)
    for code in range(65536):
        c = chr(code)
        if c.isspace():
            kinds[code] = _SPACE
        elif c.isdigit():
            kinds[code] = _DIGIT
        elif c.isalpha():
            kinds[code] = _UPPER if c.isupper() else _LOWER
        elif c in ".,;:?'-":
            kinds[code] = _STOP
        elif c.isprintable():
            kinds[code] = _MARK
    kinds[10] = _LINE
    return kinds


KINDS = _character_kinds()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line that isn't blank, and the number of such lines of each text.

    Features are shares of kinds of characters, word length, repeated words and how far a
    line's words and signs repeat those of the line before.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KINDS[np.minimum(codes, 65535)]
    breaks = np.flatnonzero(kinds == _LINE)
    starts = np.concatenate([[0], breaks[:-1] + 1])
    sizes = breaks - starts
    text_ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    text_of = np.searchsorted(text_ends, breaks, "left")

    def per_line(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return (total[breaks] - total[starts]).astype(float)

    blank = kinds <= _LINE
    first = ~blank & np.concatenate([[True], blank[:-1]])  # first characters of words
    word_at = np.flatnonzero(first)
    counts = {kind: per_line(kinds == kind) for kind in range(2, 8)}
    visible = np.maximum(1, sum(counts.values()))
    words = np.maximum(1, per_line(first))
    # A word's hash: sum of its characters' hashes, each by its place in the word.
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], word_at]), np.diff(np.concatenate([[0], word_at, [len(codes)]])))
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) * (2 * place.astype(np.uint64) + np.uint64(1))
    mixed[blank] = 0
    word = np.add.reduceat(mixed, word_at) if len(word_at) else np.zeros(0, np.uint64)
    again = np.zeros(len(codes), bool)
    again[word_at[1:]] = word[1:] == word[:-1]
    lone = np.zeros(len(codes), bool)  # words of a single sign, such as column bars
    lone[word_at] = (kinds[word_at] >= _MARK) & (np.diff(np.concatenate([word_at, [len(codes)]])) <= 2)
    ends = np.zeros(len(codes), bool)  # words that end in a sign other than a stop
    ends[1:] = (kinds[:-1] == _MARK) & blank[1:]
    x = np.stack([np.ones(len(starts)), counts[_UPPER] / visible, counts[_DIGIT] / visible, counts[_STOP] / visible,
                  counts[_MARK] / visible, counts[_OTHER] / visible, np.minimum(2, visible / words / 10), per_line(again) / words,
                  per_line(lone) / words, per_line(ends) / words, np.log1p(visible) / 8, (visible < 20).astype(float)], axis=1)
    kept = visible * (sizes > 0) * (sum(counts.values()) > 0) > 0
    return x[kept], visible[kept], np.bincount(text_of[kept], minlength=len(texts))


def with_neighbours(x: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its text."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    ends = np.cumsum(lines)[lines > 0]
    before[(ends - lines[lines > 0])] = 0
    after[ends - 1] = 0
    return np.concatenate([x, before, after], axis=1)


def _chains(lines: np.ndarray) -> Iterator[np.ndarray]:
    """For each place in a text, the rows of the lines that stand there; texts with most lines first."""
    order = np.argsort(-lines, kind="stable")
    starts = (np.cumsum(lines) - lines)[order]
    sizes = lines[order]
    for place in range(int(sizes[0]) if len(sizes) else 0):
        yield starts[:np.searchsorted(-sizes, -place, "left")] + place


def marginals(scores: np.ndarray, moves: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of each line, and the summed probabilities of each pair of neighbouring states.

    ``scores`` has the log potential of bad and good for each line, ``moves`` those of
    neighbouring states. Forward and backward messages run through all texts at once.
    """
    places = list(_chains(lines))
    forward, backward = scores.copy(), np.zeros_like(scores)
    for last, rows in zip(places, places[1:]):
        into = forward[last[:len(rows)], :, None] + moves
        forward[rows] += np.logaddexp(into[:, 0], into[:, 1])
    pairs = np.zeros((2, 2))
    for last, rows in zip(places[-2::-1], places[:0:-1]):
        last = last[:len(rows)]
        out = moves + (scores[rows] + backward[rows])[:, None, :]
        backward[last] = np.logaddexp(out[:, :, 0], out[:, :, 1])
        joint = forward[last][:, :, None] + out
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    total = forward + backward
    return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500))), pairs


def _climb(gradient, size: int, rate: float, steps: int = STEPS) -> np.ndarray:
    """Weights that follow ``gradient`` upwards, with a step size for each weight (Adam)."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(w)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w


def _share_good(good: np.ndarray, sizes: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Mean P(good) of each text's lines by their length; 0.5 for a text without lines."""
    text = np.repeat(np.arange(len(lines)), lines)
    return np.where(lines > 0, np.bincount(text, good * sizes, len(lines)) / np.maximum(1, np.bincount(text, sizes, len(lines))), 0.5)


def _calibrated(share: np.ndarray, curve: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return 1 / (1 + np.exp(-np.clip(curve[0] + curve[1] * np.log(share / (1 - share)), -30, 30)))


def fit_quality(sample: list[tuple[str, int]]) -> dict[str, np.ndarray] | None:
    """Field weights and the curve from share of good lines to score; None without both labels.

    A document's label stands for all of its lines at first. Lines of bad documents that
    the fitted field finds good are then taken as good, and the field is fitted again, since
    a bad document may hold good lines.
    """
    if len({label for _, label in sample}) < 2:
        return None
    truth = np.array([label for _, label in sample])
    x, sizes, lines = line_features([text for text, _ in sample])
    x = with_neighbours(x, lines)
    text = np.repeat(np.arange(len(lines)), lines)
    states = truth[text]
    balance = (1 / np.maximum(1, np.bincount(truth, minlength=2)))[truth]
    weight = balance / balance.mean() / np.maximum(1, lines)
    inner = np.ones(len(x), bool)
    inner[(np.cumsum(lines) - lines)[lines > 0]] = False  # lines with one before them
    k = x.shape[1]

    def gradient(w: np.ndarray) -> np.ndarray:
        scores = np.stack([np.zeros(len(x)), x @ w[:k]], axis=1)
        good, pairs = marginals(scores, w[k:].reshape(2, 2), lines)
        seen = np.bincount(2 * states[:-1][inner[1:]] + states[1:][inner[1:]], minlength=4)
        line_part = x.T @ ((states - good) * weight[text]) / len(lines)
        return np.concatenate([line_part - 1e-4 * w[:k], (seen - pairs.ravel()) / max(1, len(x)) - 1e-3 * w[k:]])

    for turn in range(2):
        w = _climb(gradient, k + 4, 0.1)
        good, _ = marginals(np.stack([np.zeros(len(x)), x @ w[:k]], axis=1), w[k:].reshape(2, 2), lines)
        if not turn:
            states = np.where((truth[text] == 0) & (good > 0.5), 1, truth[text])
    share = np.clip(_share_good(good, sizes, lines), 1e-4, 1 - 1e-4)
    log_odds = np.log(share / (1 - share))

    def curve_gradient(c: np.ndarray) -> np.ndarray:
        error = (truth - 1 / (1 + np.exp(-np.clip(c[0] + c[1] * log_odds, -30, 30)))) * balance / balance.mean()
        return np.array([error.mean(), (error * log_odds).mean()]) - 1e-4 * c

    return {"lines": w[:k], "moves": w[k:].reshape(2, 2), "curve": _climb(curve_gradient, 2, 0.05, 1000)}


def score_texts(texts: list[str], model: dict[str, np.ndarray]) -> np.ndarray:
    x, sizes, lines = line_features(texts)
    scores = np.stack([np.zeros(len(x)), with_neighbours(x, lines) @ model["lines"]], axis=1)
    good, _ = marginals(scores, model["moves"], lines)
    return _calibrated(_share_good(good, sizes, lines), model["curve"])


def quality_scorer(docs: DataFrame, labels: DataFrame, outside: Column, text: str = "text", key: str = "doc_id"):
    """A function of a text column: how likely the text is a good document, from 0 to 1.

    The field is fitted on up to ``TRAINING_DOCS`` documents of each value of
    ``labels.quality``, leaving out those in ``outside``. It labels every line of a text
    good or bad from its own and its neighbours' features; the share of good text is then
    mapped to a score. A null or empty text has no lines and counts as half good. If the
    labels lack one value, every text scores 0.5.
    """
    model = fit_quality(labelled_sample(docs, labels, "quality", outside, TRAINING_DOCS, text, key))

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from scriptorium.llm.segments import balanced_batches

        for texts in batches:
            whole = [text or "" for text in texts.to_pylist()]
            parts = [score_texts(part, model) if model else np.full(len(part), 0.5) for part in balanced_batches(whole, BATCH_CHARS)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score
