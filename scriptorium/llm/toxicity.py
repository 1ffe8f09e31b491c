"""Toxicity from the nearest labelled examples by TF-IDF cosine."""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.labels import labelled_sample

#: Documents of each label to learn telling terms from, and how many of them serve as examples.
LEARNED, EXAMPLES = 1_500, 400
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 6
WORD = re.compile(r"[^\W\d_]+")
STEMS = range(3, 11)
#: A term is tested by the texts that hold it at least so many times.
LEVELS = (1, 2, 4)
#: Chance that any term at all is chosen though toxic and clean texts hold it equally often.
CHANCE = 0.01
#: Share of the weight of a text's other words that tells them apart; the rest is for their number.
WORDS_SHARE = 0.1
#: Similarity that speaks for the share of toxic texts among all.
DOUBT = 0.05
SCORE = T.StructType().add("score", T.DoubleType()).add("evidence", T.ArrayType(T.StringType()))


def _candidate_terms(text: str) -> Counter:
    """Counts of words, and of beginnings of words (with '*'), so that forms of one stem are found together."""
    words = Counter(WORD.findall(text.lower()))
    terms = Counter(words)
    for word, count in words.items():
        for n in STEMS[:max(0, len(word) - STEMS[0])]:
            terms[f"{word[:n]}*"] += count
    return terms


def _excess(toxic: int, toxic_texts: int, clean: int, clean_texts: int) -> float:
    """Log-likelihood ratio of a term's shares of toxic and clean texts, 0 if toxic ones don't hold it more often."""
    if toxic * clean_texts <= clean * toxic_texts:
        return 0.0
    share = (toxic + clean) / (toxic_texts + clean_texts)
    parts = ((toxic, toxic_texts * share), (toxic_texts - toxic, toxic_texts * (1 - share)),
             (clean, clean_texts * share), (clean_texts - clean, clean_texts * (1 - share)))
    return 2 * sum(seen * math.log(seen / expected) for seen, expected in parts if seen)


def choose_terms(sample: list[tuple[str, int]]) -> list[str]:
    """Terms that toxic examples hold significantly more often than clean ones, most significant first.

    Terms are judged by how often they occur in each text, so a beginning of words that clean
    texts hold now and then is found if toxic ones repeat it, also where only the few toxic
    texts of one language do. Near copies of a text count once, told by the three words with
    the least hashes, so words that merely stand beside a toxic one in many copies are not
    chosen. Of words and beginnings that contain each other, the most significant is taken,
    and the longest of those.
    """
    toxic, clean, known = Counter(), Counter(), set()
    for text in (text for text, label in sample if label):
        terms = _candidate_terms(text)
        copy = tuple(heapq.nsmallest(3, (zlib.crc32(t.encode()) for t in terms)))
        if copy not in known:
            known.add(copy)
            toxic.update((t, level) for t, n in terms.items() for level in LEVELS if n >= level)
    clean_texts = [text for text, label in sample if not label]
    for text in clean_texts:
        clean.update((t, level) for t, n in _candidate_terms(text).items() for level in LEVELS if n >= level and (t, level) in toxic)
    least = 2 * math.log(max(1, len(toxic)) / CHANCE)  # chi-squared with one degree exceeds x with a chance below exp(-x / 2)
    excess: dict[str, float] = {}
    for (term, level), n in toxic.items():
        found = _excess(n, len(known), clean[term, level], len(clean_texts))
        if found > max(least, excess.get(term, 0)):
            excess[term] = found
    chosen: list[str] = []
    for term in sorted(excess, key=lambda t: (-excess[t], -len(t.rstrip("*")), t)):
        stem = term.rstrip("*")
        if not any(stem.startswith(x) or x.startswith(stem) for x in (c.rstrip("*") for c in chosen)):
            chosen.append(term)
    return chosen


def word_counts(text: str | None) -> Counter:
    """How often each word occurs in a text, in lower case."""
    return Counter(WORD.findall((text or "").lower()))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Block-max inverted index of labelled examples over all of their words.

    A text is a vector of the telling terms, the number of its other words, and each of its
    words with a small weight; so texts are nearest that hold the same telling terms as densely,
    and among those the ones with the same words. Each term lists its examples in blocks of
    ``BLOCK`` with the block's largest weight; terms that every block holds several times are
    kept as full rows of weights instead. A search opens the blocks that could hold the best
    cosines first, and of the others only those that could still beat the worst of the
    nearest found, so the result is exact.
    """

    def __init__(self, sample: list[tuple[str, int]], totals: dict[int, int]):
        self.terms = choose_terms(sample)
        order = sorted(sample, key=lambda example: zlib.crc32(example[0].encode()))
        sample = [example for label in (0, 1) for example in [x for x in order if x[1] == label][:EXAMPLES]]
        self.heads: dict[str, list[tuple[str, bool, int]]] = {}  # telling terms by their first letters, longest first
        for i, term in sorted(enumerate(self.terms), key=lambda x: (not x[1].endswith("*"), -len(x[1]))):
            self.heads.setdefault(term.rstrip("*")[:STEMS[0]], []).append((term.rstrip("*"), term.endswith("*"), i))
        self.others = len(self.terms)  # place of the number of other words; the words themselves follow
        held = [word_counts(text) for text, _ in sample]
        seen = Counter(word for words in held for word in words)
        self.words = {word: self.others + 1 + i for i, word in enumerate(seen)}
        told = Counter(term for words in held for term in self.term_counts(words))
        counts = [*(told[i] for i in range(self.others)), len(sample), *seen.values()]
        self.idf = np.log(1 + len(sample) / (1 + np.array(counts)))
        self.labels = np.array([label for _, label in sample], int)
        share = {label: totals.get(label, 0) / max(1, (self.labels == label).sum()) for label in (0, 1)}
        votes = np.array([share[label] for label in self.labels], float)
        self.votes = votes / max(votes.mean(), 1e-12) if len(sample) else votes
        self.base = float((self.votes * self.labels).sum() / self.votes.sum()) if self.votes.any() else 0.5
        vectors = [self.vector(words) for words in held]
        terms = np.concatenate([np.zeros(0, int), *(v[0] for v in vectors)])
        examples = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        weights = np.concatenate([np.zeros(0), *(v[1] for v in vectors)])
        common = np.flatnonzero(np.bincount(terms, minlength=len(self.idf)) * BLOCK > 8 * len(vectors))
        self.row = np.full(len(self.idf), -1)
        self.row[common] = np.arange(len(common))
        self.rows, whole = np.zeros((len(common), len(vectors))), self.row[terms] >= 0
        self.rows[self.row[terms[whole]], examples[whole]] = weights[whole]
        terms, examples, weights = terms[~whole], examples[~whole], weights[~whole]
        order = np.lexsort((examples, terms))
        terms, self.examples, self.weights = terms[order], examples[order], weights[order]
        blocks = self.examples // BLOCK
        self.starts = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1])])[:len(terms)])
        self.ends = np.append(self.starts[1:], len(terms))[:len(self.starts)]
        self.blocks = blocks[self.starts]
        self.most = np.maximum.reduceat(self.weights, self.starts) if len(terms) else np.zeros(0)
        self.first = np.searchsorted(terms[self.starts], np.arange(len(self.idf) + 1))

    def term_counts(self, words: Counter) -> dict[int, int]:
        """Occurrences of each telling term among the words of a text, by the term's place."""
        found: Counter = Counter()
        for word in words:
            for term, longer, place in self.heads.get(word[:STEMS[0]], ()):
                if word.startswith(term) and longer == (len(word) > len(term)):
                    found[place] += words[word]
                    break
        return dict(sorted(found.items()))

    def vector(self, found: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of the unit vector of a text's words: (1 + ln count) times inverse document frequency."""
        told = self.term_counts(found)
        others = found.total() - sum(told.values())
        known = [w for w in found if w in self.words]
        places = np.array([*told, *map(self.words.__getitem__, known)], int)
        counts = np.array([*told.values(), *map(found.__getitem__, known)], float)
        weights = (1 + np.log(counts)) * self.idf[places]
        words, count = slice(len(told), None), (1 + np.log(others)) * self.idf[self.others] if others else 0.0
        length = np.sqrt((weights[words] ** 2).sum())
        weights[words] *= count * np.sqrt(WORDS_SHARE) / max(length, 1e-12)
        count *= np.sqrt(1 - WORDS_SHARE)
        norm = np.sqrt((weights ** 2).sum() + count ** 2)
        return np.append(places, self.others), np.append(weights, count) / max(norm, 1e-12)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, ties to the smaller place."""
        rows = self.row[terms]
        common = np.zeros(len(self.rows))
        common[rows[rows >= 0]] = weights[rows >= 0]
        sums = common @ self.rows
        terms, weights = terms[rows < 0], weights[rows < 0]
        lists = _ranges(self.first[terms], self.first[terms + 1])
        weights = np.repeat(weights, self.first[terms + 1] - self.first[terms])
        blocks = self.blocks[lists]
        starts = np.arange(0, len(sums), BLOCK)
        bounds = np.bincount(blocks, weights * self.most[lists], len(starts)) + (np.maximum.reduceat(sums, starts) if len(starts) else 0)
        order = np.argsort(-bounds, kind="stable")
        places, scores = np.zeros(0, int), np.zeros(0)
        for chosen in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            least = scores[-1] - 1e-12 if len(scores) == count else 1e-12
            chosen = chosen[bounds[chosen] >= least]
            if not len(chosen):
                break
            wanted = np.zeros(len(bounds), bool)
            wanted[chosen] = True
            at = wanted[blocks]
            found = lists[at]
            held = _ranges(self.starts[found], self.ends[found])
            sums += np.bincount(self.examples[held], np.repeat(weights[at], self.ends[found] - self.starts[found]) * self.weights[held], len(sums))
            hits = np.flatnonzero(np.repeat(wanted, BLOCK)[:len(sums)] & (sums >= least))
            places, scores = np.concatenate([places, hits]), np.concatenate([scores, sums[hits]])
            best = np.lexsort((places, -scores))[:count]
            places, scores = places[best], scores[best]
        return places, scores

    def score(self, words: Counter) -> float:
        """Share of toxic votes of the examples nearest to a text with these words, each weighted by its cosine."""
        places, scores = self.nearest(*self.vector(words))
        votes = scores * self.votes[places]
        return float(((votes * self.labels[places]).sum() + DOUBT * self.base) / (votes.sum() + DOUBT))


def toxicity_scorer(docs: DataFrame, labels: DataFrame, outside: Column, text: str = "text", key: str = "doc_id"):
    """A function of a text column: struct of score (how likely toxic, 0 to 1) and evidence (terms found).

    Terms are learned from up to ``LEARNED`` documents of each value of ``labels.toxic``, leaving out
    those in ``outside``; ``EXAMPLES`` of them, chosen by a hash, are the ones searched. Every text is searched with all of its words; terms that set toxic
    examples apart weigh most, and how densely a text holds them. Votes of each label count as
    much as the label has documents, so scores are shares of toxic texts, not of examples. A
    text without words, also a null one, gets the share of toxic ones among all labelled texts.
    Repeated rows get equal scores; very long texts take part whole.
    """
    totals = {row["label"]: row["count"] for row in labels.where(~outside).groupBy(F.col("toxic").cast("int").alias("label")).count().where("label in (0, 1)").collect()}
    index = ExampleIndex(labelled_sample(docs, labels, "toxic", outside, LEARNED, text, key), totals)

    @F.arrow_udf(SCORE)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, evidence = [], []
            for text in texts.to_pylist():
                words = word_counts(text)
                scores.append(index.score(words))
                evidence.append([index.terms[term] for term in index.term_counts(words)])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))], ["score", "evidence"])

    return score
