"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are mapped to six symbols: insult, threat, slur (what labels show to be
one), target (who is addressed), negation and reported speech. Three small transducers read a clause's symbols
one after another, each rewriting what the one before it wrote:

* the target transducer turns an insult or threat near a target into an
  aimed one;
* the negation transducer turns one that follows a negation into a denied one;
* the report transducer turns all that follows a verb of saying into quoted
  ones.

What they leave is a count per pattern (a plain insult, an aimed threat, a
denied insult and so on). A document's score is the logistic function of the
weighted counts. Insults, threats and slurs each have a weight, of which an aimed
one carries more and a denied or quoted one little. The weights start from the
grammar's own and move to what the labelled sample supports, and so does every
pattern with them. Slurs are learned from it too, as word beginnings that pile up
in toxic texts and not in others.

Edge cases: null, empty and blank texts have no clause and get the score of a
text without matches, as do texts in which nothing matches; equal texts score
alike; without labels the grammar's own word lists and weights apply.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.frames import labelled_sample
from leadflow.sources.tables import read_table

#: Words of each symbol, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot idiots moron morons stupid scum trash worthless disgusting pathetic loser losers imbecile "
    "dummkopf abschaum connard salaud ordure idiota basura escoria",
    "threat": "kill hurt destroy strangle punish töten umbringen tuer frapper matar golpear",
    "target": "you your yours they them he she du dich dein euch tu toi vous ton tú te vosotros ustedes",
    "negation": "not never no isn't aren't wasn't don't nicht kein keine nie pas jamais nunca tampoco",
    "report": "said says wrote called claims quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
#: The symbols that patterns are about, with their weight in the log-odds
#: before labels are seen.
MATCHES = {"insult": 4.0, "threat": 4.0, "slur": 1.5}
#: What a clause makes of that weight: as it is, aimed at someone, denied or quoted.
CLAUSES = {"": 1.0, "aimed ": 1.25, "denied ": 0.2, "quoted ": 0.35}
PATTERNS = {clause + match: (match, factor) for clause, factor in CLAUSES.items() for match in MATCHES}
#: How much of each match's weight a pattern carries.
SHARES = np.array([[factor * (match == own) for match in MATCHES] for own, factor in PATTERNS.values()])
BIAS = -3.0
#: Words over which a target or a negation reaches.
REACH = 3
CLAUSE = re.compile(r"[.,;:!?\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Lengths in letters of learned word beginnings.
STEMS = range(4, 8)
#: Finds the first letters of every word, as many as the shortest beginning has.
HEAD = re.compile(r"([^\W\d_]{1,%d})[^\W\d_]*" % STEMS[0])


@dataclass(frozen=True)
class Grammar:
    """Symbols by word and by word beginning, weights of matches and bias."""

    words: dict[str, str] = field(default_factory=lambda: {w: s for s, ws in WORDS.items() for w in ws.split()})
    stems: frozenset[str] = frozenset()
    weights: tuple[float, ...] = tuple(MATCHES.values())
    bias: float = BIAS

    @cached_property
    def heads(self) -> frozenset[str]:
        """How words start that can be an insult or a threat."""
        cues = {w for w, s in self.words.items() if s in MATCHES}
        return frozenset(w[: STEMS[0]] for w in cues | self.stems)

    def symbol(self, word: str) -> str:
        known = self.words.get(word)
        if known is None and self.stems and any(word[:n] in self.stems for n in STEMS):
            return "slur"
        return known or ""


def aim(symbols: list[str]) -> list[str]:
    """An insult or threat within ``REACH`` words of a target is aimed."""
    out, last = list(symbols), {}
    for i, s in enumerate(symbols):
        if s in MATCHES:
            if i - last.get("target", -REACH - 1) <= REACH:
                out[i] = "aimed " + s
            last["match"] = i
        elif s == "target":
            if i - last.get("match", -REACH - 1) <= REACH:
                out[last["match"]] = "aimed " + symbols[last["match"]]
            last["target"] = i
    return out


def deny(symbols: list[str]) -> list[str]:
    """One within ``REACH`` words after a negation is denied."""
    out, left = [], 0
    for s in symbols:
        kind = s.rpartition(" ")[2]
        out.append("denied " + kind if left and kind in MATCHES else s)
        left = REACH if s == "negation" else max(0, left - 1)
    return out


def quote(symbols: list[str]) -> list[str]:
    """All that follow a verb of saying are quoted."""
    out, said = [], False
    for s in symbols:
        kind = s.rpartition(" ")[2]
        out.append("quoted " + kind if said and kind in MATCHES else s)
        said = said or s == "report"
    return out


def patterns(text: str | None, grammar: Grammar) -> np.ndarray:
    """How many matches of each pattern the clauses of ``text`` have."""
    counts = Counter()
    lowered = (text or "").lower()
    if not grammar.heads.isdisjoint(HEAD.findall(lowered)):  # most texts have no word that can match
        for clause in CLAUSE.split(lowered):
            symbols = [grammar.symbol(w) for w in WORD.findall(clause)]
            if not set(MATCHES).isdisjoint(symbols):
                counts.update(quote(deny(aim(symbols))))
    return np.array([counts[p] for p in PATTERNS], dtype=float)


def evidence(counts: np.ndarray) -> np.ndarray:
    """What the patterns say for each match. Those of one pattern add up by
    their logarithm, so length matters little."""
    return np.log2(1 + counts) @ SHARES


def probability(counts: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence(counts) @ weights + bias, -30, 30)))


def learned_stems(sample: Iterable[tuple[str, int]], known: Grammar, texts: int = 3) -> frozenset[str]:
    """Word beginnings that mark toxic texts.

    A text is marked by one if two or more of its words start with it; a
    single word may do so by chance. One is taken if it marks at least
    ``texts`` toxic texts and more than twice as many as clean ones. The one that
    marks most is taken first and its texts are set aside, so that words which
    only stand beside a slur, as in copies of a text, explain nothing any more.
    Texts in which known words match are set aside from the start.
    """
    marked, texts_of = (Counter(), Counter()), []
    for text, label in sample:
        counts = Counter(WORD.findall(text.lower()))
        starts: Counter = Counter()
        for word, n in counts.items():
            for size in STEMS:
                if len(word) >= size:
                    starts[word[:size]] += n
        marks = {stem for stem, n in starts.items() if n > 1}
        marked[label].update(marks)
        if label and not patterns(text, known).any():
            texts_of.append(marks)
    clean, toxic = marked
    able = {t for t in toxic if toxic[t] > 2 * clean[t] and known.symbol(t) not in MATCHES}
    taken, left = set(), [marks & able for marks in texts_of]
    while left:
        counts = Counter(stem for marks in left for stem in marks)
        best = max(counts, key=lambda t: (counts[t] - 2 * clean[t], -len(t), t), default=None)
        if best is None or counts[best] < max(texts, 2 * clean[best]):
            break
        taken.add(best)
        left = [marks for marks in left if best not in marks]
    return frozenset(taken)


def fit(sample: list[tuple[str, int]], rounds: int = 300) -> Grammar:
    """The grammar with learned word beginnings, and weights moved from its
    own to those that the sample supports (ridge towards the former)."""
    own = Grammar()
    if not any(label for _, label in sample) or all(label for _, label in sample):
        return own
    grammar = Grammar(stems=learned_stems(sample, own))
    x = np.array([patterns(text, grammar) for text, _ in sample])
    y = np.array([label for _, label in sample], dtype=float)
    prior = np.array([*MATCHES.values(), BIAS])
    w = prior.copy()
    design = np.column_stack([evidence(x), np.ones(len(x))])
    for _ in range(rounds):
        p = probability(x, w[:-1], w[-1])
        slope = design.T @ (p - y) + (w - prior)
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return Grammar(stems=grammar.stems, weights=tuple(w[:-1]), bias=float(w[-1]))


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The score of ``text``, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        counts = np.array([patterns(t, grammar) for t in texts]).reshape(len(texts), len(PATTERNS))
        return pd.Series(probability(counts, np.array(grammar.weights), grammar.bias))

    return score(text)


#: Labelled documents to fit on, and characters in all of them.
SAMPLE_ROWS, SAMPLE_CHARS = 8_000, 20_000_000
#: Scores from here on count as toxic.
THRESHOLD = 0.3


def fitted_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    return fit(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_CHARS))


def without_toxic(docs: DataFrame, grammar: Grammar, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return docs.where(toxicity(docs[text_col], grammar) < threshold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document. A quarter of the ids, by checksum, is held out:
    their labels are never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = lambda id_: F.crc32(id_.cast("string")) % 4 == 2
    grammar = fitted_grammar(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
