"""Toxicity scoring with a fuzzy lexicon and the context of each hit.

A lexicon of word beginnings is learned from labelled documents. Its trie is
intersected with Levenshtein automata, so one walk over a word finds every
term it starts with, misspelled by one edit or not. Harmless words may start
like a term by chance, so a document is judged by how much more often than
that it hits the lexicon, with separate evidence for exact and misspelled
hits and for hits inside and outside quotation marks.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.session import checkpoint_root

#: Words may hold digits and the signs that stand in for letters, as in "m0ron" or "id!ot".
WORD = re.compile(r"[^\W_]+(?:[$@!*]+[^\W_]+)*")
#: Quotation marks; not the apostrophe inside a word.
MARK = re.compile(r"[\"“”„«»‹›‘]|(?<!\w)['’]|['’](?!\w)")
STEM_LENGTHS = range(3, 11)
#: A beginning of a word may be misspelled by one edit if it is at least this long. Terms from
#: ``FUZZY_WORD`` letters on may be misspelled too, but then have to be the whole word; with still
#: fewer letters an edit would turn a term into half the short words there are.
FUZZY_LENGTH = 6
FUZZY_WORD = 4
#: A term's hits must be this many times as frequent in toxic documents as in clean ones.
LEAST_RATIO = 8
#: How much of a term's evidence counts for a kind of hit never seen in training: (misspelled, quoted).
UNSEEN = {(0, False): 1.0, (0, True): 0.3, (1, False): 0.5, (1, True): 0.1}
THRESHOLD = 0.3
_CACHED_WORDS = 500_000


class FuzzyTrie:
    """Levenshtein automata (at most one edit, never of the first letter) intersected with a trie of terms.

    States are sets of (trie node, edits spent), made when first reached.
    """

    def __init__(self, terms: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.fuzzy: list[bool] = [False]  # a term that may be misspelled lies below this node
        for term in terms:
            node = 0
            for letter in term:
                self.fuzzy[node] |= len(term) >= FUZZY_WORD
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.term.append(None)
                    self.fuzzy.append(False)
                node = self.next[node][letter]
            self.term[node] = term
            self.fuzzy[node] |= len(term) >= FUZZY_WORD
        self.states: dict[frozenset, int] = {}
        self.nodes: list[frozenset] = []
        self.hits: list[tuple[tuple[str, int], ...]] = []
        self.ends: list[tuple[str, ...]] = []  # short terms that the word, if it ends here, misspells
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, nodes: set[tuple[int, int]]) -> int:
        for node, spent in list(nodes):  # a letter of the term is missing in the word
            if spent == 0 and node:
                nodes.update((child, 1) for child in self.next[node].values() if self.fuzzy[child])
        key = frozenset(nodes)
        if key not in self.states:
            self.states[key] = len(self.nodes)
            self.nodes.append(key)
            self.moves.append({})
            self.hits.append(tuple((self.term[n], e) for n, e in key if self.term[n]
                                   and (e == 0 or len(self.term[n]) >= FUZZY_LENGTH)))
            self.ends.append(tuple(self.term[n] for n, e in key if self.term[n] and e
                                   and FUZZY_WORD <= len(self.term[n]) < FUZZY_LENGTH))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reached: set[tuple[int, int]] = set()
        for node, spent in self.nodes[state]:
            if letter in self.next[node]:
                reached.add((self.next[node][letter], spent))
            if spent == 0 and node and self.fuzzy[node]:
                reached.add((node, 1))  # an extra letter in the word
                reached.update((child, 1) for child in self.next[node].values() if self.fuzzy[child])  # a wrong one
        self.moves[state][letter] = found = self._state(reached) if reached else -1
        return found

    def find(self, word: str) -> dict[str, int]:
        """Terms that ``word`` starts with, or short ones that it misspells, and the edits needed."""
        found: dict[str, int] = {}
        state = self.start
        for letter in word:
            state = self.moves[state].get(letter) if letter in self.moves[state] else self._move(state, letter)
            if state < 0:
                break
            for term, spent in self.hits[state]:
                found[term] = min(spent, found.get(term, 1))
        else:
            for term in self.ends[state]:
                found.setdefault(term, 1)
        return found


def opens(text: str, at: int) -> bool:
    """Whether the quotation mark at ``at`` opens a quotation: by the spaces around it, else by its shape."""
    before, after = text[at - 1:at].strip(" \t\r\n([{"), text[at + 1:at + 2].strip(" \t\r\n.,;:!?)]}")
    return not before if bool(before) != bool(after) else text[at] in "“„«‹‘"


def is_quoted(text: str, start: int, end: int, window: int) -> bool:
    """Whether the nearest mark before a word opens a quotation and the nearest one after it closes one."""
    before = [m.start() for m in MARK.finditer(text, max(0, start - window), start)]
    after = MARK.search(text, end, end + window)
    return bool(before and after) and opens(text, before[-1]) and not opens(text, after.start())


class HitFinder:
    """Finds lexicon hits in whole texts; remembers words it has seen."""

    def __init__(self, terms: list[str], window: int):
        self.trie = FuzzyTrie(terms)
        self.window = window
        self.seen: dict[str, dict[str, int]] = {}

    def _best(self, word: str) -> tuple[str, int] | None:
        """The term that a word hits, with the edits needed: the closest, then the longest."""
        if word not in self.seen:
            if len(self.seen) >= _CACHED_WORDS:
                self.seen.clear()
            found = self.trie.find(word)
            self.seen[word] = min(found.items(), key=lambda h: (h[1], -len(h[0]), h[0])) if found else None
        return self.seen[word]

    def hits(self, text: str | None) -> tuple[int, Counter]:
        """Number of words, and how often each (term, edits, quoted) occurs.

        Quoted: the word stands in a quotation that opens and closes within the window.
        """
        lowered = (text or "").lower()
        words = WORD.findall(lowered)
        found: Counter = Counter()
        if {w for w in set(words) if self._best(w)}:
            for m in WORD.finditer(lowered):
                if hit := self._best(m[0]):
                    found[(*hit, is_quoted(lowered, m.start(), m.end(), self.window))] += 1
        return len(words), found


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of each kind of hit, of a word that hits nothing, and of any document."""

    evidence: dict[tuple[str, int, bool], float]
    per_word: float
    before: float
    terms: tuple[str, ...]
    window: int

    def judge(self, words: int, hits: Counter) -> float:
        total = self.before + self.per_word * words
        for (term, edits, quoted), n in hits.items():
            exact = self.evidence.get((term, 0, False), 0.0)
            total += n * self.evidence.get((term, edits, quoted), UNSEEN[edits, quoted] * exact)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))

    def score(self, text: Column) -> Column:
        """Likelihood, 0 to 1, that each text is toxic; NULL and empty texts get that of any document."""
        finder = HitFinder(list(self.terms), self.window)

        def each(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                yield pd.Series([self.judge(*finder.hits(t)) for t in batch], dtype="float64")

        each.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(each, "double")(text)


def stems(text: str) -> Counter:
    """How often each word beginning that may become a term occurs in a text."""
    counts: Counter = Counter()
    for word, n in Counter(filter(str.isalpha, WORD.findall(text.lower()))).items():
        for length in STEM_LENGTHS:
            if len(word) < length:
                break
            counts[word[:length]] += n
    return counts


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per partition: occurrences of each stem by label, and toxic documents with it; under "" the totals."""
    seen = {1: Counter(), 0: Counter()}
    documents: Counter = Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            own = stems(text)
            own[""] = len(WORD.findall(text))
            seen[int(label == 1)].update(own)
            documents.update(own.keys() if label == 1 else [])
    names = list(seen[1].keys() | seen[0].keys())
    yield pd.DataFrame({"stem": names, "toxic": [seen[1][s] for s in names], "clean": [seen[0][s] for s in names],
                        "documents": [documents[s] for s in names]})


def choose_terms(held: list[set[str]], weight: dict[str, float], least: int, cover: int) -> list[str]:
    """Greedy cover: stems that tell most about toxic documents not yet covered ``cover`` times.

    Of equals, the longest. Copies of one document thus add no more than a
    few of its words. What a stem tells only falls as others are chosen, so
    a stem is looked at again only when it is next in line.
    """
    left = [cover] * len(held)
    where: dict[str, list[int]] = {}
    for i, own in enumerate(held):
        for stem in own:
            where.setdefault(stem, []).append(i)
    queue = [(-len(docs) * weight[stem], -len(stem), stem) for stem, docs in where.items()]
    heapify(queue)
    chosen: list[str] = []
    while queue:
        worth, length, stem = heappop(queue)
        gain = sum(left[i] > 0 for i in where[stem])
        if gain < least or any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            continue
        if -gain * weight[stem] > worth:
            heappush(queue, (-gain * weight[stem], length, stem))
            continue
        chosen.append(stem)
        for i in where[stem]:
            left[i] -= 1
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", max_labelled: int = 20_000,
                 least_docs: int = 2, cover: int = 2, window: int = 40) -> ToxicityModel:
    """Learn a lexicon from ``labels`` (doc_id, toxic 0/1) of ``docs``.

    At most about ``max_labelled`` labelled documents are used, chosen by a
    hash of their id; NULL ids and labels are ignored, of contradicting
    labels the toxic one counts, and copies of a text count once. Without
    toxic or without clean examples the lexicon is empty and every score near 0.
    """
    checkpoint_root(docs.sparkSession)
    known = (labels.select("doc_id", "toxic").filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = (docs.select("doc_id", F.col(text_col).alias("text")).filter("text IS NOT NULL")
                .join(F.broadcast(sample), "doc_id")  # at most about max_labelled short rows
                .dropDuplicates(["text"]).select("text", "toxic").checkpoint())
    counted = (examples.mapInPandas(_count_stems, "stem string, toxic long, clean long, documents long")
               .groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "documents")]).checkpoint())
    totals = counted.filter("stem = ''").first()
    if not totals or not totals.toxic or not totals.clean:
        return ToxicityModel({}, 0.0, -10.0, (), window)
    weight = F.log((F.col("toxic") / totals.toxic) / ((F.col("clean") + 0.5) / totals.clean))
    telling = {r.stem: r.weight for r in counted.filter(f"stem <> '' AND documents >= {int(least_docs)}")
               .select("stem", "documents", weight.alias("weight")).filter(F.col("weight") >= math.log(LEAST_RATIO))
               .collect()}  # words that documents of the sample share

    def hold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"held": [sorted(stems(t).keys() & telling) for t in batch["text"]]})

    held = examples.filter("toxic = 1").mapInPandas(hold, "held array<string>").collect()
    terms = choose_terms([set(r.held) for r in held], telling, least_docs, cover)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = HitFinder(terms, window)
        for batch in batches:
            found = [(*kind, int(label == 1), n) for t, label in zip(batch["text"], batch["toxic"])
                     for kind, n in finder.hits(t)[1].items()]
            yield pd.DataFrame(found, columns=["term", "edits", "quoted", "toxic", "n"])

    seen = (examples.mapInPandas(count, "term string, edits int, quoted boolean, toxic int, n long")
            .groupBy("term", "edits", "quoted")
            .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))
            .collect())
    evidence = {(r.term, r.edits, r.quoted): math.log((r.toxic + 0.5) / totals.toxic)
                - math.log((r.clean + 0.5) / totals.clean) for r in seen}
    hit = [min(0.5, sum(getattr(r, label) for r in seen) / getattr(totals, label)) for label in ("toxic", "clean")]
    shares = examples.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    before = math.log((shares.toxic + 1) / (shares.n - shares.toxic + 1))
    return ToxicityModel(evidence, math.log1p(-hit[0]) - math.log1p(-hit[1]), before, tuple(terms), window)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
