"""Finding personal data: fixed formats first, then whatever stands in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their
format. They seed a graph of contexts and instances: a context (the word
before, or a key such as "user=" inside the token) is trusted as far as the
instances seen in it are, and an unknown identifier as far as its best
context is. Every other token after a context counts against it, so common
words are not trusted. After some rounds, identifiers in trusted contexts are
personal data too, whatever their format; tokens that look like plain words
are, if they hardly ever stand anywhere else.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone", "identifier")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A token with a digit; every token is tried at its start only, so long tokens cost no more than short ones.
_TOKEN = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_ANY_TOKEN = re.compile(r"\S++")
#: Tokens that are never part of a known format.
_PLAIN = re.compile(r"[^\W\d_][^\d@]*+")
_DIGIT = re.compile("[0-9]")
_EDGES = ".,;:!?()[]{}<>\"'`"
_KEY = re.compile(r"[^\W\d][\w.-]{0,40}[=:](?=\S)")
_CONTEXT_CHARS = 64
LEAST_TOKEN = 6
_FILTER_BITS = 1 << 26
_PAGE_BITS = 1 << 15
_CACHED_TOKENS = 300_000
_TALLIED_TOKENS = 1_000_000
SPANS = "array<struct<start:int,rank:int,end:int>>"


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of everything that has a known format, in order.

    Leftmost matches that do not overlap within a kind; a match that fails
    its check (number range, digit count, checksum) is dropped, not retried.
    """
    spans = []
    last = 0
    for m in _DOMAIN.finditer(text):  # from the "@" backwards, so that long words are read once
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, 0, m.end()))
            last = m.end()
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _name(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _as_context(token: str) -> list[str]:
    """What a token is called as the context of the next one; "user:" also counts as "user"."""
    word = token.strip(_EDGES).lower()
    return [word, word + ":"] if word and token.endswith(":") else [word] if word else []


def _contexts(text: str, start: int) -> list[int]:
    before = text[max(0, start - _CONTEXT_CHARS):start].split()
    key = _KEY.match(text, start)
    return [_name(c) for c in [*(_as_context(before[-1]) if before else []), *([key[0].lower()] if key else [])]]


def _tokens(text: str, spans: list[tuple[int, int, int]], pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """(start, end) of the tokens outside ``spans``, without punctuation at their edges."""
    taken, reach = iter(spans), (0, 0, 0)
    for m in pattern.finditer(text):
        token = m[0].rstrip(_EDGES)
        start = m.start() + len(token) - len(token.lstrip(_EDGES))
        end = m.start() + len(token)
        while reach and reach[2] <= start:
            reach = next(taken, None)
        if start < end and not (reach and reach[0] < end):
            yield start, end


def _scan(text: str | None) -> tuple[list, list]:
    """Base spans, and all seeds and tokens with digits as (start, end, hash, is a seed, contexts)."""
    text = text or ""
    spans = base_spans(text)
    seen = [(s, e, _name(text[s:e]), True, _contexts(text, s)) for s, _, e in spans]
    if _DIGIT.search(text):
        seen += [(s, e, _name(text[s:e]), False, _contexts(text, s))
                 for s, e in _tokens(text, spans, _TOKEN) if e - s >= LEAST_TOKEN]
    return spans, seen


def _scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [_scan(t) for t in batch["text"]]
        yield batch[["id", "text_key"]].assign(base=[f[0] for f in found], seen=[f[1] for f in found])


class NameFilter:
    """A set of hashes as a bitmap of at most 8 MB. It may also hold others, so what it lets through is joined again."""

    def __init__(self, names: DataFrame):
        place = F.pmod(F.col(names.columns[0]), F.lit(_FILTER_BITS)) + 1
        pages = (names.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("page"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
        self.pages = {r.page - 1: bytes(r.bits) for r in pages}

    def __contains__(self, name: int) -> bool:
        page, bit = divmod(name % _FILTER_BITS, _PAGE_BITS)
        return page in self.pages and bool(self.pages[page][bit >> 3] >> (bit & 7) & 1)


class _Numbers(dict):
    """Each token's word as a number, or -1 if it is none."""

    def __init__(self, word_of):
        super().__init__()
        self.word_of, self.words = word_of, {}

    def __missing__(self, token: str) -> int:
        word = self.word_of(token)
        self[token] = number = -1 if word is None else self.words.setdefault(word, len(self.words))
        return number


def _count_followers(wanted: NameFilter):
    """Per slice of the texts: how many different plain words follow each wanted context."""

    def context_of(token: str) -> int | None:
        name = _name(token.strip(_EDGES).lower())
        return name if name in wanted else None

    def flush(parts: list[np.ndarray], contexts: _Numbers) -> pd.DataFrame:
        pairs = np.unique(np.concatenate([*parts, np.empty(0, np.int64)]))
        return pd.DataFrame({"context": np.array(list(contexts.words), np.int64),
                             "followers": np.bincount(pairs >> 32, minlength=len(contexts.words)).astype(np.int64)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def start() -> tuple[list, _Numbers, _Numbers]:
            return [], _Numbers(context_of), _Numbers(lambda t: t.strip(_EDGES).lower() if _PLAIN.fullmatch(t) else None)

        parts, contexts, words = start()
        size = 0
        for batch in batches:
            for text in batch["text"]:
                tokens = (text or "").split()
                before = np.fromiter(map(contexts.__getitem__, tokens[:-1]), np.int64)
                led = np.flatnonzero(before >= 0)
                after = np.array([words[tokens[i + 1]] for i in led.tolist()], np.int64)
                parts.append((before[led] << 32 | after)[after >= 0])
                size += len(tokens)
                if size >= _TALLIED_TOKENS:
                    yield flush(parts, contexts)
                    parts, contexts, words = start()
                    size = 0
        yield flush(parts, contexts)

    return count


def _find_others(wanted: NameFilter):
    """All tokens in wanted contexts that :func:`_scan` leaves out; ``word`` is NULL for mere symbols."""

    class Leads(dict):
        def __missing__(self, token: str) -> bool:
            key = _KEY.match(token.lstrip(_EDGES)) if "=" in token or ":" in token else None
            names = [*_as_context(token[1 - _CONTEXT_CHARS:]), *([key[0].lower()] if key else [])]
            self[token] = found = any(_name(n) in wanted for n in names)
            return found

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leads = Leads()
        for batch in batches:
            rows = []
            for own, key, text in zip(batch["id"], batch["text_key"], batch["text"]):
                if not text or not any(map(leads.__getitem__, text.split())):
                    continue
                for start, end in _tokens(text, base_spans(text), _ANY_TOKEN):
                    if end - start >= LEAST_TOKEN and _DIGIT.search(text, start, end):
                        continue
                    if contexts := [c for c in _contexts(text, start) if c in wanted]:
                        token = text[start:end]
                        word = _name(token.lower()) if any(map(str.isalnum, token)) else None
                        rows.append((own, key, start, end, _name(token), word, contexts))
                if len(leads) > _CACHED_TOKENS:
                    leads.clear()
            yield pd.DataFrame(rows, columns=["id", "text_key", "start", "end", "instance", "word", "contexts"], dtype="object")

    return find


def _count_words(wanted: NameFilter):
    """How often each wanted word occurs."""

    def word_of(token: str) -> int | None:
        name = _name(token.strip(_EDGES).lower())
        return name if name in wanted else None

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = _Numbers(word_of)
        for batch in batches:
            total = np.zeros(0, np.int64)
            for text in batch["text"]:
                found = np.fromiter(map(numbers.__getitem__, (text or "").split()), np.int64)
                more = np.bincount(found[found >= 0], minlength=len(total))
                more[:len(total)] += total
                total = more
            words = np.array(list(numbers.words), np.int64)[:len(total)]
            yield pd.DataFrame({"word": words, "n": total.astype(np.int64)})
            if len(numbers) > _CACHED_TOKENS:
                numbers = _Numbers(word_of)

    return count


def promising_contexts(edges: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``context, identifiers`` of those that could be trusted if all their identifiers were.

    Plain words that follow a context are counted per slice of the texts; the
    largest count is a lower bound of all, which rules out common words
    before their followers are looked at one by one.
    """
    enough = (edges.groupBy("context").agg(F.count(F.lit(1)).alias("identifiers"))
              .filter(F.col("identifiers") / (F.col("identifiers") + 2) >= least).checkpoint())
    followers = (texts.select("text").mapInPandas(_count_followers(NameFilter(enough)), "context long, followers long")
                 .groupBy("context").agg(F.max("followers").alias("followers")))
    return (enough.join(followers, "context", "left")
            .filter(F.col("identifiers") / (F.col("identifiers") + F.coalesce("followers", F.lit(0)) + 2) >= least)
            .select("context", "identifiers").checkpoint())


def score_graph(edges: DataFrame, sizes: DataFrame, rounds: int = 4) -> tuple[DataFrame, DataFrame]:
    """``instance, trust, known`` and ``context, context_trust`` of the graph of ``context, instance, seed``.

    A context's trust is the mean trust of its distinct instances, of which
    ``sizes`` (context, size) has the number, counted as if it had two more
    that nobody trusts; an instance has the trust of its best context, a seed
    always 1.
    """
    edges = edges.join(sizes, "context").checkpoint()
    trust = edges.withColumn("trust", F.col("seed").cast("double"))

    def contexts() -> DataFrame:
        return trust.groupBy("context").agg((F.sum("trust") / (F.max("size") + 2)).alias("context_trust"))

    for _ in range(rounds):
        best = (edges.join(contexts(), "context").groupBy("instance")
                .agg(F.when(F.max("seed"), 1.0).otherwise(F.max("context_trust")).alias("trust"),
                     F.max("seed").alias("known")).checkpoint())
        trust = edges.join(best, "instance")
    return best, contexts().checkpoint()


def trusted_words(others: DataFrame, contexts: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``id, text_key, start, end`` of the tokens in trusted contexts whose word has a mean trust of ``least`` over all texts.

    Each occurrence of a word has the trust of its best context, most have none.
    """
    places = (others.filter("word IS NOT NULL").withColumn("place", F.monotonically_increasing_id())
              .withColumn("context", F.explode("contexts")).join(contexts, "context")
              .groupBy("place", "id", "text_key", "start", "end", "word").agg(F.max("context_trust").alias("trust"))
              .checkpoint())
    sums = places.groupBy("word").agg(F.sum("trust").alias("total"), F.max("trust").alias("best")).filter(F.col("best") >= least)
    counts = (texts.select("text").mapInPandas(_count_words(NameFilter(sums.select("word"))), "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")))
    rare = sums.join(counts, "word").filter(F.col("total") / F.col("n") >= least).select("word")
    return places.filter(F.col("trust") >= least).join(rare, "word").select("id", "text_key", "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.6) -> DataFrame:
    """``<id_col>, text_key, base, learned``: spans of personal data in every text.

    ``base`` are spans of known formats, ``learned`` those found by context;
    each is an array of (start, rank, end) in code points with the rank of
    the kind in :data:`KINDS`. NULL texts count as empty. ``text_key`` is a
    hash of the text, which with the id tells rows apart; rows that repeat
    both give a row each. Other columns are ignored. Contexts and what stands
    in them need a trust of ``least``; contexts that cannot reach it lend none.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    row = (f"id {kind}, text_key long, base {SPANS}, "
           "seen array<struct<start:int,end:int,instance:long,seed:boolean,contexts:array<long>>>")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    scanned = texts.mapInPandas(_scan_batches, row).checkpoint()
    each = scanned.select("id", "text_key", F.inline("seen"))
    edges = (each.select(F.explode("contexts").alias("context"), "instance", "seed")
             .groupBy("context", "instance").agg(F.max("seed").alias("seed")).checkpoint())
    promising = promising_contexts(edges, texts, least)
    others = (texts.mapInPandas(_find_others(NameFilter(promising)), f"id {kind}, text_key long, start int, end int, "
                                "instance long, word long, contexts array<long>").checkpoint())
    against = (others.select(F.explode("contexts").alias("context"), "instance").distinct()
               .groupBy("context").agg(F.count(F.lit(1)).alias("others")))
    sizes = (promising.join(against, "context", "left")
             .select("context", "identifiers", (F.col("identifiers") + F.coalesce("others", F.lit(0))).alias("size"))
             .filter(F.col("identifiers") / (F.col("size") + 2) >= least).select("context", "size"))
    instances, contexts = score_graph(edges, sizes)
    trusted = instances.filter(~F.col("known") & (F.col("trust") >= least)).select("instance")
    places = (each.filter(~F.col("seed")).join(trusted, "instance").select("id", "text_key", "start", "end")
              .unionByName(trusted_words(others, contexts, texts, least)))
    rank = F.lit(KINDS.index("identifier")).alias("rank")
    learned = (places.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key"))
               .agg(F.sort_array(F.collect_set(F.struct("start", rank, "end"))).alias("learned")))
    return (scanned.join(learned, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select(F.col("id").alias(id_col), "text_key", "base",
                    F.coalesce("learned", F.array().cast(SPANS)).alias("learned")))


def mask(text: str | None, spans) -> str | None:
    """``text`` with each span replaced by its kind, such as [EMAIL]; overlapping spans become one."""
    if text is None or spans is None or not len(spans):
        return text
    parts, at = [], 0
    for start, rank, end in sorted((s["start"], s["rank"], s["end"]) for s in spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[rank].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` masked; all rows and columns stay."""
    found = (find_personal_data(docs, id_col, text_col)
             .select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), F.concat("base", "learned").alias("_spans"))
             .filter(F.size("_spans") > 0).dropDuplicates(["_id", "_key"]))

    def each(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in columns:
            yield pd.Series([mask(t, s) for t, s in zip(texts, spans)], dtype="object")

    each.__annotations__ = {"columns": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    joined = docs.join(found, docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["_key"]), "left")
    masked = F.pandas_udf(each, "string")(docs[text_col], F.col("_spans"))
    return joined.select(*[masked.alias(c) if c == text_col else docs[c] for c in docs.columns])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
