"""SentencePiece encoding and decoding over a lattice of pieces.

The substrings of a word that the piece table knows are the edges of its
lattice. Of all paths through it just one has no two neighbours that the
model's merges would have joined or cut otherwise, and it gives the same
tokens as the model's own encoder. Folding the edges from left to right finds
it in one pass, however long the word is. A task folds the different words of
a batch side by side, as arrays. Texts stay where they are: nothing is
shuffled or sent to the driver.
"""

from __future__ import annotations

import itertools
import os
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
# What a task remembers; these change its speed and memory, never a result.
_CACHED_PAIRS = 200_000
_JUDGED_PAIRS = 2**18
_CHARACTERS_TOGETHER = 200_000
#: With fewer words of some length than this, folding them one by one is faster.
_WORDS_ABREAST = 10
_NO_PIECE = -1
_NEVER = 2**40
_GAP = 2**31


class PieceModel:
    """The piece table of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            content = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        content.normalizer_spec.add_dummy_prefix = False
        self.content = content.SerializeToString()
        model = self.encoder()
        ids = range(model.get_piece_size())
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("the model needs byte fallback")
        self.first_byte = model.piece_to_id("<0x00>")
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in ids
                       if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))}
        self.ids = {piece: i for piece, (i, _) in self.pieces.items()}
        sizes: dict[str, set[int]] = {}
        for piece in self.pieces:
            sizes.setdefault(piece[-2:], {1}).add(len(piece))
        #: How long the pieces are that end in the same two characters.
        self.sizes = {end: tuple(sorted(found, reverse=True)) for end, found in sizes.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("no piece may reach over the start of a word")
        self.tables = PieceTables(self)

    def encoder(self) -> sentencepiece.SentencePieceProcessor:
        """The model's own encoder, without the space it puts before a text."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def merges(self, text: str) -> Iterator[list[str]]:
        """The parts of a short text before and after each merge: the best piece first, of equals the leftmost."""
        parts = list(text)
        while True:
            yield parts
            joined = [self.pieces.get(a + b, (0, -np.inf))[1] for a, b in zip(parts, parts[1:])]
            best = max(joined, default=-np.inf)
            if best == -np.inf:
                return
            at = joined.index(best)
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]

    def merged(self, text: str) -> list[str]:
        """A short text after all merges."""
        *_, parts = self.merges(text)
        return parts

    def surfaces(self) -> list[bytes]:
        """What each token id stands for; nothing for control tokens."""
        found = [b""] * self.encoder().get_piece_size()
        for piece, (i, _) in self.pieces.items():
            found[i] = piece.replace(SPACE, " ").encode()
        found[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]
        return found


class PieceTables:
    """The piece table as arrays, to fold the lattices of many words side by side."""

    def __init__(self, model: PieceModel):
        ids, count = model.ids, max(model.ids.values()) + 1
        scores = sorted({score for piece, (_, score) in model.pieces.items() if len(piece) > 1}, reverse=True)
        turns = {score: turn for turn, score in enumerate(scores)}
        #: When a piece is merged, and of what; single characters are there before all merges.
        self.turn = np.full(count, -1)
        self.left, self.right, self.size = np.zeros(count, int), np.zeros(count, int), np.ones(count + 1, int)
        #: Pieces made of later ones: their neighbours are judged by merging.
        self.late = np.zeros(count, bool)
        unmade, joined = set(), {}
        for piece in sorted(ids, key=len):
            i = ids[piece]
            self.size[i] = len(piece)
            if len(piece) > 1:
                self.turn[i] = turns[model.pieces[piece][1]]
                *_, halves, whole = [], *model.merges(piece)
                if len(whole) > 1:
                    unmade.add(piece)
                    continue
                self.left[i], self.right[i] = a, b = [ids[half] for half in halves]
                self.late[i] = self.late[a] or self.late[b] or max(self.turn[a], self.turn[b]) > self.turn[i]
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                if (a := ids.get(piece[:cut])) is not None and (b := ids.get(piece[cut:])) is not None:
                    joined[a << 32 | b] = self.turn[i]
        self.joined, self.joined_turn = pd.Index([*joined], dtype="int64"), np.array([*joined.values(), _NEVER])
        starts = sorted({piece[:n] for piece in ids for n in range(1, len(piece) + 1)})
        number = {start: n for n, start in enumerate(starts, 1)}
        #: Beginnings of pieces, each known by the number of the one a character shorter and its last character.
        self.steps = pd.Index([number.get(start[:-1], 0) << 32 | ord(start[-1]) for start in starts], dtype="int64")
        self.piece = np.array([_NO_PIECE if start in unmade else ids.get(start, _NO_PIECE) for start in starts])
        self.names = {i: piece for piece, i in ids.items()}
        self.model = model

    def judge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether neighbours come out of the merges as they are; nothing joins with _NO_PIECE.

        Takes back the later of the two last merges until single characters are
        left: none of the parts that met may have been joined before that merge.
        """
        good = np.ones(len(a), bool)
        at = np.flatnonzero(a != _NO_PIECE)
        a, b = a[at], b[at]
        late = self.late[a] | self.late[b]
        for i, *pair in zip(at[late], a[late], b[late]):
            names = [self.names[p] for p in pair]
            good[i] = self.model.merged("".join(names)) == names
        at, a, b = at[~late], a[~late], b[~late]
        until = np.full(len(at), _NEVER)
        while len(at):
            clash = self.joined_turn[self.joined.get_indexer(a << 32 | b)] < until
            good[at[clash]] = False
            first, second = self.turn[a], self.turn[b]
            until = np.maximum(first, second + 1)
            go = ~clash & (until > 0)
            back = first > second
            a, b = np.where(back, self.right[a], a)[go], np.where(back, b, self.left[b])[go]
            at, until = at[go], until[go]
        return good

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last character and id of each piece found in ``text``."""
        found, first, node, size = [], np.arange(len(text)), np.zeros(len(text), int), 0
        while len(first):
            node = self.steps.get_indexer(node << 32 | text[first + size])
            first, node = first[node >= 0], node[node >= 0]
            piece = self.piece[node]
            known = piece != _NO_PIECE
            found.append((first[known], first[known] + size, piece[known]))
            node, size = node + 1, size + 1
        return tuple(map(np.concatenate, zip(*found)))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class WordTokens:
    """Finds the tokens of words in their lattices and remembers which pieces may be neighbours.

    A word has the spaces before it; pieces never reach from one into the next.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.names = model.tables.names
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.judged = np.full(_JUDGED_PAIRS, 2**62)

    def _stay(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbours come out of the merges as they are."""
        names = [self.names[i] for i in pair if i != _NO_PIECE]
        if len(self.neighbours) >= _CACHED_PAIRS:
            self.neighbours.clear()
        self.neighbours[pair] = stay = self.model.merged("".join(names)) == names
        return stay

    def path(self, word: str) -> list[int]:
        """The one path through the lattice on which all neighbours stay: the last edge of each beginning of ``word``.

        A merge sees nothing but the two parts it joins, so a path is what the
        merges leave if each pair of neighbours is. Every beginning of the word
        has one such path. A character without a piece joins with nothing.
        """
        ids, sizes, known = self.model.ids, self.model.sizes, self.neighbours
        last = [_NO_PIECE]
        for end in range(1, len(word) + 1):
            edge = _NO_PIECE
            for size in sizes.get(word[end - 2:end], (1,)):
                if size <= end and (found := ids.get(word[end - size:end])) is not None:
                    pair = last[end - size], found
                    stay = known.get(pair)
                    if self._stay(pair) if stay is None else stay:
                        edge = found
                        break
            last.append(edge)
        return last

    def find(self, word: str) -> bytes:
        """Tokens of one word, from its own lattice."""
        last, tokens, end = self.path(word), [], len(word)
        while end:
            if last[end] == _NO_PIECE:
                tokens += [self.model.first_byte + b for b in reversed(word[end - 1].encode())]
                end -= 1
            else:
                tokens.append(last[end])
                end -= len(self.names[last[end]])
        return array("i", reversed(tokens)).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_batch(pa.array([text], pa.string())).values.to_numpy()

    def stay(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether neighbours come out of the merges as they are; judges only pairs it does not remember."""
        pair = (a << 32 | b) << 1
        slot = (a * 40503 + b * 2654435761 >> 8) % _JUDGED_PAIRS
        seen = self.judged[slot] ^ pair
        good, new = seen == 1, np.flatnonzero(seen & -2)
        good[new] = judged = self.model.tables.judge(a[new], b[new])
        self.judged[slot[new]] = pair[new] | judged
        return good

    def fold(self, words: list[str]) -> list[bytes]:
        """Tokens of each word, as bytes: all lattices are folded together, one character after the other."""
        tables = self.model.tables
        sizes = np.fromiter(map(len, words), int, len(words))
        gaps = (sizes + 1).cumsum() - 1  # one after each word, which no piece crosses
        text = np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(int)
        text[gaps] = _GAP
        first, end, piece = tables.edges(text)
        place = (np.arange(len(text)) - np.repeat(gaps - sizes, sizes + 1))[end]
        # Edges by the place in their word where they end. Of those that end together, one stays beside the path before it.
        order = np.argsort(place.astype(np.uint16) if sizes.max() < 2**16 else place, kind="stable")
        first, end, piece = first[order], end[order], piece[order]
        last = np.full(len(text), _NO_PIECE)
        for here in itertools.starmap(slice, itertools.pairwise([0, *np.bincount(place).cumsum()])):
            good = self.stay(last[first[here] - 1], piece[here])
            last[end[here][good]] = piece[here][good]

        # From the ends of the words back along their paths; a character without a piece gives its bytes.
        widths, at = np.zeros(len(text), int), gaps - 1
        while len(at):
            widths[at] = 1
            at = at - tables.size[last[at]]
            at = at[text[at] != _GAP]
        used = np.flatnonzero(widths)
        lone = used[last[used] == _NO_PIECE]
        spelled = text[lone].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        widths[lone] += (text[lone] > 0x7F).astype(int) + (text[lone] > 0x7FF) + (text[lone] > 0xFFFF)
        tokens = np.repeat(last[used], widths[used])
        tokens[tokens == _NO_PIECE] = self.model.first_byte + np.frombuffer(spelled, np.uint8).astype(int)
        data = tokens.astype(np.int32).tobytes()
        return [data[a:b] for a, b in itertools.pairwise([0, *(4 * widths.cumsum()[gaps]).tolist()])]

    def encode_batch(self, texts: pa.StringArray) -> pa.ListArray:
        """Tokens of each text; every different word of the batch is folded once."""
        texts = pc.replace_substring(texts.cast(pa.string()).fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        _, bounds, content = texts.buffers()
        bounds = np.frombuffer(bounds, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        blank = np.frombuffer(content or b"", np.uint8)[:bounds[-1]] == ord(" ")
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.append(np.flatnonzero(starts), bounds[-1]).astype(np.int32)
        if len(starts) == 1:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), content).dictionary_encode()
        different = pc.replace_substring(words.dictionary, " ", SPACE)
        part = np.cumsum(pc.utf8_length(different)) // _CHARACTERS_TOGETHER
        parts = itertools.pairwise([0, *np.flatnonzero(np.diff(part)) + 1, len(different)])
        tokens = [found for a, b in parts for found in self.encode_words(different[a:b].to_pylist())]
        ends = np.cumsum([0, *map(len, tokens)]) // 4
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(tokens), np.int32)))
        tokens = tokens.take(words.indices)
        return pa.ListArray.from_arrays(tokens.offsets.take(pa.array(np.searchsorted(starts, bounds))), tokens.values)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Tokens of each word: the few longest folded one by one, all others side by side."""
        longest = sorted(map(len, words))[-_WORDS_ABREAST] if len(words) >= _WORDS_ABREAST else 0
        others = [word for word in words if len(word) <= longest]
        found = dict(zip(others, self.fold(others))) if others else {}
        return [found[word] if word in found else self.find(word) for word in words]


def encode_texts(docs: DataFrame, model: PieceModel, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of every whole text in ``tokens_col``, without begin and end tokens.

    All rows and columns stay (a column named ``tokens_col`` is replaced);
    NULL and empty texts have no tokens.
    """

    def each(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordTokens(model)
        yield from map(words.encode_batch, columns)

    each.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(tokens_col, F.arrow_udf(each, "array<int>")(F.col(text_col)))


def decode_tokens(tokens: Column, model: PieceModel) -> Column:
    """The text that token ids stand for; NULL for NULL. Bytes that are no UTF-8 become U+FFFD."""
    surfaces = F.split(F.lit(",".join(surface.hex() for surface in model.surfaces())), ",")
    spelled = F.array_join(F.transform(tokens, lambda i: F.get(surfaces, i)), "")
    return F.make_valid_utf8(F.unhex(F.substring(spelled, 3, 2**31 - 1)).cast("string"))  # without the first space


cloudpickle.register_pickle_by_value(sys.modules[__name__])
