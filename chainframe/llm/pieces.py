"""SentencePiece encoding and decoding with exact N-best segmentations of the piece lattice."""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chainframe.llm.text import bound_batches

_WORD = re.compile(r" *[^ \n]+| +|\n")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_CHARS_AT_ONCE = 4_000_000
_CHARS_SEARCHED = 200_000
_LONG_PART = 64
_CODES = 0x110000

ENCODED = ("ids array<int>, score double, alternatives array<struct<score: double, "
           "edits: array<struct<at: int, replaced: int, ids: array<int>>>>>")


def load_pieces(path: str) -> list[tuple[bytes, float]]:
    """Bytes and log-probability of every id of a SentencePiece model; control pieces have no bytes.

    A model of merge ranks instead of log-probabilities gets those of Zipf's
    law over its ranks.  The file is read where the job starts, not on executors.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    usual = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = min(model.get_score(i) for i in usual) < -1000
    total = math.log(sum(1 / (k + 1) for k in range(size)))
    rank = {i: k for k, i in enumerate(sorted(usual, key=lambda i: (-model.get_score(i), i)))}
    out = []
    for i in range(size):
        if model.is_byte(i):
            out.append((bytes.fromhex(_BYTE.fullmatch(model.id_to_piece(i))[1]), -math.inf))
        elif i in rank:
            score = -math.log(rank[i] + 1) - total if ranked else model.get_score(i)
            out.append((model.id_to_piece(i).replace("▁", " ").encode(), score))
        else:
            out.append((b"", -math.inf))
    return out


class Words(NamedTuple):
    """Best segmentations of distinct words with their spaces, each word cut into parts that no piece can cross.

    ``score`` and the smallest ``loss`` of any change are per word, ``part_loss`` is per part.  Word ``w`` has the ids
    from ``first_id[w]`` and the parts from ``first_part[w]`` on, part ``p`` the ids from ``part_id[p]`` and the
    characters of ``text`` from ``part_at[p]`` on.
    """

    text: str
    ids: np.ndarray
    score: np.ndarray
    loss: np.ndarray
    part_loss: np.ndarray
    first_id: np.ndarray
    first_part: np.ndarray
    part_id: np.ndarray
    part_at: np.ndarray


class Lattice:
    """Segmentations of texts into pieces; characters outside the vocabulary become byte pieces."""

    def __init__(self, pieces: list[tuple[bytes, float]], best: int):
        self.best = best
        self.ids = {b.decode(): (i, s) for i, (b, s) in enumerate(pieces) if s > -math.inf}
        self.bytes = {b[0]: i for i, (b, s) in enumerate(pieces) if b and s == -math.inf}
        self.byte_score = min(s for _, s in self.ids.values()) - 10
        self.longest = max(map(len, self.ids))
        # Every beginning of a piece, with the piece's id and score where it is one itself.
        self.starts = {p[:k]: None for p in self.ids for k in range(1, len(p))} | self.ids
        self._build_trie()
        self.changes = lru_cache(10_000)(self._changes)

    def _build_trie(self) -> None:
        """The beginnings of pieces as numbered nodes; a step is found by its node and next character in ``steps``."""
        nodes = {"": 0} | {start: k + 1 for k, start in enumerate(self.starts)}
        steps = np.array([nodes[s[:-1]] * _CODES + ord(s[-1]) for s in self.starts], np.int64)
        order = np.argsort(steps)
        self.steps, self.step_node = steps[order], (order + 1).astype(np.int32)
        self.node_id = np.array([-1] + [found[0] if found else -1 for found in self.starts.values()], np.int32)
        self.node_score = np.array([0.0] + [found[1] if found else 0.0 for found in self.starts.values()])
        self.pairs = np.array(sorted({ord(p[k]) * _CODES + ord(p[k + 1]) for p in self.ids for k in range(len(p) - 1)}), np.int64)

    def n_best(self, text: str) -> list[tuple[float, list[int]]]:
        """The ``best`` highest-scoring segmentations, best first.

        The forward Viterbi scores are the exact cost of what is left in a
        backward search, so A* pops whole segmentations in order of score.
        """
        n = len(text)
        reach, edges = [0.0] + [-math.inf] * n, [[] for _ in range(n + 1)]
        for at in range(n):
            for end in range(at + 1, min(n, at + self.longest) + 1):
                found = self.ids.get(text[at:end])
                if found:
                    edges[end].append((at, found[1], found[0]))
                    reach[end] = max(reach[end], reach[at] + found[1])
            if text[at] not in self.ids:
                raw = text[at].encode("utf-8", "replace")
                score = self.byte_score * len(raw)
                edges[at + 1].append((at, score, tuple(self.bytes[b] for b in raw)))
                reach[at + 1] = max(reach[at + 1], reach[at] + score)
        queue, order, popped, out = [(-reach[n], n, 0, 0.0, None)], 0, [0] * (n + 1), []
        while queue and len(out) < self.best:
            _, at, _, done, path = heapq.heappop(queue)
            if popped[at] == self.best:
                continue
            popped[at] += 1
            if at == 0:
                ids = []
                while path:
                    piece, path = path
                    ids.extend(piece if isinstance(piece, tuple) else (piece,))
                out.append((done, ids))
                continue
            for start, score, piece in edges[at]:
                order += 1
                heapq.heappush(queue, (-(done + score + reach[start]), start, order, done + score, (piece, path)))
        return out

    def viterbi(self, text: str) -> tuple[list[int], float, float]:
        """Ids and score of the best segmentation, and how much the next-best one loses."""
        n, starts = len(text), self.starts
        first, second, back = [0.0] + [-math.inf] * n, [-math.inf] * (n + 1), [None] * (n + 1)
        for at in range(n):
            here, next_here, end = first[at], second[at], at + 1
            if text[at] not in self.ids:
                raw = text[at].encode("utf-8", "replace")
                value = here + self.byte_score * len(raw)
                if value > first[end]:
                    second[end] = max(first[end], next_here + value - here)
                    first[end], back[end] = value, (at, tuple(self.bytes[b] for b in raw))
                elif value > second[end]:
                    second[end] = value
            while end <= n and (part := text[at:end]) in starts:
                if found := starts[part]:
                    piece, score = found
                    value = here + score
                    if value > first[end]:
                        other = next_here + score
                        second[end] = first[end] if first[end] > other else other
                        first[end], back[end] = value, (at, piece)
                    elif value > second[end]:
                        second[end] = value
                end += 1
        ids, at = [], n
        while at:
            at, piece = back[at]
            ids.extend(reversed(piece) if isinstance(piece, tuple) else (piece,))
        return ids[::-1], first[n], first[n] - second[n]

    def _edges(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, id and score of every piece that begins in ``chars`` and stays before its start's end.

        A character that is no piece itself has the id -1 and the score of its bytes.
        """
        at, node, length, out = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.int64), 0, []
        while len(at):
            found, k = _among(self.steps, node * _CODES + chars[at + length])
            node, length = np.where(found, self.step_node[k], 0).astype(np.int64), length + 1
            piece, score = self.node_id[node], self.node_score[node]
            if length == 1:
                score = np.where(piece < 0, self.byte_score * _utf8_length(chars), score)
            whole = (piece >= 0) | (length == 1)
            out.append((at[whole], np.full(whole.sum(), length, np.int32), piece[whole], score[whole]))
            more = found & (at + length < ends)
            at, node, ends = at[more], node[more], ends[more]
        return tuple(map(np.concatenate, zip(*out)))

    def segment(self, words: list[str]) -> Words:
        """The best segmentations of all ``words``."""
        blocks = [self._segment(block) for block in text_groups(words, _CHARS_SEARCHED)]
        ids, score, loss, part_loss, *counts = map(np.concatenate, zip(*blocks))
        first_part, part_id, part_at = (np.append(0, np.cumsum(n)) for n in counts)
        return Words("".join(words), ids, score, loss, part_loss, part_id[first_part], first_part, part_id, part_at)

    def _segment(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Ids, score and loss of words and loss of parts, then the parts of each word, and the ids and characters of each part.

        All parts are searched together: first all first characters, then all second ones.
        """
        joined = "".join(words)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
        word_start = np.cumsum([0, *map(len, words)])
        opens = np.append(True, ~_among(self.pairs, chars[:-1] * _CODES + chars[1:])[0])
        opens[word_start[:-1]] = True
        starts, part = np.flatnonzero(opens), np.cumsum(opens) - 1
        ends = np.append(starts[1:], len(chars))
        long = ends - starts > _LONG_PART

        at, length, piece, score = self._edges(chars, ends[part])
        step = np.where(long[part[at]], _LONG_PART, at - starts[part[at]]).astype(np.uint8)
        order = np.argsort(step, kind="stable")
        bounds = np.searchsorted(step[order], np.arange(_LONG_PART + 1))
        at, length, piece, score = (column[order[:bounds[-1]]] for column in (at, length, piece, score))
        # A part of n characters has n + 1 places around them, so the place of a character is its position plus its part.
        source, begin, end = at + part[at], starts + np.arange(len(starts)), ends + np.arange(len(starts))
        first, second = np.full((2, len(chars) + len(starts)), -np.inf)
        back = np.zeros(len(first), np.int64)
        first[begin] = 0.0
        for a, b in zip(bounds, bounds[1:]):
            here, target = source[a:b], source[a:b] + length[a:b]
            value, old = first[here] + score[a:b], first[target]
            better = value > old
            second[target] = np.where(better, np.maximum(old, second[here] + score[a:b]), np.maximum(second[target], value))
            first[target] = np.where(better, value, old)
            back[target[better]] = a + np.flatnonzero(better)

        chosen, place, stop = [], end[~long], begin[~long]
        while len(place):
            chosen.append(back[place])
            place = source[chosen[-1]]
            place, stop = place[place > stop], stop[place > stop]
        chosen = np.concatenate([np.empty(0, np.int64), *chosen])
        chosen = chosen[np.argsort(at[chosen])]
        ids, places = piece[chosen], at[chosen]
        raw = np.where(ids < 0, _utf8_length(chars[places]), 1)
        spelled = chars[places[ids < 0]].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids, places = np.repeat(ids, raw), np.repeat(places, raw)
        ids[ids < 0] = [self.bytes[b] for b in spelled]

        first[end[long]] = 0.0
        total, loss, later = first[end], first[end] - second[end], [(ids, places)]
        for p in np.flatnonzero(long):
            best, total[p], loss[p] = self.viterbi(joined[starts[p]:ends[p]])
            later.append((best, np.full(len(best), starts[p])))
        if len(later) > 1:
            ids, places = map(np.concatenate, zip(*later))
            order = np.argsort(places, kind="stable")
            ids, places = ids[order], places[order]
        first_part = np.searchsorted(starts, word_start)
        word = np.repeat(np.arange(len(words)), np.diff(first_part))
        return (ids.astype(np.int32), np.bincount(word, total), np.minimum.reduceat(loss, first_part[:-1]), loss,
                np.diff(first_part), np.bincount(part[places], minlength=len(starts)), ends - starts)

    def _changes(self, part: str) -> tuple[int, float, list[tuple[float, list[int]]]]:
        """Number of ids and score of a part's best segmentation, and its ``best`` segmentations, that one first."""
        ids, top, _ = self.viterbi(part)
        return len(ids), top, [(top, ids), *[f for f in self.n_best(part) if f[1] != ids]]

    def encode(self, text: str | None) -> tuple[np.ndarray, float, list[dict]]:
        """Ids and score of the best segmentation, and the next-best ones; equal scores go by position."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, float, list[dict]]]:
        """As :meth:`encode` for many texts, whose distinct words are searched together."""
        number = defaultdict()
        number.default_factory = number.__len__
        rows = [np.fromiter(map(number.__getitem__, _WORD.findall(text or "")), np.int64) for text in texts]
        words = self.segment(list(number)) if number else None
        for row in rows:
            yield self._encoded(words, row) if len(row) else (np.empty(0, np.int32), 0.0, [])

    def _encoded(self, words: Words, row: np.ndarray) -> tuple[np.ndarray, float, list[dict]]:
        sizes = words.first_id[row + 1] - words.first_id[row]
        before = np.cumsum(sizes) - sizes
        ids = words.ids[np.arange(sizes.sum()) + np.repeat(words.first_id[row] - before, sizes)]
        total, losses, choices = sum(words.score[row].tolist()), words.loss[row], []
        # Any segmentation among the best changes only parts with the smallest loss.
        for _ in range(self.best - 1):
            k = losses.argmin()
            if losses[k] == math.inf:
                break
            losses[k], word = math.inf, row[k]
            choices += [(float(words.part_loss[p]), int(before[k] + words.part_id[p] - words.first_id[word]),
                         words.text[words.part_at[p]:words.part_at[p + 1]])
                        for p in range(words.first_part[word], words.first_part[word + 1]) if words.part_loss[p] < math.inf]
        tops = [(0.0, [])]
        for _, at, part in heapq.nsmallest(self.best - 1, choices):
            replaced, top, found = self.changes(part)
            tops = heapq.nsmallest(self.best, [
                (loss + top - score, edits + ([(at, replaced, piece)] if k else []))
                for loss, edits in tops for k, (score, piece) in enumerate(found)], key=lambda t: t[0])
        return ids, total, [{"score": total - loss, "edits": [{"at": a, "replaced": r, "ids": p} for a, r, p in edits]}
                            for loss, edits in tops if edits]


def _among(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether ``ordered`` holds each of ``values``, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    k = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[k] == values, k


def _utf8_length(chars: np.ndarray) -> np.ndarray:
    return 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)


def text_groups(texts: Iterable[str | None], chars: int) -> Iterator[list[str | None]]:
    """``texts`` in order, in groups that end once they hold ``chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_pieces(docs: DataFrame, pieces: list[tuple[bytes, float]], best: int = 3) -> Column:
    """Struct column ``ids, score, alternatives`` for the ``text`` of ``docs``.

    ``alternatives`` are the next-best segmentations of the whole text, each as
    the parts in which it differs.  Null and empty texts have no ids.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf(ENCODED)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(shared.value, best)
        for group in text_groups((text for texts in batches for text in texts), _CHARS_AT_ONCE):
            yield pd.DataFrame(lattice.encode_all(group), columns=["ids", "score", "alternatives"])

    return encode("text")


def decode_pieces(spark: SparkSession, ids: Column, pieces: list[tuple[bytes, float]]) -> Column:
    """The text that ``ids`` stand for."""
    shared = spark.sparkContext.broadcast([b for b, _ in pieces])

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spelled = shared.value
        for batch in batches:
            yield pd.Series([b"".join(map(spelled.__getitem__, row.tolist())).decode() for row in batch], dtype=object)

    return decode(ids)
