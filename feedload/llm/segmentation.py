"""Sampled SentencePiece segmentations: encoding texts into piece ids in several ways, and back.

A text has many segmentations into vocabulary pieces. For each text this draws k different ones
with probabilities given by the pieces' weights, without replacement, by the Gumbel-top-k rule:
the segmentations with the k largest perturbed log-probabilities. They are found by a best-first
search over the lattice of pieces. The set of all segmentations is held as a few subsets, each
"like a known one up to some point, then different"; a subset's largest perturbed value can be
drawn from its total probability alone, so only the subset with the largest is ever opened.

The lattice covers the words between spaces. It is built once per distinct word of a batch, in
numpy, and all words of all texts are then sampled together. All random numbers come from a key
of the row, so a text gets the same result in any batch, partition or retry.
"""

from __future__ import annotations

import math
import os
import random
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = 0x2581  # the visible space that starts a word in SentencePiece vocabularies
OWN_SPACE = 0x110000  # stands for that character when a text holds it itself
CHARS_AT_ONCE = 400_000
SLOTS = 1 << 18
NOTHING, BEGINNING = -1, -2
BASE = np.uint64(0x100000001B3)
STEP = np.uint64(0x9E3779B97F4A7C15)
SCHEMA = "doc_id long, sample int, pieces array<int>, log_prob double, log_inclusion double, restored boolean"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1, one per key."""
    return ((_mix(keys) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


class Vocabulary:
    """Pieces of a SentencePiece model with a log weight each, in a hash table for arrays.

    Unigram models store log-probabilities. BPE models store ranks; their weights follow the
    usual law for word frequencies, one over the rank. Characters without a piece are written
    as their UTF-8 bytes, by the model's byte pieces.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte = [i for i in ids if model.is_byte(i)]
        usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        usable = [i for i in usable if "▁" not in model.id_to_piece(i)[1:]]
        pieces, scores = [model.id_to_piece(i) for i in usable], np.array([model.get_score(i) for i in usable])
        if (scores == np.round(scores)).all():
            rank = np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log((rank + 2.0) * np.log(len(rank) + 2.0))
        self.byte_score = scores.min()
        self.longest = max(map(len, pieces))
        # Beginnings of pieces are in the table too, so that a search can stop where none goes on.
        entries = {p[:n]: (BEGINNING, -np.inf) for p in pieces for n in range(1, len(p))} | {p: (i, s) for p, i, s in zip(pieces, usable, scores)}
        self.keys, self.ids, self.scores = np.zeros(SLOTS, np.uint64), np.full(SLOTS, NOTHING), np.full(SLOTS, -np.inf)
        self.length = np.ones(len(ids), int)
        self.length[usable] = [len(p) for p in pieces]
        for piece, (i, score) in entries.items():
            state = 0
            for c in piece:
                state = (state * int(BASE) + ord(c) + 1) % (1 << 64)
            key = _mix(np.array([state], np.uint64))[0]
            slot = int(key % SLOTS)
            while self.ids[slot] != NOTHING:
                slot = (slot + 1) % SLOTS
            self.keys[slot], self.ids[slot], self.scores[slot] = key, i, score
        self.text = [b""] * len(ids)
        for i, piece in zip(usable, pieces):
            self.text[i] = piece.replace("▁", " ").encode()
        for value, i in enumerate(self.byte):
            self.text[i] = bytes([value])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores by key; BEGINNING or NOTHING and minus infinity where there is no piece."""
        slot = (keys % np.uint64(SLOTS)).astype(np.int64)
        wrong = np.flatnonzero((self.ids[slot] != NOTHING) & (self.keys[slot] != keys))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) % SLOTS
            wrong = wrong[(self.ids[slot[wrong]] != NOTHING) & (self.keys[slot[wrong]] != keys[wrong])]
        return self.ids[slot], self.scores[slot]

    def decode(self, pieces) -> str:
        """The text of piece ids; the space that encoding puts in front is taken off."""
        return b"".join(map(self.text.__getitem__, pieces))[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Lattice:
    """All segmentations of some words. Words are cut into parts where no piece can cross, so a
    segmentation of a word is any choice for each of its parts.

    Nodes are the places between characters of a part. They are ordered by place and then by the
    length of their part, longest first: the parts that reach a place stand next to each other.
    For the last piece before a node being 1, 2, ... characters long, ``piece`` holds its id,
    ``log`` its log-probability and ``upto`` the cumulative probability.
    """

    def __init__(self, vocab: Vocabulary, words: list[str]):
        self.vocab, width = vocab, vocab.longest
        size = np.array([len(w) for w in words]) + 1
        first = np.cumsum(size) - size
        codes = np.frombuffer(("▁" + "▁".join(words)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes[codes == SPACE] = OWN_SPACE
        codes[first] = SPACE
        places = np.arange(len(codes))
        left = np.repeat(first + size, size) - places
        at, state, reach, edges = places, np.zeros(len(codes), np.uint64), np.ones(len(codes), np.int64), []
        for n in range(1, width + 1):
            state = state * BASE + codes[at + n - 1].astype(np.uint64) + np.uint64(1)
            ids, scores = vocab.find(_mix(state))
            if n == 1:
                lone = np.flatnonzero(ids < 0)
                chars = codes[lone]
                edges.append((lone, np.where(chars < 128, np.array(vocab.byte)[chars & 127], -chars), vocab.byte_score * (1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)), 1))
            hit = ids >= 0
            edges.append((at[hit], ids[hit], scores[hit], n))
            reach[at[hit]] = n
            goes_on = (left[at] > n) & (ids != NOTHING)
            at, state = at[goes_on], state[goes_on]

        starts = np.ones(len(codes), bool)
        starts[1:] = np.maximum.accumulate(places + reach)[:-1] <= places[1:]
        self.parts = np.add.reduceat(starts, first, dtype=np.int64)
        self.first_part = np.cumsum(self.parts) - self.parts
        begin, part = np.flatnonzero(starts), np.cumsum(starts) - 1
        self.length = np.diff(begin, append=len(codes))
        order = np.argsort(-self.length, kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        reaching = len(order) - np.searchsorted(self.length[order[::-1]], np.arange(self.length.max() + 1))
        self.row = np.cumsum(reaching) - reaching
        within, rank = places - begin[part], self.rank[part]

        nodes = int(reaching.sum())
        self.piece, logs = np.zeros((nodes, width), np.int32), np.full((width, nodes), -np.inf, np.float32)
        for at, ids, scores, n in edges:
            node = self.row[within[at] + n] + rank[at]
            self.piece[:, n - 1][node], logs[n - 1][node] = ids, scores
        total = np.zeros(nodes)  # log of the summed weights of all ways from the part's start to a node
        for t in range(1, len(reaching)):
            m, here = reaching[t], logs[: min(t, width), self.row[t] : self.row[t] + reaching[t]]
            last = total[self.row[t - 1] : self.row[t - 1] + m]
            for n in range(2, len(here) + 1):
                here[n - 1] += total[self.row[t - n] : self.row[t - n] + m] - last
            most = here.max(0)
            whole = most + np.log(np.exp(here - most).sum(0))
            here -= whole
            total[self.row[t] : self.row[t] + m] = last + whole
        self.log = np.ascontiguousarray(logs.T)
        upto = np.cumsum(np.exp(logs, out=logs), axis=0, out=logs)
        upto[:, reaching[0] :] /= upto[-1, reaching[0] :]
        self.upto = np.ascontiguousarray(upto.T)

    def sample(self, parts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """One segmentation for each listed part: all piece ids in order; ids, log-probability and
        the probability of all others per part."""
        count, logs, others = np.zeros(len(parts), np.int64), np.zeros(len(parts)), np.zeros(len(parts))
        which, place, rank, found = np.arange(len(parts)), self.length[parts], self.rank[parts], []
        while len(which):
            node = self.row[place] + rank
            drawn = np.minimum(_uniform(keys).astype(np.float32), np.float32(1 - 2**-24))
            n = (self.upto.take(node, 0) > drawn[:, None]).argmax(1)
            edge = node * self.vocab.longest + n
            found.append((which, self.piece.take(edge)))
            count[which] += 1
            log = self.log.take(edge)
            other = -np.expm1(log, dtype=float)
            near = np.flatnonzero((log > -1e-4) & (place > 1))  # almost certain: sum the small rest, which a difference would lose
            chances = np.exp(self.log.take(node[near], 0), dtype=float)
            chances[np.arange(len(near)), n[near]] = 0
            other[near] = chances.sum(1)
            others[which] += np.exp(logs[which]) * other
            logs[which] += log
            place = place - n - 1
            more = np.flatnonzero(place)
            which, place, rank, keys = which.take(more), place.take(more), rank.take(more), keys.take(more) + STEP
        last, out = np.cumsum(count) - 1, np.empty(count.sum(), np.int32)
        for back, (which, piece) in enumerate(found):
            out[last[which] - back] = piece
        return out, count, logs, others

    def _without(self, part: int, taken: list[np.ndarray]) -> tuple[list[dict[int, int]], np.ndarray]:
        """The tree of the ``taken`` segmentations of a part, read from its end: for each of its nodes
        the next nodes by piece length, and by piece length the probability of all that isn't taken.
        It is summed from the ways left, not subtracted, so the rarest way keeps its probability."""
        following, places = [{}], [int(self.length[part])]
        for pieces in taken:
            at = 0
            for size in np.where(pieces < 0, 1, self.vocab.length[pieces])[::-1].tolist():
                if size not in following[at]:
                    following[at][size] = len(following)
                    following.append({})
                    places.append(places[at] - size)
                at = following[at][size]
        free = np.exp(self.log[self.row[places] + self.rank[part]], dtype=float)
        for at in range(len(following) - 1, -1, -1):
            for size, child in following[at].items():
                free[at, size - 1] *= free[child].sum() if places[child] else 0
        return following, free

    def sample_other(self, part: int, taken: list[np.ndarray], key: int) -> tuple[np.ndarray, float] | None:
        """A segmentation of a part that isn't one of ``taken``, or None if there is no other."""
        following, free = self._without(part, taken)
        if not free[0].any():
            return None
        at, place, log, found, draws = 0, int(self.length[part]), 0.0, [], random.Random(key)
        while place:
            node = self.row[place] + self.rank[part]
            chances = np.exp(self.log[node], dtype=float) if at is None else free[at]
            upto = np.cumsum(chances)
            take = min(int(np.searchsorted(upto, draws.random() * upto[-1], "right")), int(np.flatnonzero(chances)[-1]))
            found.append(self.piece[node, take])
            log, place = log + float(self.log[node, take]), place - take - 1
            at = None if at is None else following[at].get(take + 1)
        return np.array(found[::-1], np.int32), log

    def left(self, part: int, taken: list[np.ndarray]) -> float:
        """Log-probability of all segmentations of a part but the ``taken`` ones."""
        rest = float(self._without(part, taken)[1][0].sum())
        return math.log(rest) if rest else -math.inf


def _perturbed(mass: np.ndarray, below: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The largest perturbed log-probability in subsets of log mass ``mass``, known to be under ``below``."""
    return mass - np.log(np.exp(mass - below) - np.log(_uniform(keys)))


class Search:
    """The k segmentations with the largest perturbed log-probabilities, of many texts at once.

    A segmentation is a choice for each part of a text. Once one is found, the others fall into
    subsets by the first part where they differ; a new one takes over the parts before, differs
    there, and has the rest sampled freely. ``paths`` holds, per sample and part, where the ids
    are (in ``pool``), how many, and their log-probability; ``values`` each open subset's value.
    """

    def __init__(self, lattice: Lattice, parts: np.ndarray, sizes: np.ndarray, seeds: np.ndarray, k: int):
        self.lattice, self.parts, self.ends = lattice, parts, np.cumsum(sizes)
        self.first, self.text = self.ends - sizes, np.repeat(np.arange(len(sizes)), sizes)
        self.place = (np.arange(len(parts)) - self.first[self.text]).astype(np.uint64) * BASE
        self.seeds, self.pool, self.size = seeds, [], 0
        self.paths, self.values, self.taken = [], [], [{} for _ in range(k)]
        self.found = [-np.log(-np.log(_uniform(seeds)))]  # each sample's perturbed log-probability
        self._add(0, np.zeros(len(sizes), np.int64), None)
        for r in range(1, k + 1):
            best = np.stack([np.maximum.reduceat(v, self.first) for v in self.values])
            parent = best.argmax(0)
            self.found.append(best.max(0))
            if r < k:
                values = np.stack(self.values)[parent[self.text], np.arange(len(parts))]
                hits = np.flatnonzero(values == self.found[r][self.text])
                at = np.zeros(len(sizes), np.int64)
                at[self.text[hits[::-1]]] = hits[::-1]
                self._add(r, at, parent)

    def _keys(self, use: int) -> np.ndarray:
        return _mix(_mix(self.seeds + np.uint64(use))[self.text] + self.place)

    def _put(self, ids: np.ndarray) -> int:
        self.pool.append(ids)
        self.size += len(ids)
        return self.size - len(ids)

    def _ids(self, r: int, part: int) -> np.ndarray:
        """The piece ids of one part in sample r."""
        at, n, _ = (x[part] for x in self.paths[r])
        for ids in self.pool:
            if at < len(ids):
                return ids[at : at + n]
            at -= len(ids)
        raise IndexError(part)

    def _add(self, r: int, at: np.ndarray, parent: np.ndarray | None) -> None:
        ids, count, logs, others = self.lattice.sample(self.parts, self._keys(2 * r + 1))
        start = self._put(ids) + np.cumsum(count) - count
        if parent is not None:
            old = [np.stack([p[i] for p in self.paths])[parent[self.text], np.arange(len(self.parts))] for i in range(3)]
            before = np.arange(len(self.parts)) < at[self.text]
            start, count, logs = (np.where(before, a, b) for a, b in zip(old, (start, count, logs)))
        self.paths.append((start, count, logs))
        with np.errstate(divide="ignore"):
            mass = np.log(others)
        if parent is not None:
            made = []
            for text in np.flatnonzero(self.found[r] > -np.inf):
                part, source = int(at[text]), int(parent[text])
                taken = [*self.taken[source].get(part, []), self._ids(source, part)]
                self.values[source][part] = -np.inf
                other = self.lattice.sample_other(int(self.parts[part]), taken, int(self.seeds[text]) ^ r)
                if other is None:
                    self.found[r][text] = -np.inf
                    continue
                start[part], count[part], logs[part] = self.size + sum(map(len, made)), len(other[0]), other[1]
                made.append(other[0])
                self.taken[r][part] = taken
                mass[part] = self.lattice.left(int(self.parts[part]), [*taken, other[0]])
            self._put(np.concatenate([np.zeros(0, np.int32), *made]))
        # Subsets by first differing part; those below e^-60 of the whole text's probability can't matter.
        upto = np.cumsum(logs)
        same = upto - logs - (upto - logs)[self.first][self.text]
        live = np.flatnonzero((same > -60) & (np.arange(len(logs)) >= at[self.text]) & (self.found[r] > -np.inf)[self.text])
        live = live[mass[live] > -np.inf]
        values = np.full(len(logs), -np.inf)
        values[live] = _perturbed(mass[live] + same[live], self.found[r][self.text[live]], self._keys(2 * r + 2)[live])
        self.values.append(values)

    def samples(self) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
        """(text, sample, ids, log-prob, log inclusion chance)."""
        pool = np.concatenate(self.pool)
        for r, (start, count, logs) in enumerate(self.paths):
            ends = np.cumsum(count)
            ids = pool[np.repeat(start - ends + count, count) + np.arange(ends[-1])]
            sums = np.add.reduceat(logs, self.first)
            for text in np.flatnonzero(self.found[r] > -np.inf):
                a, b = ends[self.first[text]] - count[self.first[text]], ends[self.ends[text] - 1]
                yield int(text), r, ids[a:b], float(sums[text]), _log_inclusion(float(sums[text] - self.found[-1][text]))


def _log_inclusion(x: float) -> float:
    """log(1 - exp(-exp(x))): the chance that a perturbed log-probability exceeds the bound."""
    return x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 30.0)))))


def _encode(vocab: Vocabulary, texts: list[str], seeds: np.ndarray, k: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """(text's place, sample, ids, log-prob, log inclusion chance) for a few texts."""
    words = [t.split(" ") for t in texts]
    every = list(chain.from_iterable(words))
    distinct = {w: i for i, w in enumerate(dict.fromkeys(every))}
    number = np.fromiter(map(distinct.__getitem__, every), np.int64, len(every))
    lattice = Lattice(vocab, list(distinct))
    many = lattice.parts[number]
    parts = np.repeat(lattice.first_part[number], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    sizes = np.add.reduceat(many, np.cumsum([0, *map(len, words)])[:-1])
    for text, r, ids, log, inclusion in Search(lattice, parts, sizes, seeds, k).samples():
        yield text, r, _with_bytes(vocab, ids), log, inclusion


def _with_bytes(vocab: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Characters without a piece, held as negative code points, as byte pieces."""
    if not (ids < 0).any():
        return ids
    char = lambda code: chr(SPACE if code == OWN_SPACE else code).encode("utf-8", "surrogatepass")
    return np.array([j for i in ids.tolist() for j in ([i] if i >= 0 else [vocab.byte[b] for b in char(-i)])])


def encode(docs: DataFrame, model_path: str, samples: int = 2, seed: int = 0) -> DataFrame:
    """``samples`` different segmentations of each text, one row each, most favoured draw first.

    Columns: doc_id; sample (from 0); pieces (ids); log_prob of the segmentation; log_inclusion,
    the log of its chance to be among the samples given the bound the search ended with; and
    restored, whether decoding gives back the very text. ``model_path`` names a SentencePiece
    model that every executor can open. A null text counts as empty, which is encoded as the
    single leading space. Texts with fewer segmentations give fewer rows. Repeated rows give equal
    samples.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_path)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            seeds = batch["seed"].to_numpy(zero_copy_only=False).view(np.uint64)
            cuts = np.cumsum([len(t) + 1 for t in texts]) // CHARS_AT_ONCE
            for cut in np.unique(cuts):
                rows = np.flatnonzero(cuts == cut)
                found = list(_encode(vocab, [texts[i] for i in rows], seeds[rows], samples))
                place, sample, ids, logs, inclusion = zip(*found)
                pieces = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                restored = [vocab.decode(x.tolist()) == texts[rows[i]] for i, x in zip(place, ids)]
                columns = [batch["doc_id"].take(pa.array(rows[list(place)])), pa.array(sample, pa.int32()), pieces, pa.array(logs), pa.array(inclusion), pa.array(restored)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "sample", "pieces", "log_prob", "log_inclusion", "restored"])

    keyed = docs.select("doc_id", F.xxhash64("doc_id", F.lit(seed)).alias("seed"), "text")
    return keyed.mapInArrow(run, SCHEMA)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with text, the text of its pieces; null where pieces is null."""

    @F.pandas_udf("string")
    def text(pieces: pd.Series) -> pd.Series:
        vocab = vocabulary(model_path)
        return pieces.map(lambda ids: None if ids is None else vocab.decode(ids.tolist()))

    return encoded.withColumn("text", text("pieces"))


def default_model() -> str:
    """The 32k-piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
