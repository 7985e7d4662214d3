"""Score documents with a trigram model that is learned from the corpus itself.

The model is dealt out over the cluster, so it can grow with the corpus.

1. Slices. Texts are read once and stored as slices of some megabytes: a list of
   distinct words and the place of each token in it.
2. Counts. Every slice sends its distinct pairs to shards keyed by both words, and its
   distinct words to shards keyed by the word. The shards add up the training counts of
   the whole corpus and answer each slice that asked. However common a word or pair is,
   a slice sends it once. From the answers a slice knows the exact probability of every
   word, alone and after the word before it.
3. Trigrams. Tokens are packed by the word before them. Each shard builds an
   Elias-Fano trie of its part, scores its tokens and returns a sum for each document.
   A frequent word is spread over several contexts by the word before it, so no shard
   has to hold all that follows one word. That changes no score, as the probabilities
   of pairs come from the counts of step 2.

Some tokens are scored by their slice, without a trie: the first word of a text, words of
held-out text after a pair that training text lacks, and words of training text after a
pair that occurs only there and in no held-out text.

A shard's trie has the contexts v, their following words w, the words u before them,
and the words w after (u, v). In the last level a word is stored as its rank among the
words that follow v, so its numbers stay small. Probabilities are smoothed with a
discount and a prior towards the next shorter context, and stored in one byte.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.llm import textscan
from phrasescope.llm.eliasfano import EliasFano, load, quantised, save
from phrasescope.session import stored

SLICE = 4 << 20
#: Words are told apart by the upper 48 bits of their hash; zeros below them take no room once packed.
WORD_BITS = np.uint64((1 << 64) - (1 << 16))
START, END = np.uint64(0x5EED), np.uint64(0xE0D)
HELD_OUT, FOLDS = 2, 7
TOKENS_PER_SHARD = 1_000_000
#: Training tokens of a frequent word that one of its contexts takes on average.
TOKENS_PER_CONTEXT = TOKENS_PER_SHARD // 4
#: The tries are built in so many passes, each for a part of the shards, so that only a part of all tokens is on disk twice.
PASSES = 2
#: Steps that a power of ten is divided into when the probability of a pair is sent to a trie.
STEPS = 1000
DISCOUNT, PRIOR = 0.8, 8.0
PACKED = "shard int, columns array<binary>"
#: Rows between slices and the shards that count for them; level is the length of the n-grams, 0 for a slice itself.
COUNTED = "slice long, level int, shard int, columns array<binary>, tokens long, distinct long"


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers, most significant bytes apart from least."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(values) or int(values.max()) < 1 << 8 * w)
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), dtype=np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"<u{data[0]}").reshape(-1).astype(np.uint64)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT


def token_stream(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (words, then one end for each text), and the number of tokens in each text."""
    starts, ends, first = textscan.word_spans(data, bounds)
    sizes = np.diff(first) + 1
    tokens = np.full(sizes.sum(), END)
    tokens[np.arange(len(starts)) + np.repeat(np.arange(len(sizes)), sizes - 1)] = WORD_BITS & textscan.hash_spans(
        data, starts, ends, textscan.byte_codes(1, True))
    return tokens, sizes


def _table(rows: list[tuple]) -> pa.Table:
    """Rows of COUNTED."""
    names = [f.split()[0] for f in COUNTED.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.binary()), pa.int64(), pa.int64()]
    return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for start, bounds, data in textscan.text_slices(batch.column("text"), SLICE):
            tokens, sizes = token_stream(data, bounds)
            words, place = np.unique(np.append(START, tokens), return_inverse=True)
            # Frequent words get small numbers, so the long column of all tokens packs well.
            order = np.argsort(-np.bincount(place), kind="stable")
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.arange(len(order))
            columns = [ids[start:start + len(sizes)].view(np.uint64), sizes, np.diff(words, prepend=np.uint64(0)), order, rank[place]]
            yield from _table([(number, 0, 0, [pack(c) for c in columns], len(tokens), 0)]).to_batches()
            number += 1


class Slice:
    """Tokens of some texts: places in ``words`` of each token w and the two before it (v, u), and its text."""

    def __init__(self, columns: pa.ListScalar):
        ids, sizes, step, order, rank = (unpack(c.as_py()) for c in columns.values)
        self.ids, self.words, sizes = ids.view(np.int64), np.cumsum(step), sizes.astype(np.int64)
        place = order.astype(np.int32)[rank]
        self.first = np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.w, self.v = place[1:], place[:-1].copy()
        self.v[self.first] = place[0]
        self.u = np.append(place[0], self.v[:-1])
        self.u[self.first] = place[0]
        self.train = ~np.array([is_held_out(i) for i in self.ids.tolist()])

    def pairs(self, shards: int) -> tuple[np.ndarray, ...]:
        """Distinct pairs in the order in which they are sent: shard, v and w; and the pair of each token."""
        found, which = np.unique(self.v * np.int64(len(self.words)) + self.w, return_inverse=True)
        v, w = np.divmod(found, len(self.words))
        shard = _shard(_pair(self.words[v], self.words[w] >> np.uint64(32)), shards)
        order = np.argsort(shard, kind="stable")
        rank = np.empty(len(order), dtype=np.int32)
        rank[order] = np.arange(len(order))
        return shard[order], v[order], w[order], rank[which]


def _pair(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Hashes of pairs; 32 bits are enough to tell apart the words w that follow one v."""
    return textscan.mix(textscan.mix(v) + w)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _deal(number: int, level: int, shard: np.ndarray, hashes: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """One row for each shard that occurs, for columns in shard order. Hashes are in order inside a shard."""
    found, begin = np.unique(shard, return_index=True)
    return [(number, level, int(k), [pack(np.diff(hashes[a:b], prepend=np.uint64(0))), *(pack(c[a:b]) for c in columns)], 0, 0)
            for k, a, b in zip(found, begin, [*begin[1:], len(shard)])]


def _ask(level: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each slice's distinct words (level 1) or pairs (level 2) with their training counts.

    Pairs also tell whether held-out text has them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, columns in zip(batch.column("slice").to_pylist(), batch.column("columns")):
                own = Slice(columns)
                train = own.train[own.owner]
                if level == 2:
                    shard, v, w, which = own.pairs(shards)
                    other = np.zeros(len(v), dtype=np.uint64)
                    other[which[~train]] = 1
                    rows = _deal(number, 2, shard, own.words[v], own.words[w] >> np.uint64(32), other,
                                 np.bincount(which[train], minlength=len(v)))
                else:
                    count = np.bincount(own.w[train], minlength=len(own.words))
                    count[own.v[own.first[:1]]] = own.train.sum()  # START stands before every text
                    rows = _deal(number, 1, _shard(own.words, shards), own.words, count)
                yield from _table(rows).to_batches()

    return ask


def _received(rows: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """All columns that a shard was sent, and where each row's part ends."""
    parts = [[unpack(c.as_py()) for c in row.values] for row in rows["columns"]]
    return ([np.concatenate([np.cumsum(p[0]) for p in parts]), *(np.concatenate(c) for c in list(zip(*parts))[1:])],
            np.cumsum([len(p[0]) for p in parts]))


def _count_pairs(shards: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Answer each slice with the counts of its pairs, doubled, plus one if held-out text has the pair as well.

    Tell the word shards how many kinds of words follow each word."""

    def tally(key: tuple, rows: pa.Table) -> pa.Table:
        (v, w, other, count), ends = _received(rows)
        _, sample, which = np.unique(_pair(v, w), return_index=True, return_inverse=True)
        total = np.bincount(which, weights=count).astype(np.uint64)
        before, kinds = np.unique(v[sample[total > 0]], return_counts=True)
        asked = np.bincount(which, weights=other) > 0
        answers = np.split((total * np.uint64(2) + asked.astype(np.uint64))[which], ends[:-1])
        return _table([(number, 2, rows["shard"][0].as_py(), [pack(a)], 0, 0)
                       for number, a in zip(rows["slice"].to_pylist(), answers)]
                      + _deal(-1, 1, _shard(before, shards), before, kinds))

    return tally


def _count_words(key: tuple, rows: pa.Table) -> pa.Table:
    """Answer each slice with the counts of its words and of the kinds of words after them; one row has the totals."""
    (words, value), ends = _received(rows)
    numbers = rows["slice"].to_numpy()
    asked = np.repeat(numbers >= 0, np.diff(ends, prepend=0))
    words, which = np.unique(words, return_inverse=True)
    total, kinds = (np.bincount(which, weights=value * own).astype(np.uint64) for own in (asked, ~asked))
    answers = zip(numbers.tolist(), np.split(total[which], ends[:-1]), np.split(kinds[which], ends[:-1]))
    real = total[words != START]
    shard = rows["shard"][0].as_py()
    return _table([(number, 1, shard, [pack(a), pack(b)], 0, 0) for number, a, b in answers if number >= 0]
                  + [(-1, 1, shard, [], int(real.sum()), int((real > 0).sum()))])


def _emit(shard: np.ndarray, columns: list[np.ndarray], ids: np.ndarray) -> pa.RecordBatch:
    """One row for each shard that occurs; rows of all columns are in shard order. Ids are packed as differences."""
    found, begin = np.unique(shard, return_index=True)
    packed = []
    for a, b in zip(begin, [*begin[1:], len(shard)]):
        docs, place = np.unique(columns[-1][a:b], return_inverse=True)
        own = np.diff(ids[docs.astype(np.int64)], prepend=0).astype(np.int64)
        zigzag = ((own << 1) ^ (own >> 63)).view(np.uint64)
        packed.append([pack(zigzag), *(pack(c[a:b]) for c in columns[:-1]), pack(place.astype(np.uint64))])
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(packed, pa.list_(pa.binary()))],
                                      names=["shard", "columns"])


def _gather(rows: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """All columns of a shard; the last holds places in the doc_ids, which are returned as well."""
    parts, ids, count = [], [], 0
    for row in rows["columns"]:
        zigzag, *columns = (unpack(c.as_py()) for c in row.values)
        own = np.cumsum((zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(np.int64))
        columns[-1] = columns[-1] + np.uint64(count)
        parts.append(columns)
        ids.append(own)
        count += len(own)
    return [np.concatenate(c) for c in zip(*parts)], np.concatenate(ids)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin in sorted columns."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _sums(ids: np.ndarray, shards: int, *columns: np.ndarray) -> list[tuple[int, list[bytes]]]:
    """Sums for each doc_id, packed into one row for each shard of doc_ids. Columns are floats of either size."""
    order = np.lexsort((ids, ids % shards))
    ids = ids[order]
    bucket, begin = np.unique(ids % shards, return_index=True)
    table = [c[order].view(f"u{c.itemsize}") for c in columns]
    return [(int(k), [pack(np.diff(ids[a:b], prepend=0).view(np.uint64)), *(pack(c[a:b]) for c in table)])
            for k, a, b in zip(bucket, begin, [*begin[1:], len(ids)])]


def _add_up(key: tuple, rows: pa.Table) -> pa.Table:
    """Add the packed sums of a shard of doc_ids; tries return only the first, the score, in half the length."""
    parts = [[unpack(x.as_py()) for x in row.values] for row in rows["columns"]]
    parts = [[p[0], p[1].astype(np.uint32).view(np.float32)] if len(p) == 2 else [p[0], *(c.view(float) for c in p[1:])] for p in parts]
    docs, which = np.unique(np.concatenate([np.cumsum(p[0].view(np.int64)) for p in parts]), return_inverse=True)
    ends, sums = np.cumsum([len(p[0]) for p in parts]), {}
    for i, name in enumerate(("score", "n_tokens", "n_known", "logs"), 1):
        own = [(which[end - len(p[0]):end], p[i]) for p, end in zip(parts, ends) if len(p) > i]
        sums[name] = np.bincount(np.concatenate([w for w, _ in own]), weights=np.concatenate([c for _, c in own]),
                                 minlength=len(docs))
    return pa.table({"doc_id": docs, **sums})


def _by_context(shards: int, buckets: int, space: int, turn: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Send a slice's tokens to the tries of this pass, and in the first pass its documents' other sums to shards below 0."""

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        answers: dict[int, list] = {0: [], 1: [], 2: []}
        for level, shard, columns in zip(rows["level"].to_pylist(), rows["shard"].to_pylist(), rows["columns"]):
            answers[level].append((shard, columns))
        own = Slice(answers[0][0][1])
        (total, kinds), (seen,) = ([np.concatenate(c) for c in zip(*(
            [unpack(x.as_py()) for x in columns.values] for _, columns in sorted(answers[level], key=lambda a: a[0])))]
            for level in (1, 2))
        other, seen, total, kinds = (seen & np.uint64(1)) > 0, seen >> np.uint64(1), total.astype(float), kinds.astype(float)
        _, v, w, pair = own.pairs(shards)
        rest = (PRIOR + DISCOUNT * kinds[v]) / (PRIOR + total[v])
        more = np.maximum(seen - DISCOUNT, 0) / (PRIOR + total[v])
        two = more + rest * (total[w] + 1) / space
        # The pair before each later token.
        before, train = np.append(pair[:1], pair[:-1]), own.train[own.owner]
        alone, unseen = train & (seen[before] == 1) & ~other[before], ~train & (seen[before] == 0)
        logs = np.zeros(len(own.w))
        logs[unseen] = np.log10(two)[pair[unseen]]
        logs[alone] = np.log10((1 - DISCOUNT + (PRIOR + DISCOUNT) * two[pair[alone]]) / (PRIOR + 1))
        # Only START is before a first word, so two words before it have the same counts as one.
        logs[own.first] = np.log10(more + rest * two)[pair[own.first]]
        size = len(own.ids)
        sums = _sums(own.ids, buckets, *(np.bincount(own.owner, weights=x, minlength=size).astype(float) for x in (
            logs, np.ones(len(own.w)), total[own.w] > 0, np.log10(total + 1)[own.w])))
        out = [pa.table({"shard": pa.array([-1 - k for k, _ in sums], pa.int32()),
                         "columns": pa.array([c for _, c in sums], pa.list_(pa.binary()))})][turn:]
        later = ~(alone | unseen)
        later[own.first] = False
        spread = (total // TOKENS_PER_CONTEXT + 1).astype(np.uint64)
        context = textscan.mix(own.words[own.v] + textscan.mix(own.words)[own.u] % spread[own.v])
        shard = (context >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        later &= shard % np.uint64(PASSES) == turn
        if later.any():
            code = np.rint(-STEPS * np.log10(two)).astype(np.uint64)[pair[later]]
            v, w, u, owner = context[later], own.words[own.w[later]], textscan.mix(own.words)[own.u[later]], own.owner[later].astype(np.uint64)
            v, w, u = v >> np.uint64(32), w >> np.uint64(36) << np.uint64(4), u >> np.uint64(36) << np.uint64(4)
            one, two_back = v << np.uint64(32) | w, u << np.uint64(32) | owner
            order = np.lexsort((two_back, one))
            runs = _runs(one[order], two_back[order])
            count, order = np.diff(runs, append=len(order)).astype(np.uint64), order[runs]
            out.append(pa.Table.from_batches([_emit(v[order] * np.uint64(shards) >> np.uint64(32), [
                v[order], w[order], u[order], code[order], count, owner[order]], own.ids)]))
        return pa.concat_tables(out) if out else pa.table({"shard": pa.array([], pa.int32()), "columns": pa.array([], pa.list_(pa.binary()))})

    return send


class NgramTrie:
    """The shard's levels: contexts v, pairs (v, w), histories (v, u) and triples (v, u, rank of w after v)."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.levels = {name: EliasFano({p: arrays[f"{name}-{p}"] for p in EliasFano.PARTS})
                       for name in ("contexts", "pointers", "pairs", "histories", "triples")}

    @staticmethod
    def build(v: np.ndarray, w: np.ndarray, u: np.ndarray, count: np.ndarray,
              lower: np.ndarray, after: bool = False) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Arrays of the trie for counted trigrams u v w (32-bit hashes), with the unigram probability of each w.

        With ``after``, lower has the probability of each w after v, here and in ``score``: pairs were counted elsewhere.
        Also returns where each of the trigrams stands in the last level."""
        contexts, c = np.unique(v, return_inverse=True)
        pairs, sample, p = np.unique(c << 32 | w, return_index=True, return_inverse=True)
        pointers = np.searchsorted(pairs, np.arange(len(contexts) + 1) << 32)
        histories, h = np.unique(c << 32 | u, return_inverse=True)
        width = max(1, int(np.diff(pointers).max(initial=0)))
        triples, first, t = np.unique(h * width + p - pointers[c], return_index=True, return_inverse=True)

        def smooth(node: np.ndarray, of: np.ndarray, parents: int, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            n = np.bincount(node, weights=count)
            total, kinds = np.bincount(of, weights=n, minlength=parents), np.bincount(of, minlength=parents)
            rest = (PRIOR + DISCOUNT * kinds) / (PRIOR + total)
            return (n - DISCOUNT) / (PRIOR + total[of]) + rest[of] * shorter, rest

        two, rest_two = (lower[sample], np.ones(len(contexts))) if after else smooth(
            p, c[sample], len(contexts), lower[sample])
        three, rest_three = smooth(t, h[first], len(histories), two[p[first]])
        out = {"width": np.array([width])}
        for name, values in {"two": two, "three": three, "rest-two": rest_two, "rest-three": rest_three}.items():
            out[f"{name}-codes"], out[f"{name}-book"] = quantised(np.log10(values))
        for name, level in {"contexts": contexts, "pointers": pointers, "pairs": pairs, "histories": histories,
                            "triples": triples}.items():
            out |= {f"{name}-{part}": a for part, a in EliasFano.build(level).parts.items()}
        return out, t

    def value(self, name: str, at: np.ndarray) -> np.ndarray:
        codes = self.arrays[f"{name}-codes"]
        return self.arrays[f"{name}-book"][codes[np.maximum(at, 0)]] if len(codes) else np.zeros(len(at))

    def score(self, v: np.ndarray, w: np.ndarray, u: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """log10 P(w | u v); lower is log10 P(w)."""
        c = self.levels["contexts"].find(v)
        inside = np.where(c >= 0, c, np.int64(1) << 30)
        pair, history = self.levels["pairs"].find(inside << 32 | w), self.levels["histories"].find(inside << 32 | u)
        two = np.where(pair >= 0, self.value("two", pair), lower + np.where(c >= 0, self.value("rest-two", c), 0))
        rank = pair - self.levels["pointers"].get(np.maximum(c, 0))
        seen = np.flatnonzero((pair >= 0) & (history >= 0))
        triple = np.full(len(v), -1)
        triple[seen] = self.levels["triples"].find(history[seen] * int(self.arrays["width"][0]) + rank[seen])
        return np.where(triple >= 0, self.value("three", triple),
                        two + np.where(history >= 0, self.value("rest-three", history), 0))


def _score_shard(buckets: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def score(key: tuple, rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        if shard < 0:
            return pa.table({"shard": pa.array([-1 - shard] * len(rows), pa.int32()), "columns": rows["columns"]})
        (v, w, u, code, count, place), ids = _gather(rows)
        v, w, u, place = (x.astype(np.int64) for x in (v, w, u, place))
        train = ~np.array([is_held_out(i) for i in ids.tolist()])[place]
        lower, logs = code / -STEPS, np.zeros(len(v))
        with tempfile.TemporaryDirectory() as folder:
            levels, at = NgramTrie.build(v[train], w[train], u[train], count[train].astype(float), 10 ** lower[train], True)
            save(folder, levels)
            trie = NgramTrie(load(folder))
            logs[train] = trie.value("three", at)  # training text is in the trie; only other text has to be looked up
            logs[~train] = trie.score(v[~train], w[~train], u[~train], lower[~train])
        sums = _sums(ids, buckets, np.bincount(place, weights=count * logs, minlength=len(ids)).astype(np.float32))
        return pa.table({"shard": pa.array([k for k, _ in sums], pa.int32()), "columns": [c for _, c in sums]})

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """One row for each doc_id: held_out, n_tokens, n_known, train_tokens, base_score and score (log10).

    Null texts are empty and have one token, the end. Documents whose crc32(doc_id) mod 7 is 2 are held out; the others
    are the training text. Rows with one doc_id count as one document; further columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = stored(texts.mapInArrow(_slices, COUNTED), "token-slices")
    shards = 1 + (slices.agg(F.sum("tokens")).first()[0] or 0) // TOKENS_PER_SHARD
    pairs = stored(slices.mapInArrow(_ask(2, shards), COUNTED).groupBy("shard").applyInArrow(
        _count_pairs(shards), COUNTED), "pair-counts")
    words = stored(slices.mapInArrow(_ask(1, shards), COUNTED).unionByName(pairs.where("slice < 0")).groupBy(
        "shard").applyInArrow(_count_words, COUNTED), "word-counts")
    tokens, distinct = (x or 0 for x in words.agg(F.sum("tokens"), F.sum("distinct")).first())
    space = tokens + distinct + 1
    answered = slices.unionByName(pairs.where("slice >= 0")).unionByName(words.where("slice >= 0"))
    sums = None
    for turn in range(PASSES):
        scored = stored(answered.groupBy("slice").applyInArrow(_by_context(shards, buckets, space, turn), PACKED)
                        .groupBy("shard").applyInArrow(_score_shard(buckets), PACKED), "document-sums")
        sums = scored if sums is None else sums.unionByName(scored)
    sums = sums.groupBy("shard").applyInArrow(_add_up, "doc_id long, score double, n_tokens double, n_known double, logs double")
    return sums.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT).alias("held_out"),
        F.col("n_tokens").cast("long"), F.col("n_known").cast("long"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(space)))).alias("base_score"), "score")


def document_scores(spark, folder: str) -> DataFrame:
    """Score every stored document; see score_documents."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
