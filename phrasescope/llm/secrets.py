"""Find secrets in texts: patterns first, then a small neural network for the rest.

The patterns find keyed assignments, access keys and long hexadecimal strings.
Other long strings with a digit are candidates. A character convolutional network
in numpy reads each candidate with the text around it. It learns from all different
findings of this corpus, labelled by whether a pattern covers them; half of the examples
have their surroundings blanked, so that it also learns what a secret itself
looks like. Its output is calibrated on examples it hasn't seen, and the threshold
is the highest that still finds ``min_recall`` of the labelled secrets in a third part.
There the secrets stand without their surroundings: a keyword gives away what a pattern
covers, and the candidates left to the network have none. Each candidate is read with
and without its surroundings, and the higher output counts.

The findings stay distributed. In each round every group of them trains the network further on
its own, and the mean of the resulting weights starts the next round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.session import stored

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "model")
#: Characters that the network sees: of the surroundings on each side, and of the candidate's two halves.
AROUND, HALF = 24, 32
#: Findings that one task trains on at a time, and how often the weights are averaged. Each round passes EPOCHS times.
GROUP, ROUNDS, EPOCHS = 20_000, 4, 3
#: Calibration counts outputs that agree to this many decimals together.
DECIMALS = 2
SCANNED = ("doc_id long, spans array<struct<kind:int,start:long,end:long>>, "
           "found array<struct<start:long,end:long,view:string,secret:boolean>>")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern findings, without overlaps inside a kind."""
    spans = [(0, *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(1, *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    return sorted(spans + [(2, *m.span()) for m in HEX.finditer(text)], key=lambda s: (s[1], s[0]))


def view(text: str, start: int, end: int) -> str:
    """What the network reads: a fixed-length window, with the middle of a long candidate left out."""
    inner = text[start:end] if end - start <= 2 * HALF else text[start:start + HALF] + text[end - HALF:end]
    return text[max(0, start - AROUND):start].rjust(AROUND, "\0") + inner.ljust(2 * HALF, "\0") + text[end:end + AROUND].ljust(AROUND, "\0")


def bare(views: list[str]) -> list[str]:
    """The windows with their surroundings blanked."""
    return ["\0" * AROUND + v[AROUND:-AROUND] + "\0" * AROUND for v in views]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])),
             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("view", pa.string()), ("secret", pa.bool_())]))]
    for batch in batches:
        spans, found = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            own = pattern_spans(text)
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in own])
            found.append([{"start": a, "end": b, "view": view(text, a, b), "secret": any(s < b and a < e for _, s, e in own)}
                          for a, b in (m.span() for m in CANDIDATE.finditer(text)) if re.search("[0-9]", text[a:b])])
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((batch.column("doc_id"), spans, found), kinds)],
                                         names=["doc_id", "spans", "found"])


class CharNetwork:
    """Embedding, one convolution, maximum over positions, logistic output; trained with Adam."""

    WIDTH, SIZE, FILTERS = 5, 8, 24

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.3, (129, self.SIZE)), draw.normal(0, 0.15, (self.WIDTH * self.SIZE, self.FILTERS)),
                        np.zeros(self.FILTERS), draw.normal(0, 0.3, self.FILTERS), np.zeros(1)]
        self.scale, self.shift, self.threshold = 1.0, 0.0, 2.0

    @staticmethod
    def codes(views: list[str]) -> np.ndarray:
        """Windows of character codes; everything beyond ASCII is one code."""
        flat = np.frombuffer("".join(views).encode("utf-32-le"), dtype=np.uint32)
        return np.minimum(flat, 128).astype(np.int64).reshape(len(views), -1)

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        letters, filters, bias, output, offset = self.weights
        windows = np.lib.stride_tricks.sliding_window_view(codes, self.WIDTH, axis=1)
        read = letters[windows].reshape(*windows.shape[:2], -1)
        heard = read @ filters + bias
        best = heard.argmax(axis=1)
        top = np.take_along_axis(heard, best[:, None], axis=1)[:, 0]
        return windows, read, best, top, np.maximum(top, 0) @ output + offset[0]

    def logits(self, views: list[str]) -> np.ndarray:
        parts = [self._forward(self.codes(views[i:i + 512]))[-1] for i in range(0, len(views), 512)]
        return np.concatenate([np.zeros(0), *parts])

    def probability(self, views: list[str]) -> np.ndarray:
        logit = np.maximum(self.scale * self.logits(views), self.scale * self.logits(bare(views)))
        return 1 / (1 + np.exp(-np.clip(logit + self.shift, -50, 50)))

    def train(self, views: list[str], secret: np.ndarray, epochs: int = 12, seed: int = 2, weight: np.ndarray | None = None) -> None:
        """``weight`` says how much each example counts (1 if left out)."""
        draw, codes = np.random.default_rng(seed), self.codes(views)
        moments, step = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights], 0
        for _ in range(epochs):
            order = draw.permutation(len(codes))
            for at in np.array_split(order, len(order) // 64 + 1):
                own = codes[at].copy()
                own[np.ix_(draw.random(len(at)) < 0.5, np.r_[:AROUND, -AROUND:0])] = 0
                windows, read, best, top, logit = self._forward(own)
                error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - secret[at]) / len(at) * (1 if weight is None else weight[at])
                back = error[:, None] * self.weights[3] * (top > 0)
                rows = np.arange(len(at))[:, None]
                chosen = read[rows, best]
                inner = (back[..., None] * self.weights[1].T).reshape(len(at), self.FILTERS, self.WIDTH, self.SIZE)
                letters = np.zeros_like(self.weights[0])
                np.add.at(letters, windows[rows, best], inner)
                step += 1
                for w, m, g in zip(self.weights, moments, (letters, np.einsum("nfk,nf->kf", chosen, back), back.sum(axis=0),
                                                           np.maximum(top, 0).T @ error, error.sum(keepdims=True))):
                    m[0] += 0.1 * (g - m[0])
                    m[1] += 0.001 * (g * g - m[1])
                    w -= 0.01 * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, views: list[str], secret: np.ndarray) -> None:
        """Fit scale and shift so that the output is a probability."""
        self.fit_scale(self.logits(views), secret, np.ones(len(views)))

    def fit_scale(self, logit: np.ndarray, secret: np.ndarray, count: np.ndarray) -> None:
        """Platt's method by gradient descent, for outputs that occur ``count`` times."""
        share = count / count.sum()
        for _ in range(500):
            error = (1 / (1 + np.exp(-np.clip(self.scale * logit + self.shift, -50, 50))) - secret) * share
            self.scale -= 0.05 * float((error * logit).sum())
            self.shift -= 0.05 * float(error.sum())


def fit_network(views: list[str], secret: np.ndarray, min_recall: float = 0.95) -> CharNetwork | None:
    """Train, calibrate and choose the threshold on three parts; None without enough examples of both classes."""
    part = np.arange(len(views)) % 5
    parts = [np.flatnonzero(p) for p in (part < 3, part == 3, part == 4)]
    if any(len(np.unique(secret[p])) < 2 for p in parts):
        return None
    pick = [([views[i] for i in p], secret[p].astype(float)) for p in parts]
    network = CharNetwork()
    network.train(*pick[0])
    network.calibrate(*pick[1])
    found = np.sort(network.probability(bare(pick[2][0]))[pick[2][1] == 1])
    network.threshold = float(found[int((1 - min_recall) * len(found))])
    return network


def learn_network(examples: DataFrame, min_recall: float = 0.95) -> CharNetwork | None:
    """fit_network for a table of any size with the columns view and secret, of which it uses every row."""
    draw = F.xxhash64("view")
    examples = stored(examples.withColumn("part", F.pmod(draw, F.lit(5))), "labelled-findings")
    counts = {(r["part"], r["secret"]): r["count"] for r in examples.groupBy(
        F.greatest("part", F.lit(2)).alias("part"), "secret").count().collect()}
    if len(counts) < 6:
        return None
    network, size = CharNetwork(), {kind: counts[2, kind] for kind in (True, False)}
    total = sum(size.values())
    groups = examples.where(F.col("part") < 3).withColumn("group", F.pmod(F.xxhash64("view", F.lit(1)), F.lit(-(-total // GROUP))))

    def trained(start: list[np.ndarray], seed: int):
        def train(rows: pd.DataFrame) -> pd.DataFrame:
            rows, own = rows.sort_values("view"), CharNetwork()
            own.weights = [w.copy() for w in start]
            secret = rows["secret"].to_numpy(dtype=bool)
            # Both classes count alike, however rare secrets are.
            own.train(rows["view"].tolist(), secret.astype(float), EPOCHS, seed, total / 2 / np.where(secret, size[True], size[False]))
            flat = np.concatenate([w.ravel() for w in own.weights])
            return pd.DataFrame({"at": np.arange(len(flat)), "weight": flat, "rows": len(rows)})
        return train

    for seed in range(ROUNDS):
        weights = groups.groupBy("group").applyInPandas(trained(network.weights, seed), "at int, weight double, rows long")
        mean = weights.groupBy("at").agg((F.sum(F.col("weight") * F.col("rows")) / F.sum("rows")).alias("weight")).toPandas()
        flat, ends = mean.sort_values("at")["weight"].to_numpy(), np.cumsum([w.size for w in network.weights])
        network.weights = [f.reshape(w.shape) for f, w in zip(np.split(flat, ends[:-1]), network.weights)]

    def outputs(part: int, read) -> DataFrame:
        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in frames:
                yield pd.DataFrame({"output": read(rows["view"].tolist()), "secret": rows["secret"]})
        return examples.where(F.col("part") == part).select("view", "secret").mapInPandas(score, "output double, secret boolean")

    heard = outputs(3, network.logits).groupBy(F.round("output", DECIMALS).alias("output"), "secret").count().toPandas()
    network.fit_scale(heard["output"].to_numpy(), heard["secret"].to_numpy(dtype=float), heard["count"].to_numpy(dtype=float))
    found = outputs(4, lambda views: network.probability(bare(views))).where("secret").select("output")
    network.threshold = float(found.orderBy("output").offset(int((1 - min_recall) * counts[4, True])).first()["output"])
    return network


def find_secrets(docs: DataFrame, min_recall: float = 0.95) -> DataFrame:
    """doc_id, spans: for each document an array of (kind, start, end) in code points, ordered by start and kind.

    Pattern findings always stay. The network adds candidates that no pattern covers, with the threshold that
    ``min_recall`` asks for. It learns from every different finding. Null texts have no findings; repeated documents and
    texts are scanned row by row; further columns are ignored."""
    scanned = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan, SCANNED),
                     "secret-candidates")
    network = learn_network(scanned.select(F.explode("found").alias("x")).select("x.view", "x.secret").distinct(), min_recall)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            open_ = [(i, x) for i, own in enumerate(batch.column("found").to_pylist()) for x in own if not x["secret"]]
            if network and open_:
                sure = network.probability([x["view"] for _, x in open_]) >= network.threshold
                for (i, x), yes in zip(open_, sure):
                    spans[i] += [{"kind": 3, "start": x["start"], "end": x["end"]}] * bool(yes)
            ranked = [sorted(own, key=lambda s: (s["start"], s["kind"])) for own in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ranked, batch.column("spans").type)],
                                             names=["doc_id", "spans"])

    return scanned.mapInArrow(judge, SCANNED.rpartition(", found")[0])


def secret_report(spark, folder: str) -> DataFrame:
    """Scan every stored document and list its findings."""
    names = F.array(*map(F.lit, KINDS))

    def listing(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listing(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listing("spans").alias("spans"))
