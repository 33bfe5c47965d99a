"""Toxic documents, found by a small recurrent network trained in numpy.

The words of a text run through a bidirectional gated recurrent network in
overlapping windows. A word enters as an embedding of its hash beside the mean
embedding of its character trigrams, so spellings never seen before still
carry signal. Attention pools the states of a window into one score, and the
document's score leans towards its most toxic windows: one insult in a long
text counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm.llm.labels import held_out, training_labels
from pawnstorm.llm.storage import table
from pawnstorm.llm.text_arrays import Texts, chunks, pieces, texts_of, words_of

#: At most this many documents of each class, and of this length, are learned from.
TRAIN_DOCUMENTS = 2500
TRAIN_CHARS = 20_000

WINDOW = 32  # words
STRIDE = 24  # words from one window to the next
WORD_BUCKETS = 1 << 17
CHAR_BUCKETS = 1 << 12
EMBEDDED = 8
UNITS = 8
BATCH_WINDOWS = 2048  # scored at once
TRAIN_WINDOWS = 512  # in a training step
STEPS = 300
TABLES = ("word", "char")  # embeddings: most rows are rarely seen
TABLE_RATE = 0.3
FAINT = 1e-2  # gradients below this scale move an embedding little
LONG_BYTES = 1 << 21
RATE = 0.01


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _add_rows(index: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` sums of the rows with each index."""
    return np.stack([np.bincount(index, column, n) for column in rows.T], axis=1).astype(rows.dtype)


def new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Random weights; the second axis of ``into`` and ``state`` holds update, reset and new state."""
    def normal(*shape, scale):
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    return {
        "word": np.zeros((WORD_BUCKETS, EMBEDDED), np.float32), "char": normal(CHAR_BUCKETS, EMBEDDED, scale=0.1),
        "into": normal(2, 2 * EMBEDDED, 3 * UNITS, scale=0.3), "bias": np.zeros((2, 3 * UNITS), np.float32),
        "state": normal(2, UNITS, 3 * UNITS, scale=0.3), "heed": normal(2 * UNITS, scale=0.3),
        "out": normal(2 * UNITS, scale=0.3), "shift": np.zeros(1, np.float32),
    }


class Inputs:
    """Words of some texts as network input, and the windows over them."""

    def __init__(self, texts: Texts):
        words = words_of(texts)
        count = words.per_text(texts.n)
        self.word = (words.hashes >> np.uint64(47)).astype(np.int64)
        low = (texts.data | np.uint8(32)).astype(np.int32)  # A-Z to a-z
        two, one = (np.concatenate([np.full(i, 32, np.int32), low])[:len(low)] for i in (2, 1))
        one[words.starts] = two[words.starts] = 32  # a word begins as after a space
        two[(words.starts + 1)[words.ends - words.starts > 1]] = 32
        self.char = (low * 961 + one * 31 + two) & (CHAR_BUCKETS - 1)
        self.starts, self.lengths = words.starts, words.ends - words.starts
        windows = np.where(count > 0, np.maximum(1, -(-(count - (WINDOW - STRIDE)) // STRIDE)), 0)
        self.text = np.repeat(np.arange(texts.n), windows)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        first = np.cumsum(count) - count
        begins = first[self.text] + nth * STRIDE
        left = count[self.text] - nth * STRIDE
        steps = np.arange(WINDOW)[:, None]
        self.real = steps < left
        self.place = np.where(self.real, begins + steps, 0)

    def embedded(self, net: dict) -> np.ndarray:
        """One row for each word: its embedding and the mean of its trigrams' embeddings."""
        out = np.empty((len(self.word), 2 * EMBEDDED), np.float32)
        out[:, :EMBEDDED] = net["word"][self.word]
        for i in range(EMBEDDED):  # a column at a time keeps the arrays small
            sums = np.concatenate([[0], np.cumsum(net["char"][:, i][self.char], dtype=np.float64)])
            out[:, EMBEDDED + i] = (sums[self.starts + self.lengths] - sums[self.starts]) / self.lengths
        return out


def forward(net: dict, inputs: Inputs, windows: slice = slice(None), embedded: np.ndarray | None = None):
    """(score of each window as log odds, what ``backward`` needs)."""
    place, real = inputs.place[:, windows], inputs.real[:, windows, None]
    if embedded is None:
        embedded = inputs.embedded(net)
    n = place.shape[1]
    states = np.empty((WINDOW, n, 2 * UNITS), np.float32)
    kept = []
    for way, order in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
        driven = embedded @ net["into"][way] + net["bias"][way]
        h = np.zeros((n, UNITS), np.float32)
        for t in order:
            x, s = driven[place[t]], h @ net["state"][way]
            gates = _sigmoid(x[:, :2 * UNITS] + s[:, :2 * UNITS])
            z, r = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(x[:, 2 * UNITS:] + r * s[:, 2 * UNITS:])
            kept.append((h, z, r, new, s[:, 2 * UNITS:]))
            h = np.where(real[t], new + z * (h - new), h)
            states[t, :, way * UNITS:(way + 1) * UNITS] = h
    heed = np.where(real[..., 0], states @ net["heed"], -np.inf)
    heed = np.exp(heed - heed.max(axis=0))
    heed /= heed.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", heed, states)
    return pooled @ net["out"] + net["shift"][0], (place, real, embedded, states, kept, heed, pooled)


def backward(net: dict, inputs: Inputs, memory: tuple, d_score: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weights, given those of the window scores."""
    place, real, embedded, states, kept, heed, pooled = memory
    grad = {k: np.zeros_like(v) for k, v in net.items()}
    grad["out"], grad["shift"][0] = d_score @ pooled, d_score.sum()
    d_pooled = d_score[:, None] * net["out"]
    along = np.einsum("tnh,nh->tn", states, d_pooled)
    d_heed = heed * (along - (heed * along).sum(axis=0))
    grad["heed"] = np.einsum("tn,tnh->h", d_heed, states)
    d_states = heed[..., None] * d_pooled + d_heed[..., None] * net["heed"]
    d_embedded = np.zeros_like(embedded)
    for way, order in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
        d_driven = np.empty((WINDOW, place.shape[1], 3 * UNITS), np.float32)
        dh = np.zeros((place.shape[1], UNITS), np.float32)
        for i, t in reversed(list(enumerate(order))):
            h, z, r, new, s = kept[way * WINDOW + i]
            dh = dh + d_states[t, :, way * UNITS:(way + 1) * UNITS]
            d = np.where(real[t], dh, 0)
            d_new = d * (1 - z) * (1 - new * new)
            d_gates = np.concatenate([d * (h - new) * z * (1 - z), d_new * s * r * (1 - r), d_new * r], axis=1)
            grad["state"][way] += h.T @ d_gates
            dh = np.where(real[t], d * z, dh) + d_gates @ net["state"][way].T
            d_driven[t] = d_gates
            d_driven[t, :, 2 * UNITS:] = d_new
        flat, at = d_driven.reshape(-1, 3 * UNITS), place.ravel()
        grad["bias"][way] = flat.sum(axis=0)
        grad["into"][way] = embedded[at].T @ flat
        d_embedded += _add_rows(at, flat @ net["into"][way].T, len(embedded))
    grad["word"] = _add_rows(inputs.word, d_embedded[:, :EMBEDDED], WORD_BUCKETS)
    shares = d_embedded[:, EMBEDDED:] / inputs.lengths[:, None]
    letters = np.repeat(inputs.starts - np.cumsum(inputs.lengths) + inputs.lengths, inputs.lengths) + np.arange(inputs.lengths.sum())
    grad["char"] = _add_rows(inputs.char[letters], np.repeat(shares, inputs.lengths, axis=0), CHAR_BUCKETS)
    return grad


def pooled_score(scores: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(mean window score of each text, weighted towards the highest; the derivative by each window score)."""
    top = np.full(n, -np.inf)
    np.maximum.at(top, text, scores)
    weight = np.exp(scores - top[text])
    weight /= np.bincount(text, weight, n)[text]
    pooled = np.bincount(text, weight * scores, n)
    return pooled, weight * (1 + scores - pooled[text])


def train(texts: list[str], labels: list[int], toxic_share: float, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit the network to labelled texts by gradient steps on batches of whole texts.

    ``toxic_share`` is the share of label 1 where the texts come from, if they
    were picked to hold more of it. Without both classes among the texts that have words, the network answers
    with that share for every text.
    """
    rng = np.random.default_rng(seed)
    net = new_network(rng)
    labels = np.array(labels, np.float64)
    prior = np.log(max(toxic_share, 1e-4) / max(1 - toxic_share, 1e-4))
    if len({label for text, label in zip(texts, labels.tolist()) if text.encode().split()}) < 2:
        return net | {"out": np.zeros_like(net["out"]), "shift": np.array([prior], np.float32)}
    sizes = np.array([max(1, len(t.split()) // STRIDE) for t in texts])
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step = 0
    while step < STEPS:
        order = rng.permutation(len(texts))
        for part in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // TRAIN_WINDOWS)) + 1):
            inputs = Inputs(texts_of(pa.array([texts[i] for i in part], pa.string())))
            if not len(inputs.text):
                continue
            step += 1
            scores, memory = forward(net, inputs)
            pooled, slope = pooled_score(scores, inputs.text, len(part))
            error = (_sigmoid(pooled) - labels[part]) / len(part)
            grad = backward(net, inputs, memory, (slope * error[inputs.text]).astype(np.float32))
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            for k, g in grad.items():
                if k in TABLES:  # sums of all squares: a word seen a few times hardly moves
                    second[k] += g * g
                    net[k] -= TABLE_RATE * g / (np.sqrt(second[k]) + FAINT)
                    continue
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                net[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
            if step == STEPS:
                break
    net["shift"] += np.float32(prior - np.log(labels.mean() / (1 - labels.mean())))
    return net


def score_texts(net: dict, texts: Texts) -> np.ndarray:
    """The probability that each text is toxic; a text without words gets that of a neutral window.

    One text of more than ``LONG_BYTES`` is scored in pieces that overlap as windows do.
    """
    parts = pieces(texts, LONG_BYTES, WINDOW - STRIDE) if texts.n == 1 and len(texts.data) > LONG_BYTES else [texts]
    found = []
    for part in parts:
        inputs = Inputs(part)
        embedded = inputs.embedded(net)
        for a in range(0, len(inputs.text), BATCH_WINDOWS):
            windows = slice(a, a + BATCH_WINDOWS)
            found.append((forward(net, inputs, windows, embedded)[0], inputs.text[windows]))
    if not found:
        return np.full(texts.n, _sigmoid(net["shift"][0]))
    scores, text = (np.concatenate(x) for x in zip(*found))
    pooled, _ = pooled_score(scores, text, texts.n)
    return _sigmoid(np.where(np.bincount(text, minlength=texts.n) > 0, pooled, net["shift"][0]))


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> dict[str, np.ndarray]:
    """Train on at most ``most`` labelled documents of each class that are not held out.

    ``labels`` has doc_id and toxic. The documents are picked by a hash of
    their id, among those of at most ``TRAIN_CHARS`` characters.
    """
    known = training_labels(labels, "toxic")
    sizes = {r.label: r["count"] for r in known.filter("label IN (0, 1)").groupBy("label").count().collect()}
    short = docs.select("doc_id", "text").filter(F.length("text") <= TRAIN_CHARS)
    picked = [known.filter(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in (0, 1)]
    rows = short.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("doc_id", "label", "text").toPandas()
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return train(rows["text"].tolist(), rows["label"].tolist(), share)


def toxicity_of(docs: DataFrame, net: dict[str, np.ndarray]) -> Column:
    """The toxicity of each row's ``text``, from 0 to 1; NULL texts count as empty."""
    model = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def toxicity(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            batch = pa.RecordBatch.from_arrays([part], ["text"])
            scores = [score_texts(model.value, texts_of(c.column(0))) for c in chunks([batch])]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return toxicity(F.col("text").cast("string"))


def score_toxicity(docs: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """Add ``toxicity`` to every row of ``docs``; a column of that name is replaced, all others stay as they are."""
    return docs.withColumn("toxicity", toxicity_of(docs, net))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit(docs, table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity is below ``threshold``, with their columns."""
    return docs.filter(toxicity_of(docs, fit(docs, labels)) < threshold)
