"""Log-likelihoods of whole texts under a recurrent language model.

Word counts are taken over all training documents.  The most frequent words are put
into classes of equal size, by frequency; all others are in a class given by their
first two bytes.  A gated recurrent network reads a text word by word and predicts
first the class of the next word, then, for frequent words, the word within its
class.  Within the other classes a word's share of the class's counts is its
probability, with room for words never seen, so the model covers any text.

Texts are turned into the numbers of their words once; training and scoring read these.

The network is trained by truncated backpropagation on all training documents.  They
are dealt to a few rounds and, within a round, to tasks of a bounded number of words.
Every task goes on from the same weights, and their average starts the next round.
For scoring, texts are dealt to lanes that are read side by side; the
state is carried from window to window, so a text is scored as a whole however long
it is.
"""

from __future__ import annotations

import copy
import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table
from starmart.llm.words import Words, texts
from starmart.session import stage

ROUNDS, TOKENS_PER_TASK = 4, 1_000_000
"""How often weights are averaged during training, and about how many tokens a task reads in between."""
WEIGHTS_PER_PIECE = 1 << 14
KNOWN_SHARE = 1 / 2_000_000
"""Words with at least this share of all tokens are sent to every task: two million at most."""
STATE, CLASS_SIZE, CLASSES, SPELLINGS = 32, 64, 32, 64
FREQUENT = CLASS_SIZE * CLASSES
WINDOW, LANES = 32, 64
END = np.uint64(0x5EED0F7E47)
"""Stands for the end of a text, which counts as a token."""


def _spelling_classes() -> np.ndarray:
    """The spelling class of a word by its first byte and the next one, which may already separate words."""
    pairs = np.full((1 << 16, 3), ord(" "), dtype=np.uint8)
    pairs[:, :2] = np.arange(1 << 16, dtype=">u2").view(np.uint8).reshape(-1, 2)
    words, classes = Words(pairs.ravel()), np.zeros(1 << 16, dtype=np.uint8)
    first = words.starts % 3 == 0
    classes[words.starts[first] // 3] = words.hashes()[first] % np.uint64(SPELLINGS)
    return classes


_SPELLING = _spelling_classes()


def tokens(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and the end of a text, and the spelling class of each."""
    text = np.append(text, np.uint8(ord(" ")))
    words = Words(text)
    pairs = text[words.starts].astype(np.uint16) << 8 | text[words.starts + 1]
    return np.append(words.hashes(), END), np.append(_SPELLING[pairs], np.uint8(0))


class Vocabulary:
    """The known words with their counts and numbers in the network, and the sums of each spelling class.

    Words are sorted by hash.  The first bits of a hash tell where to start looking for it.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, numbers: np.ndarray, log_spelling: np.ndarray):
        bits = len(words).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        starts = np.bincount((words >> self.shift).astype(np.int64), minlength=1 << bits)
        self.first = (np.cumsum(starts) - starts).astype(np.int32)
        self.words = np.append(words, np.uint64(2 ** 64 - 1))  # Ends every search.
        self.logs, self.numbers = np.append(np.log10(counts + 1), 0), np.append(numbers, -1).astype(np.int16)
        self.log_spelling = log_spelling

    def look_up(self, words: np.ndarray, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word whether it is known here, log10 of its count and one (0 if unknown), and its number."""
        at = self.first[words >> self.shift]
        behind = np.flatnonzero(self.words[at] < words)
        while len(behind):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < words[behind]]
        known = self.words[at] == words
        number = np.where(known, self.numbers[at], np.int16(-1))
        return known, np.where(known, self.logs[at], 0), np.where(number >= 0, number, FREQUENT + spelling.astype(np.int16))


class Network:
    """A gated recurrent unit with a class-factored output."""

    def __init__(self, frequencies: np.ndarray, seed: int = 1):
        draw = np.random.default_rng(seed)
        shape = {"enter": (FREQUENT + SPELLINGS, 3 * STATE), "carry": (STATE, 3 * STATE),
                 "classes": (STATE, CLASSES + SPELLINGS), "words": (CLASSES, STATE, CLASS_SIZE)}
        self.p = {k: draw.normal(0, 0.1, s).astype(np.float32) for k, s in shape.items()}
        known = frequencies + 1.0
        self.p["class_bias"] = np.log(np.r_[known[:FREQUENT].reshape(CLASSES, -1).sum(axis=1),
                                            known[FREQUENT:]]).astype(np.float32)
        self.p["word_bias"] = np.log(known[:FREQUENT]).reshape(CLASSES, -1).astype(np.float32)

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.p.values()])

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of a row as ``flat`` gives it, in the shapes of the weights."""
        ends = np.cumsum([w.size for w in self.p.values()])[:-1]
        return {k: part.reshape(w.shape) for (k, w), part in zip(self.p.items(), np.split(flat, ends))}

    def fill(self, flat: np.ndarray) -> None:
        """Take all weights from a row as ``flat`` gives it."""
        self.p = self.parts(flat)

    def _carry(self) -> np.ndarray:
        """The weights from state to state, one matrix for each gate."""
        return np.ascontiguousarray(self.p["carry"].reshape(STATE, 3, STATE).swapaxes(0, 1))

    def read(self, numbers: np.ndarray, starts: np.ndarray, state: np.ndarray):
        """States before each word of ``(time, lane)`` numbers, the gates, and the state after the last.

        Gates are ``(gate, time, lane, state)``, so that every step works on whole blocks of memory.
        """
        carry, begins = self._carry(), starts.any(axis=1)
        before = np.empty((*numbers.shape, STATE), dtype=np.float32)
        gates = np.empty((4, *numbers.shape, STATE), dtype=np.float32)
        np.take(self.p["enter"].reshape(-1, STATE), numbers * 3 + np.arange(3)[:, None, None], axis=0, out=gates[:3],
                mode="clip")
        for t in range(len(numbers)):
            now, rz, new = before[t], gates[:2, t], gates[2, t]
            now[:] = state
            if begins[t]:
                now[starts[t]] = 0
            a = now @ carry
            rz += a[:2]
            # The logistic function, by the hyperbolic tangent.
            rz *= 0.5
            np.tanh(rz, out=rz)
            rz *= 0.5
            rz += 0.5
            gates[3, t] = a[2]
            new += rz[0] * a[2]
            np.tanh(new, out=new)
            state = now - new
            state *= rz[1]
            state += new
        return before, gates, state

    @staticmethod
    def _softmax(x: np.ndarray, wanted: np.ndarray, shares: bool) -> np.ndarray:
        """Log-probability of the wanted column of each row; with ``shares``, leaves those of all columns in ``x``."""
        rows = np.arange(len(x))
        if len(x) and max(x.max(), -x.min()) > 60:  # Beyond, sums of powers may leave the range of floats.
            x -= x.max(axis=1, keepdims=True)
        chosen = x[rows, wanted]
        np.exp(x, out=x)
        total = x @ np.ones(x.shape[1], dtype=np.float32)
        if shares:
            x *= (1 / total)[:, None]
        return chosen - np.log(total)

    def predict(self, states: np.ndarray, numbers: np.ndarray, gradients: dict | None = None):
        """Natural log-probability of each number; with ``gradients``, sets them and returns the states' too."""
        frequent = numbers < FREQUENT
        group = np.where(frequent, numbers // CLASS_SIZE, numbers - FREQUENT + CLASSES).astype(np.uint8)
        shares = states @ self.p["classes"]
        shares += self.p["class_bias"]
        out, back = self._softmax(shares, group, gradients is not None), None
        if gradients is not None:
            ones = np.ones(len(shares), dtype=np.float32)
            shares[np.arange(len(shares)), group] -= 1
            np.matmul(states.T, shares, out=gradients["classes"])
            np.matmul(ones, shares, out=gradients["class_bias"])
            back = shares @ self.p["classes"].T
        # Frequent words by class: only the products need the weights of one class, the rest is done for all at once.
        order = np.argsort(group, kind="stable")[: np.count_nonzero(frequent)]
        ends = np.searchsorted(group[order], np.arange(CLASSES + 1))
        members = [(c, slice(ends[c], ends[c + 1])) for c in range(CLASSES) if ends[c] < ends[c + 1]]
        inner, within = states[order], numbers[order] % CLASS_SIZE
        shares = np.empty((len(inner), CLASS_SIZE), dtype=np.float32)
        for c, at in members:
            np.matmul(inner[at], self.p["words"][c], out=shares[at])
        shares += self.p["word_bias"][group[order]]
        out[order] += self._softmax(shares, within, gradients is not None)
        if gradients is not None:
            shares[np.arange(len(shares)), within] -= 1
            gradients["words"][:], gradients["word_bias"][:] = 0, 0
            for c, at in members:
                own, by = inner[at], shares[at]
                np.matmul(own.T, by, out=gradients["words"][c])
                np.matmul(ones[at], by, out=gradients["word_bias"][c])
                np.matmul(by, self.p["words"][c].T, out=own)
            back[order] += inner
        return out, back

    def _trace_back(self, numbers: np.ndarray, starts: np.ndarray, before: np.ndarray, gates: np.ndarray,
                    wanted: np.ndarray, gradients: dict) -> tuple[np.ndarray, np.ndarray]:
        """Set the gradient of ``carry``, given those of the states before each word.

        Returns the numbers that occur and the gradients of their rows in ``enter``.
        """
        r, z, new, a = gates
        rest, slopes = 1 - z, np.empty((*numbers.shape, 3, STATE), dtype=np.float32)
        by_new = new * new
        np.subtract(1, by_new, out=by_new)
        by_new *= rest
        through_new = by_new * r
        np.multiply(through_new * a, 1 - r, out=slopes[:, :, 0])
        rest *= z
        np.multiply(before - new, rest, out=slopes[:, :, 1])
        slopes[:, :, 2] = through_new
        carry, begins = np.ascontiguousarray(self.p["carry"].T), starts.any(axis=1)
        later = np.zeros_like(before)
        for t in range(len(numbers) - 1, -1, -1):
            slopes[t] *= later[t][:, None]
            if t:
                now = np.matmul(slopes[t].reshape(-1, 3 * STATE), carry, out=later[t - 1])
                now += later[t] * z[t]
                now += wanted[t]
                if begins[t]:
                    now[starts[t]] = 0
        rows = slopes.reshape(-1, 3 * STATE)
        np.matmul(before.reshape(-1, STATE).T, rows, out=gradients["carry"])
        np.multiply(by_new, later, out=slopes[:, :, 2])
        return _sum_rows(numbers.ravel(), rows)

    def train(self, texts_: list[np.ndarray], rate: float = 0.01) -> None:
        """One pass of truncated backpropagation over ``texts_``, with Adam."""
        numbers, starts, owner = deal(texts_, LANES)
        state = np.zeros((numbers.shape[1], STATE), dtype=np.float32)
        weights = self.flat()
        self.fill(weights)
        gradient, mean, square = (np.zeros_like(weights) for _ in range(3))
        gradients, entered = self.parts(gradient), self.p["enter"].size
        for step, at in enumerate(range(0, len(numbers), WINDOW), 1):
            n, s, o, state = _busy(numbers, starts, owner, state, at)
            before, gates, state = self.read(n, s, state)
            real = (o >= 0).ravel()
            wanted = np.zeros((n.size, STATE), dtype=np.float32)
            wanted[real] = self.predict(before.reshape(-1, STATE)[real], n.ravel()[real], gradients)[1]
            words, rows = self._trace_back(n, s, before, gates, wanted.reshape(before.shape), gradients)
            # A window holds few of the words, so only their rows are touched.
            for part, which, g in ((slice(entered), words, rows),
                                   (slice(entered, None), slice(None), gradient[entered:, None])):
                g = g / np.float32(real.sum())
                mean[part].reshape(-1, g.shape[1])[which] += g * np.float32(0.1 / 0.9)
                square[part].reshape(-1, g.shape[1])[which] += g * g * np.float32(0.01 / 0.99)
            _adam(weights, mean, square, step, rate)

    def score(self, texts_: list[np.ndarray], lanes: int = 256) -> np.ndarray:
        """The natural log-probability of each text, from its numbers."""
        numbers, starts, owner = deal(texts_, lanes)
        state, out = np.zeros((numbers.shape[1], STATE), dtype=np.float32), np.zeros(len(texts_))
        for at in range(0, len(numbers), WINDOW):
            n, s, o, state = _busy(numbers, starts, owner, state, at)
            before, _, state = self.read(n, s, state)
            real = (o >= 0).ravel()
            logs, _ = self.predict(before.reshape(-1, STATE)[real], n.ravel()[real])
            out += np.bincount(o.ravel()[real], weights=logs, minlength=len(out))
        return out


def _busy(numbers: np.ndarray, starts: np.ndarray, owner: np.ndarray, state: np.ndarray, at: int):
    """One window of what ``deal`` returns, and the state before it, without the lanes that are done."""
    busy = int((owner[at] >= 0).sum())  # Lanes are sorted by length.
    return *(a[at: at + WINDOW, :busy] for a in (numbers, starts, owner)), state[:busy]


def _sum_rows(numbers: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers and the sum of each one's ``rows``, which are overwritten.

    Rows of the same number are added up in pairs, then the sums in pairs, and so on.
    """
    order = np.argsort(numbers.astype(np.uint16), kind="stable")
    _, first, n = np.unique(numbers[order], return_index=True, return_counts=True)
    place = np.arange(len(order)) - np.repeat(first, n)
    while place.any():
        odd = np.flatnonzero(place & 1)
        rows[order[odd - 1]] += rows[order[odd]]
        even = place & 1 == 0
        order, place = order[even], place[even] >> 1
    return numbers[order], rows[order]


def _adam(weights: np.ndarray, mean: np.ndarray, square: np.ndarray, step: int, rate: float, block: int = 1 << 13) -> None:
    """One step of Adam in place, in blocks that stay in the cache.

    The gradient's part has been added to ``mean`` and ``square`` before they fade.
    """
    for at in range(0, len(weights), block):
        w, m, q = (x[at: at + block] for x in (weights, mean, square))
        m *= 0.9
        q *= 0.99
        by = np.sqrt(q)
        by *= (1 - 0.99 ** step) ** -0.5
        by += 1e-6
        np.divide(m, by, out=by)
        by *= rate / (1 - 0.9 ** step)
        w -= by


def deal(texts_: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one behind the other in lanes of similar length, the longest lane first.

    Arrays of ``(time, lane)``: the word's number, whether a text starts, and the
    text's place in the list, -1 after the end of a lane.
    """
    order = sorted(range(len(texts_)), key=lambda i: -len(texts_[i]))
    queue = [(0, k) for k in range(min(lanes, len(order)))]
    dealt: list[list[int]] = [[] for _ in queue]
    for i in order:
        length, k = heapq.heappop(queue)
        dealt[k].append(i)
        heapq.heappush(queue, (length + len(texts_[i]), k))
    lengths = dict((k, length) for length, k in queue)
    dealt = [dealt[k] for k in sorted(lengths, key=lambda k: -lengths[k])]
    shape = (max(lengths.values(), default=0), len(dealt))
    numbers, starts, owner = np.zeros(shape, np.int32), np.zeros(shape, bool), np.full(shape, -1, np.int32)
    for lane, members in enumerate(dealt):
        at = 0
        for i in members:
            numbers[at: at + len(texts_[i]), lane] = texts_[i]
            owner[at: at + len(texts_[i]), lane] = i
            starts[at, lane] = True
            at += len(texts_[i])
    return numbers, starts, owner


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _count_words(batches):
    for batch in batches:
        if len(batch):
            hashes, spellings = map(np.concatenate, zip(*map(tokens, texts(batch.column(0)))))
            # Plain numbers are sorted much faster than their positions, so each spelling class is counted by itself.
            ends = np.cumsum(np.bincount(spellings, minlength=SPELLINGS))[:-1]
            words, counts = zip(*(np.unique(part, return_counts=True)
                                  for part in np.split(hashes[np.argsort(spellings, kind="stable")], ends)))
            yield pa.RecordBatch.from_pydict({
                "word": np.concatenate(words).view(np.int64), "n": np.concatenate(counts),
                "spelling": np.repeat(np.arange(SPELLINGS, dtype=np.int32), [*map(len, words)])})


def _mean_weights(pieces: pd.DataFrame) -> pd.DataFrame:
    """One piece of the weights, averaged over tasks by the tokens they have read."""
    pieces = pieces.sort_values(["tokens", "weights"])
    weights = np.stack([np.frombuffer(w, dtype=np.float32) for w in pieces["weights"]])
    mean = np.average(weights, axis=0, weights=pieces["tokens"]).astype(np.float32)
    return pd.DataFrame({"piece": pieces["piece"].iloc[:1], "tokens": pieces["tokens"].sum(), "weights": [mean.tobytes()]})


def fit(network: Network, numbered: DataFrame, total: int) -> int:
    """Train ``network`` on every row of ``(place, numbers)``, texts of ``total`` tokens; returns the tokens read.

    ``place`` is a hash that deals the texts to rounds and tasks.
    """
    tasks, read = max(1, -(-total // (ROUNDS * TOKENS_PER_TASK))), 0
    for turn in range(ROUNDS):
        shared = numbered.sparkSession.sparkContext.broadcast(network)

        def learn(batches, rate=0.01 / (turn + 1), shared=shared):
            found = sorted(n for batch in batches for n in batch.column(0).to_pylist())
            if found:
                own = copy.deepcopy(shared.value)
                own.train([np.frombuffer(n, dtype=np.uint16).astype(np.int32) for n in found], rate)
                flat = own.flat()
                pieces = [flat[i: i + WEIGHTS_PER_PIECE].tobytes() for i in range(0, len(flat), WEIGHTS_PER_PIECE)]
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array(range(len(pieces)), pa.int32()),
                    "tokens": pa.array([sum(map(len, found)) // 2] * len(pieces), pa.int64()), "weights": pieces})

        schema = "piece int, tokens bigint, weights binary"
        mean = (numbered.where(F.pmod("place", F.lit(ROUNDS)) == turn)
                .repartitionById(tasks, F.pmod(F.floor(F.col("place") / ROUNDS), F.lit(tasks)).cast("int"))
                .select("numbers").mapInArrow(learn, schema).groupBy("piece").applyInPandas(_mean_weights, schema)
                .collect())
        if mean:
            network.fill(np.frombuffer(b"".join(bytes(m.weights) for m in sorted(mean, key=lambda m: m.piece)),
                                       dtype=np.float32))
            read += mean[0].tokens
    return read


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs``.

    ``base_score`` is the log10-probability of the text by word counts alone,
    ``score`` by the model.  A null text counts as empty and consists of its end.
    Rows without ``doc_id`` aren't held out.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _held_out().alias("held_out"), "text")
    training = rows.where("not held_out")
    counts = stage(training.select("text").mapInArrow(_count_words, "word bigint, n bigint, spelling int")
                   .groupBy("word", "spelling").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    known = counts.where(F.col("n") >= total * KNOWN_SHARE).toPandas()
    known = known.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    frequent = known.iloc[:FREQUENT]
    sums = np.zeros((SPELLINGS, 2))
    for row in counts.groupBy("spelling").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        sums[row.spelling] = row.n, row.words
    np.subtract.at(sums[:, 0], frequent["spelling"], frequent["n"])
    np.subtract.at(sums[:, 1], frequent["spelling"], 1)
    order = np.argsort(known["word"].to_numpy().view(np.uint64))
    numbers = np.where(order < FREQUENT, order, -1)
    vocabulary = Vocabulary(known["word"].to_numpy().view(np.uint64)[order], known["n"].to_numpy()[order], numbers,
                            np.log10(sums.sum(axis=1) + 1))

    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def number(batches):
        for batch in batches:
            out = {k: [] for k in ("n_tokens", "known", "counted", "spelled", "rare", "numbers")}
            for text in texts(batch.column(4)):
                words, spelling = tokens(text)
                known_, logs, number_ = shared.value.look_up(words, spelling)
                other = number_ >= FREQUENT
                out["n_tokens"].append(len(words))
                out["known"].append(int(np.count_nonzero(known_)))
                out["counted"].append(float(logs.sum()))
                out["spelled"].append(float(logs[other].sum() - shared.value.log_spelling[spelling[other]].sum()))
                out["rare"].append(words[~known_].view(np.int64))
                out["numbers"].append(number_.astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *(pa.array(v, kinds.get(k)) for k, v in out.items())],
                ["row", "doc_id", "held_out", "place", *out])

    kinds = {"rare": pa.list_(pa.int64()), "numbers": pa.binary()}
    # Rows without an id are dealt by their position, so that they don't all meet in one task.
    place = F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.monotonically_increasing_id()), "text"), 16)
    numbered = stage(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", place.alias("place"), "text")
                     .mapInArrow(number, "row bigint, doc_id bigint, held_out boolean, place bigint, n_tokens bigint, "
                                         "known bigint, counted double, spelled double, rare array<bigint>, numbers binary"),
                     "numbered-texts")
    network = Network(np.r_[np.pad(frequent["n"].to_numpy(), (0, FREQUENT - len(frequent))), sums[:, 0]])
    fit(network, numbered.where("not held_out").select("place", "numbers"), total)
    model = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        for batch in batches:
            logs = model.value.score([np.frombuffer(n, dtype=np.uint16).astype(np.int32) for n in batch.column(7).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], pa.array(logs / np.log(10))],
                                             [*batch.schema.names[:7], "model"])

    # Numbers are small for the work they make, so tasks are sized by tokens; sorted rows give the same sums in every run.
    tasks = max(1, -(-(numbered.agg(F.sum("n_tokens")).first()[0] or 0) // TOKENS_PER_TASK))
    scored = stage(numbered.repartitionById(tasks, F.pmod("place", F.lit(tasks)).cast("int")).sortWithinPartitions("row")
                   .select("row", "doc_id", "held_out", "n_tokens", "known", "counted", "spelled", "numbers")
                   .mapInArrow(score, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, "
                                      "counted double, spelled double, model double"), "scored-texts")
    rare = (numbered.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("model") + F.col("spelled") + more).alias("score"))


def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    return score_texts(read_table(spark, root, "documents"))
