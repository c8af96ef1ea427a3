"""Language-model scores by a log-bilinear model, trained with noise-contrastive estimation.

The model predicts the next word from the two before it. Words of the vocabulary, which grows with the
square root of the training text, and the end of a text have vectors of their own; rarer and unseen words
share the vectors of their endings, and within an ending are weighted by their counts. The vectors of a
context, scaled by place, add up to a vector whose products with the target vectors are the scores.

Targets are grouped by frequency. The chance of a target is that of its group times its own within the
group, so that chances add up to one at the cost of about the square root of the vocabulary.

Every word of the training texts is an example. Training goes in rounds: tasks start from the same
vectors, each learns from its share of the texts, and their changes are averaged.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondtape.llm.pieces import in_batches
from bondtape.llm.scratch import saved

END = b""  # no word is empty
ENDINGS = 64
COMMON = 1 << 18  # words whose counts every task holds at least; the counts of all others are joined
DIMS, ROUNDS, BLOCK = 32, 6, 1024


class Network(NamedTuple):
    """Vectors of all units, which are words and endings by falling count, and of groups of units.

    Rows of ``table``: contexts by unit, targets by unit, targets by group, scales of the two places. The
    last number of a target is a bias. ``starts`` has the first unit of each group, and the number of units.
    """

    table: np.ndarray
    pace: np.ndarray  # squared slopes so far, by row
    share: np.ndarray  # of the training tokens, by unit
    starts: np.ndarray

    def hidden(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The vectors of contexts, with a one for the bias."""
        out = self.table.take(one, 0) * self.table[-2] + self.table.take(two, 0) * self.table[-1]
        out[:, -1] = 1
        return out

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """The group of each unit, and each group's share of the training tokens."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), np.add.reduceat(self.share, self.starts[:-1])


class Lexicon(NamedTuple):
    """Common words, which are looked up at once, and the units of these and all other words."""

    places: dict[bytes, int]  # of the common words, from 0
    counts: np.ndarray  # in the training texts, by place
    unit_of: np.ndarray  # by place, and one more for words without a place
    units: dict[bytes | int, int]  # of words, and of endings by number

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The places of ``words``, -1 for those that are not common, and their units."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int32, len(words))
        ids = self.unit_of[places]
        for k in np.flatnonzero(places < 0).tolist():
            ids[k] = _unit(words[k], self.units)
        return places, ids

    def text_start(self) -> np.ndarray:
        """Two marks that stand before each text: the complement of the end's unit."""
        return np.full(2, ~self.units[END], np.int32)


class LanguageModel(NamedTuple):
    """``counts`` has every training word (word, n); the rest grows with the vocabulary."""

    counts: DataFrame
    tokens: int
    words: int
    lexicon: Lexicon
    network: Network
    log_size: np.ndarray  # log10 of the smoothed count of all words that share a unit; 0 for a word's own

    @property
    def units(self) -> dict[bytes | int, int]:
        return self.lexicon.units


def _ending(word: bytes) -> int:
    return zlib.crc32(word.rstrip(b".,;:!?")[-3:]) % ENDINGS


def _words(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _unit(word: bytes, units: dict[bytes | int, int]) -> int:
    return units[word] if word in units else units[_ending(word)]


def lexicon(common: dict[bytes, int], units: dict[bytes | int, int]) -> Lexicon:
    """``common`` has the counts of common words."""
    unit_of = np.fromiter((*(_unit(word, units) for word in common), 0), np.int32, len(common) + 1)
    return Lexicon({word: k for k, word in enumerate(common)}, np.fromiter(common.values(), float, len(common)), unit_of, units)


def _texts(docs: DataFrame, *names: str) -> DataFrame:
    return docs.select(*names, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """word, n and the ending class of every distinct word; the end of each text counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("ending", pa.int32())])
        seen = Counter()

        def emptied() -> Iterator[pa.RecordBatch]:
            yield from in_batches(((w, n, _ending(w)) for w, n in seen.items()), schema, lambda r: 64 + len(r[0]))
            seen.clear()

        for batch in batches:
            for text in batch.column(0):
                seen.update(_words(text.as_py()))
                if len(seen) > 500_000:
                    yield from emptied()
        yield from emptied()

    parts = _texts(docs).mapInArrow(count, "word binary, n long, ending int")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.first("ending").alias("ending"))


def unit_texts(docs: DataFrame, known: Lexicon) -> DataFrame:
    """The units of all texts, some thousand words a row, dealt to the rounds: round and ids."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, known = pa.schema([("round", pa.int32()), ("ids", pa.binary())]), shared.value
        start = known.text_start()

        def rows() -> Iterator[tuple]:
            held, size, k = [], 0, 0
            for batch in batches:
                for text in batch.column(0):
                    held += [start, known.look_up(_words(text.as_py()))[1]]
                    size += len(held[-1])
                    if size >= 1 << 14:
                        yield k % ROUNDS, np.concatenate(held).tobytes()
                        held, size, k = [], 0, k + 1
            if held:
                yield k % ROUNDS, np.concatenate(held).tobytes()

        yield from in_batches(rows(), schema, lambda r: len(r[1]))

    return _texts(docs).mapInArrow(number, "round int, ids binary")


def untrained(n: np.ndarray) -> Network:
    """A network that gives each unit its share of the counts ``n``, which fall."""
    share = (n + 0.5) / (n.sum() + 0.5 * len(n))
    reach = np.cumsum(np.sqrt(share))
    _, starts = np.unique((reach / reach[-1] * 0.6 * np.sqrt(len(n))).astype(int), return_index=True)
    table = np.zeros((2 * len(n) + len(starts) + 2, DIMS), np.float32)
    table[: len(n), :-1] = np.random.default_rng(11).normal(0, 0.1, (len(n), DIMS - 1))
    table[-2:, :-1] = 1
    return Network(table, np.ones(len(table), np.float32), share, np.append(starts, len(n)))


def learn(network: Network, texts: Iterable[np.ndarray], rate: float, batch: int = 1024, noise: int = 24) -> np.ndarray:
    """Changes ``table`` and ``pace`` by every word of ``texts``; returns how often each row took part.

    Each step tells the observed units, and their groups, from ``noise`` others drawn by their frequency.
    Rows with steep slopes so far move less.
    """
    table, pace, share, starts = network
    rng, used, count = np.random.default_rng(5), np.zeros(len(table), np.float32), len(share)
    (group, group_share), even, small = network.groups(), np.float32(np.log(noise)), np.min_scalar_type(len(table))
    levels = [(count, np.cumsum(share)), (2 * count, np.cumsum(group_share))]
    for ids in texts:
        at, ids = np.flatnonzero(ids >= 0), np.where(ids < 0, ~ids, ids)
        at = rng.permutation(at)
        for k in range(0, len(at), batch):
            part = at[k : k + batch]
            one, two, seen = ids[part - 2], ids[part - 1], ids[part]
            drawn = np.concatenate([first + np.minimum(np.searchsorted(reach, rng.random(noise) * reach[-1], side="right"), len(reach) - 1) for first, reach in levels])
            rows = np.concatenate([one, two, count + seen, 2 * count + group[seen], drawn, [len(table) - 2, len(table) - 1]])
            vectors, n = table.take(rows, 0), len(part)
            first, second, word, family, others = np.split(vectors[:-2], [n, 2 * n, 3 * n, 4 * n])
            hidden = first * table[-2] + second * table[-1]
            hidden[:, -1] = 1
            with np.errstate(over="ignore"):
                off = [-1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, v) - even))[:, None] for v in (word, family)]
                offs = 1 / (1 + np.exp(even - hidden @ others.T))
            back = off[0] * word + off[1] * family + offs @ others
            back[:, -1] = 0
            slopes = np.empty_like(vectors)
            np.multiply(back, table[-2], out=slopes[:n])
            np.multiply(back, table[-1], out=slopes[n : 2 * n])
            np.multiply(off[0], hidden, out=slopes[2 * n : 3 * n])
            np.multiply(off[1], hidden, out=slopes[3 * n : 4 * n])
            slopes[4 * n : -2] = offs.T @ hidden
            slopes[-2:] = np.einsum("ij,ij->j", back, first), np.einsum("ij,ij->j", back, second)
            order = np.argsort(rows.astype(small), kind="stable")
            rows = rows[order]
            start = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            rows, slopes = rows[start], np.add.reduceat(slopes.take(order, 0), start, axis=0)
            pace[rows] += np.einsum("ij,ij->i", slopes, slopes) / DIMS
            table[rows] -= (rate / np.sqrt(pace[rows]))[:, None] * slopes
            used[rows] += 1
    return used


def _log_shares(hidden: np.ndarray, targets: np.ndarray, base: np.ndarray, own: np.ndarray) -> np.ndarray:
    """log of the share that target ``own`` has of all ``targets``, by row of ``hidden``."""
    scores = hidden @ targets.T
    scores += base
    if scores.max() > 80 or scores.min() < -80:
        scores -= scores.max(1, keepdims=True)
    mine = scores[np.arange(len(own)), own]
    return mine - np.log(np.exp(scores, out=scores) @ np.ones(len(targets), np.float32))


def log_chances(network: Network, one: np.ndarray, two: np.ndarray, seen: np.ndarray, step: int = 1 << 15) -> np.ndarray:
    """log P(seen | one, two) by the vectors alone, for arrays of units."""
    table, _, share, starts = network
    count, log_share, (group, group_share) = len(share), np.log(share).astype(np.float32), network.groups()
    targets = table[count:-2]
    log_group, out = np.log(group_share).astype(np.float32), np.empty(len(seen), np.float32)
    for at in range(0, len(seen), step):
        order = at + np.argsort(group[seen[at : at + step]].astype(np.min_scalar_type(len(starts))), kind="stable")
        own = seen[order]
        hidden = network.hidden(one[order], two[order])
        found = np.concatenate([_log_shares(hidden[k : k + 2048], targets[count:], log_group, group[own[k : k + 2048]]) for k in range(0, len(own), 2048)])
        ends = np.searchsorted(group[own], np.arange(len(starts)))
        for k in np.flatnonzero((np.diff(ends) > 0) & (np.diff(starts) > 1)):
            rows, units = slice(ends[k], ends[k + 1]), slice(starts[k], starts[k + 1])
            found[rows] += _log_shares(hidden[rows], targets[units], log_share[units], own[rows] - starts[k])
        out[order] = found
    return out


def log_mixed(network: Network, tokens: int, one: np.ndarray, two: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """log10 P(seen | one, two); the less text there was, the more the plain shares count."""
    doubt = 1 / (1 + tokens / 50_000)
    return np.log10((1 - doubt) * np.exp(log_chances(network, one, two, seen), dtype=float) + doubt * network.share[seen])


def fit(texts: DataFrame, network: Network, tokens: int) -> Network:
    """Trains on rows of ``unit_texts``: each word is an example once, or several times if there are few.

    Tasks grow in number as the table does in size, so that their changes grow in proportion to the texts.
    """
    tasks, passes = -(-int(tokens**0.5) // 800), min(10, max(1, 2_000_000 // max(tokens, 1)))
    for k in range(ROUNDS if tokens else 0):
        held, rate = texts.sparkSession.sparkContext.broadcast(network), 0.1 * (1 - k / ROUNDS)

        def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            old = held.value
            new = old._replace(table=old.table.copy(), pace=old.pace.copy())
            part = (np.frombuffer(ids.as_py(), np.int32) for batch in batches for ids in batch.column(0))
            used = learn(new, part if passes == 1 else list(part) * passes, rate)[:, None]
            if used.any():
                out = np.hstack([(new.table - old.table) * used, (new.pace - old.pace)[:, None] * used, used])
                schema = pa.schema([("block", pa.int32()), ("change", pa.binary())])
                yield from in_batches(((at // BLOCK, out[at : at + BLOCK].tobytes()) for at in range(0, len(out), BLOCK)), schema, lambda r: len(r[1]))

        def added(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(change, np.float32) for change in rows["change"])
            return pd.DataFrame({"block": rows["block"][:1], "change": [total.tobytes()]})

        parts = texts.where(F.col("round") == k).select("ids").coalesce(tasks).mapInArrow(changes, "block int, change binary")
        parts = parts.groupBy("block").applyInPandas(added, "block int, change binary").toArrow().sort_by("block")
        if parts.num_rows:
            total = np.frombuffer(b"".join(parts["change"].to_pylist()), np.float32).reshape(-1, DIMS + 2)
            mean = total[:, :-1] / np.maximum(total[:, -1:], 1)
            network = network._replace(table=network.table + mean[:, :-1], pace=network.pace + mean[:, -1])
        held.unpersist()
    return network


def train(docs: DataFrame) -> LanguageModel:
    """Learns from all texts of ``docs``; a null text is empty, other columns are ignored."""
    counts = saved(word_counts(docs))
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = int(2 * tokens**0.5)
    most = counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(max(COMMON, vocabulary)).select("word", "n").toArrow()
    common = dict(zip(most["word"].to_pylist(), most["n"].to_pylist()))
    n = {END: 0} | dict(islice(common.items(), vocabulary))
    size = np.full(ENDINGS, 0.5)  # for the words that training has not seen
    others = dict.fromkeys(range(ENDINGS), 0)
    for ending, total, different in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        size[ending] += total + 0.5 * different
        others[ending] += total
    for word in n if tokens else ():
        size[_ending(word)] -= n[word] + 0.5
        others[_ending(word)] -= n[word]
    n |= others
    units = {unit: k for k, unit in enumerate(sorted(n, key=n.get, reverse=True))}
    log_size = np.array([np.log10(size[unit]) if isinstance(unit, int) else 0.0 for unit in units])
    known = lexicon(common, units)
    network = fit(saved(unit_texts(docs, known)), untrained(np.array([n[unit] for unit in units], float)), tokens)
    return LanguageModel(counts.select("word", "n"), int(tokens), int(words), known, network, log_size)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, base_score and score.

    Tokens are the words of a text, A-Z in lower case, and its end; ``n_known`` of them occur in the
    training texts. ``base_score`` is the log10 probability by smoothed word counts, ``score`` that of
    the model. A null or empty text is its end alone. Repeated rows are scored each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    held = docs.sparkSession.sparkContext.broadcast((model.lexicon, model.network, model.log_size))
    all_words, tokens = float(np.log10(model.tokens + 0.5 * (model.words + 1))), model.tokens

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, network, log_size = held.value
        logs, text_start = np.append(np.log10(known_words.counts + 0.5), 0), known_words.text_start()
        shared = np.fromiter((isinstance(unit, int) for unit in known_words.units), bool, len(known_words.units))
        schema = None

        def together(texts: list[tuple]) -> Iterator[tuple]:
            """Results of some texts, given as row, doc_id and words."""
            found = [known_words.look_up(words) for _, _, words in texts]
            ids = np.concatenate([part for _, units in found for part in (text_start, units)])
            at, ids = np.flatnonzero(ids >= 0), np.where(ids < 0, ~ids, ids)
            seen, places = ids[at], np.concatenate([places for places, _ in found])
            listed, log = places >= 0, logs[places]
            of_model = log_mixed(network, tokens, ids[at - 2], ids[at - 1], seen) - log_size[seen] + np.where(shared[seen], log, 0)
            start = np.cumsum([0] + [len(words) for _, _, words in texts[:-1]])
            sums = (np.add.reduceat(x, start).tolist() for x in (listed.astype(int), log, of_model))
            for (row, doc, words), first, known, base, own in zip(texts, start, *sums):
                yield row, doc, None, len(words), known, base - len(words) * all_words, own
                for word, n in Counter(words[k] for k in np.flatnonzero(~listed[first : first + len(words)])).items():
                    yield row, None, word, n, 0, 0.0, 0.0

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            texts, size = [], 0
            for row, doc, text in zip(*batch.columns):
                texts.append((row.as_py(), doc.as_py(), _words(text.as_py())))
                size += len(texts[-1][2])
                if size >= 1 << 15:
                    yield from together(texts)
                    texts, size = [], 0
            if texts:
                yield from together(texts)

        for batch in batches:
            schema = schema or pa.schema([("row", pa.int64()), batch.schema.field(1), ("word", pa.binary()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
            yield from in_batches(rows(batch), schema, lambda r: 64 + len(r[2] or b""))

    texts = _texts(docs, F.monotonically_increasing_id().alias("row"), "doc_id")
    parts = saved(texts.mapInArrow(score, f"row long, doc_id {kind}, word binary, n_tokens long, n_known long, base_score double, score double"))
    # Only words outside the common ones are joined, so no key holds many rows.
    n = F.coalesce("n", F.lit(0))
    log = (F.col("n_tokens") * F.log10(n + 0.5)).alias("log")
    others = parts.where("word IS NOT NULL").join(model.counts, "word", "left").select("row", F.when(n > 0, F.col("n_tokens")).otherwise(0).alias("known"), log)
    others = others.groupBy("row").agg(F.sum("known").alias("known"), F.sum("log").alias("log"))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return parts.where("word IS NULL").join(others, "row", "left").select("doc_id", "n_tokens", added("n_known", "known"), added("base_score", "log"), added("score", "log"))
