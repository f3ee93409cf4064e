"""Log-probabilities of whole texts: exact word counts and an attention model for what counts can't tell.

A text is its words in lower case and one end. Two predictions of each word are
mixed: an attention model spells it from subword ids, knowing the words before
it, and counts tell how often it occurs in all training documents. The first
follows the text's language and can spell words never seen; the second knows
rare words that no sample shows. Subword ids that often stand together in a word
are joined into one, so texts are shorter and the model sees more of them.

Tasks read runs of documents, score them with the attention model and keep, per
run, each distinct word once. Those are counted over the corpus by a grouped
sum, and the counts go back to the runs that hold the word. So a word in every
document costs one row per run, not one per document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmpulse.llm import attention
from firmpulse.llm.byte_encoding import load_encoding
from firmpulse.llm.labels import fit_in_task, held_out, spread_passages
from firmpulse.llm.scoring import sum_tables
from firmpulse.llm.storage import use_checkpoints
from firmpulse.llm.text import Texts, gather, packed, per_document, texts_of, unpacked, words_of
from firmpulse.llm.vocabulary import PieceCache

HELD_OUT_PARTS = 10
SAMPLE_ROWS = 2000  # texts of the first, small training
SAMPLE_CHARS = 6000
RUN_BYTES = 1 << 23
COUNT_SHARE = 0.4  # weight of the counts in the mixture, the attention model has the rest
JOINS = 2048  # pairs of ids that get an id of their own, at most, in each round
JOIN_ROUNDS = 4
JOIN_COUNT = 50  # times a pair occurs in the first training's texts to get one
_PART_BYTES = 1 << 20
_TRAIN_BYTES = 1 << 22
_SLICES = 64  # parts in which tasks' models are added up
_STEPS = 512  # stored chances are whole multiples of one such part
_END_WORD = np.uint64(1)  # stands for the end of a text among the words' hashes
_LN10 = float(np.log(10))


def join_pairs(ids: np.ndarray, joins: tuple[bytes, ...], first_new: int) -> np.ndarray:
    """``ids`` with neighbours put together that ``joins`` lists, round by round; new ids count on from ``first_new``."""
    for listed in joins:
        pairs = np.frombuffer(listed, np.int64)
        here = (ids[:-1] << 32) | ids[1:]
        at = np.minimum(np.searchsorted(pairs, here), len(pairs) - 1)
        hit = pairs[at] == here
        # Of pairs that overlap, every second one counts from the left.
        place = np.arange(len(hit))
        before = np.maximum.accumulate(np.where(hit, -1, place)) if len(hit) else place
        chosen = np.flatnonzero(hit & ((place - before) % 2 == 1))
        ids = ids.copy()
        ids[chosen] = first_new + at[chosen]
        ids = np.delete(ids, chosen + 1)
        first_new += len(pairs)
    return ids


def common_pairs(ids: np.ndarray, begins: np.ndarray) -> tuple[bytes, ...]:
    """The pairs within words worth an id of their own, as they are common in ``ids``; later rounds join what earlier ones made."""
    joins: list[bytes] = []
    begins = begins[:-1]  # without the end, which is like a word's begin here: nothing is joined to what stands before it
    ids = np.where(ids == len(begins), np.argmax(begins), ids)
    for _ in range(JOIN_ROUNDS):
        here = ((ids[:-1] << 32) | ids[1:])[~begins[ids[1:]]]
        pairs, count = np.unique(here, return_counts=True)
        common = np.flatnonzero(count >= JOIN_COUNT)
        common = np.sort(common[np.argsort(-count[common], kind="stable")[:JOINS]])
        if not len(common):
            break
        joins.append(pairs[common].tobytes())
        ids = join_pairs(ids, (joins[-1],), len(begins))
        begins = np.concatenate([begins, begins[pairs[common] >> 32]])
    return tuple(joins)


@functools.lru_cache(maxsize=4)
def _speller(rank_file: str, joins: tuple[bytes, ...] = ()) -> tuple[PieceCache, np.ndarray]:
    """Subword ids of words, each with the space before it, and which ids begin a word; the last is the end id."""
    encoding = load_encoding(rank_file)
    size = encoding.max_token_value + 1
    begins = np.zeros(size, dtype=bool)
    for token in encoding.token_byte_values():
        begins[encoding.encode_single_token(token)] = token.startswith(b" ")
    for listed in joins:
        begins = np.concatenate([begins, begins[np.frombuffer(listed, np.int64) >> 32]])

    def encode(words: list[str]) -> list[list[int]]:
        found = [encoding.encode_ordinary(" " + w) for w in words]
        if not joins:
            return found
        ids = join_pairs(np.fromiter((i for word in found for i in word), np.int64), joins, size)
        edges, ids = [*np.flatnonzero(begins[ids]).tolist(), len(ids)], ids.tolist()
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    return PieceCache(encode), np.append(begins, True)


@dataclass
class Spelled:
    """Texts laid out for the attention model: ids, each text's first id, and each word's first and last place."""

    ids: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def spell(texts: Texts, words, rank_file: str, joins: tuple[bytes, ...] = ()) -> Spelled:
    """Ids of lower-cased ``texts``, each text opened and closed by an end id."""
    cache, begins = _speller(rank_file, joins)
    at, n = cache.lookup(texts.data, words.start, words.end, words.hash)
    # Before each text's words stands its opening id, behind them the closing one.
    shift = 1 + 2 * words.doc
    end = np.cumsum(n) + shift
    first = np.concatenate([[0], np.cumsum(per_document(n, words.first) + 2)])
    ids = np.full(int(first[-1]), len(begins) - 1, dtype=np.int64)
    inner = np.ones(len(ids), dtype=bool)
    inner[first[:-1]] = inner[first[1:] - 1] = False
    ids[inner] = gather(cache.ids, at, n)
    return Spelled(ids, first, end - n, end)


def _laid_out(column: pa.Array | pa.ChunkedArray, rank_file: str, joins: tuple[bytes, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and each text's first id."""
    ids, first = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for texts in texts_of(column, _PART_BYTES):
        texts = texts.lower()
        spelled = spell(texts, words_of(texts), rank_file, joins)
        ids.append(spelled.ids)
        first.append(spelled.first[1:] + first[-1][-1])
    return np.concatenate(ids), np.concatenate(first)


def _first_model(texts: pa.ChunkedArray, rank_file: str) -> attention.AttentionModel:
    """A model of a few texts, with the pairs of ids that are common in them joined."""
    joins = common_pairs(_laid_out(texts, rank_file)[0], _speller(rank_file)[1])
    model = attention.train(*_laid_out(texts, rank_file, joins), _speller(rank_file, joins)[1])
    model.joins = joins
    return model


def fit_attention(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> attention.AttentionModel:
    """Train on the whole text of every document outside the held-out part.

    A first model from about ``SAMPLE_ROWS`` texts gives all tasks the same
    start. Every task then trains a copy of it on all its documents and counts
    their ids. The copies are averaged by the number of ids each has read, and
    the counts give each id's share in its class.
    """
    known = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text")).where((F.length("text") > 0) & ~held_out("key", HELD_OUT_PARTS))
    slot = F.pmod(F.xxhash64("key"), F.lit(1 << 30))
    sample = known.where(slot < int(min(1.0, 1.2 * SAMPLE_ROWS / max(known.count(), 1)) * (1 << 30))).limit(2 * SAMPLE_ROWS)
    first_model = fit_in_task(
        sample.select(spread_passages(F.col("text"), SAMPLE_CHARS).alias("text")),
        lambda table: _first_model(table["text"], rank_file),
    )
    names = sorted(first_model.parameters)
    n_ids = len(first_model.class_of)
    size = n_ids + sum(first_model.parameters[n].size for n in names)
    padded = -(-size // _SLICES) * _SLICES

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(padded, np.float32)
        for batch in batches:
            for texts in texts_of(batch.column(0), _TRAIN_BYTES):
                ids, first = _laid_out(batch.column(0).slice(texts.first, len(texts)), rank_file, first_model.joins)
                model = attention.train(ids, first, _speller(rank_file, first_model.joins)[1], epochs=1, start=first_model, at_once=512)
                total[:n_ids] += np.bincount(ids, minlength=n_ids)
                total[n_ids:size] += np.float32(len(ids)) * np.concatenate([model.parameters[n].ravel() for n in names])
        if total.any():
            parts = [p.tobytes() for p in total.reshape(_SLICES, -1)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts)], names=["part", "sums"])

    summed = sum_tables(known.select("text").mapInArrow(further, "part int, sums binary"), padded, _SLICES)
    counts = summed[:n_ids].astype(float)
    if not counts.any():
        return first_model
    first_model.share = attention.log_shares(counts, first_model.class_of)
    at = n_ids
    for name in names:
        old = first_model.parameters[name]
        first_model.parameters[name] = (summed[at : at + old.size] / np.float32(counts.sum())).reshape(old.shape)
        at += old.size
    return first_model


def stored(chances: np.ndarray) -> tuple[bytes, bytes]:
    """Chances in two bytes each; those too small for that, of long unseen words, are kept whole in a list of their own."""
    steps = np.round(chances * _STEPS)
    small = steps <= -(1 << 15)
    return packed(np.where(small, -(1 << 15), steps).astype(np.int16)), packed(chances[small].astype(np.float32))


def restored(steps: bytes, whole: bytes) -> np.ndarray:
    """The chances that ``stored`` took in, to the nearest step."""
    found = unpacked(steps, np.int16).astype(float)
    small = found == -(1 << 15)
    found /= _STEPS
    found[small] = unpacked(whole, np.float32)
    return found


def word_chances(texts: Texts, words, model: attention.AttentionModel, rank_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Log10-probability of every word, and of every text's end, by the attention model alone.

    A word is its ids given that a word begins, and that another one (or the
    end) begins after it; over all words these add up to one at most.
    """
    s = spell(texts, words, rank_file, model.joins)
    chance, begins = model.score(s.ids, s.first)
    sums = np.concatenate([[0.0], np.cumsum(chance, dtype=float)])
    last = s.first[1:] - 1
    return (sums[s.end] - sums[s.start] - begins[s.start] + begins[s.end]) / _LN10, (chance[last] - begins[last]) / _LN10


def score_documents(
    docs: DataFrame, model: attention.AttentionModel, rank_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every row of ``docs``; learn counts from the rows outside the held-out part.

    Returns ``id_column, held_out, n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 by
    smoothed word counts alone) and ``score`` (log10 by the whole model). Null
    and empty texts are their end alone. Repeated rows count as often as they
    occur. Other columns of ``docs`` are not read.
    """
    use_checkpoints(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("held_out", held_out("id", HELD_OUT_PARTS))
    schema = T.StructType(
        [
            T.StructField("run", T.LongType()),
            T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)),
            T.StructField("held_out", T.ArrayType(T.BooleanType())),
            T.StructField("n_tokens", T.ArrayType(T.LongType())),
            T.StructField("words", T.ArrayType(T.LongType())),
            T.StructField("trained", T.ArrayType(T.IntegerType())),
            T.StructField("places", T.BinaryType()),
            T.StructField("chances", T.BinaryType()),
            T.StructField("small_chances", T.BinaryType()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 33
        longs = pa.list_(pa.int64())
        for batch in batches:
            types = [pa.int64(), pa.list_(batch.column(0).type), pa.list_(pa.bool_()), longs, longs, pa.list_(pa.int32()), *[pa.binary()] * 3]
            for whole in texts_of(batch.column(1), RUN_BYTES):
                rows = slice(whole.first, whole.first + len(whole))
                held = np.asarray(batch.column(2).to_numpy(zero_copy_only=False)[rows], dtype=bool)
                hashes, chances, n_tokens = [], [], []
                for texts in texts_of(batch.column(1).slice(whole.first, len(whole)), _PART_BYTES):
                    texts = texts.lower()
                    words = words_of(texts)
                    by_word, by_end = word_chances(texts, words, model, rank_file)
                    behind = words.first[1:]  # the end comes after a text's last word
                    hashes.append(np.insert(words.hash, behind, _END_WORD))
                    chances.append(np.insert(by_word, behind, by_end))
                    n_tokens.append(np.diff(words.first) + 1)
                n = np.concatenate(n_tokens)
                distinct, place, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
                order = np.argsort(-count, kind="stable")  # frequent words first, so that most places are small numbers
                distinct, place = distinct[order], np.argsort(order).astype(np.uint32)[place]
                trained = np.bincount(place, np.repeat(~held, n), minlength=len(distinct)).astype(np.int32)
                columns = [[run], [batch.column(0).slice(rows.start, len(whole)).to_pylist()], [held], [n], [distinct.view(np.int64)], [trained]]
                columns += [[packed(place)], *([part] for part in stored(np.concatenate(chances)))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)
                run += 1

    runs = docs.mapInArrow(read, schema).checkpoint()
    words = runs.select("run", F.posexplode(F.arrays_zip("words", "trained")).alias("place", "word"))
    words = words.select("run", "place", F.col("word.words").alias("word"), F.col("word.trained").alias("trained"))
    counts = words.where("trained > 0").groupBy(F.col("word").alias("counted")).agg(F.sum("trained").alias("n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    n_train, n_distinct = int(total["n"]), int(total["v"])
    known = words.join(counts, F.col("word") == F.col("counted")).groupBy(F.col("run").alias("its_run"))
    known = known.agg(F.collect_list("place").alias("at"), F.collect_list("n").alias("n"))  # in the same order
    joined = runs.drop("words", "trained").join(known, F.col("run") == F.col("its_run"), "left")
    joined = joined.select("ids", "held_out", "n_tokens", "places", "chances", "small_chances", "at", "n")
    result = T.StructType(
        [
            T.StructField(id_column, docs.schema["id"].dataType),
            T.StructField("held_out", T.BooleanType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_known", T.LongType()),
            T.StructField("train_tokens", T.LongType()),
            T.StructField("base_score", T.DoubleType()),
            T.StructField("score", T.DoubleType()),
        ]
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = COUNT_SHARE if n_train else 0.0
        for batch in batches:
            for row in range(batch.num_rows):
                ids, held, n_tokens, places, chances, small, at, n = (c[row] for c in batch.columns)
                place = unpacked(places.as_py(), np.uint32)
                chance = restored(chances.as_py(), small.as_py())
                count = np.zeros(int(place.max()) + 1)
                if at.is_valid:
                    count[at.values.to_numpy()] = n.values.to_numpy()
                base = np.log10((count + 0.1) / (n_train + 0.1 * (n_distinct + 1)))
                with np.errstate(divide="ignore"):  # a word never counted has the attention model's part alone
                    counted = np.log(seen * count / max(n_train, 1))
                # Added as logarithms: the chance of a long unseen word is too small for a plain number.
                score = np.logaddexp(counted[place], np.log1p(-seen) + chance * _LN10) / _LN10
                first = np.concatenate([[0], np.cumsum(n_tokens.values.to_numpy())])
                n_docs = len(first) - 1
                columns = [ids.values, held.values, n_tokens.values, pa.array(per_document((count > 0).astype(np.int64)[place], first))]
                columns += [pa.array(np.full(n_docs, n_train)), pa.array(per_document(base[place], first)), pa.array(per_document(score, first))]
                yield pa.RecordBatch.from_arrays(columns, names=result.names)

    return joined.mapInArrow(finish, result)
