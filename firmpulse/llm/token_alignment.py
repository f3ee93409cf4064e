"""How the tokens of two tokenizers line up, and which pairs are linked across the corpus.

Both tokenizers cut the same bytes, so each encoding is a row of end offsets.
Most stretches are one to one: there both rows agree at a constant shift of
their indices. ``align`` compares them at the current shift in steps that double
while they agree and halve when they don't, jumps the whole stretch, walks
through the irregular group that follows and goes on at the new shift.

Both tokenizers also cut before a space that follows a visible character, so
equal words align alike: each task aligns the distinct words it meets once.
Pairs are counted per run of documents first, then over the corpus, and the
counts go back to the runs that hold the pair; a pair in every document costs
one row per run.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmpulse.llm.byte_encoding import encode_text, load_encoding
from firmpulse.llm.piece_encoding import MARKER, load_model
from firmpulse.llm.storage import use_checkpoints
from firmpulse.llm.text import Texts, gather, packed, per_document, span_hashes, texts_of, unpacked
from firmpulse.llm.vocabulary import safe_pieces

RUN_BYTES = 1 << 23
_PART_BYTES = 1 << 20
_WORDS_KEPT = 500_000
_SIDE = 1 << 32  # a pair of ids is one number: the first side's id times this, plus the second's


def align(one: list[int], two: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two encodings of the same bytes, given the end offset of every token.

    Returns the linked tokens' indices on both sides, in order, and whether a
    group ends with the link, that is, both tokens end at the same byte.
    """
    at, partner, run, ends = [], [], [], []
    i = j = 0
    n = len(one)
    while i < n:
        # One to one at the shift j - i: double the step while the ends agree, then halve it.
        begin, step = i, 1
        while step and one[i : i + step] == two[j : j + step] and i < n:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if i + step <= n and one[i : i + step] == two[j : j + step]:
                i, j = i + step, j + step
        i = min(i, n)
        if i > begin:
            at.append(begin)
            partner.append(j - (i - begin) if i < n else len(two) - (i - begin))
            run.append(i - begin)
            ends.append(True)
        if i >= n:
            break
        while True:  # an irregular group: the token that ends first gives way
            a, b = one[i], two[j]
            at.append(i)
            partner.append(j)
            run.append(1)
            ends.append(a == b)
            i, j = i + (a <= b), j + (b <= a)
            if a == b:
                break
    run = np.array(run, dtype=np.int64)
    within = np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)
    return np.repeat(np.array(at, np.int64), run) + within, np.repeat(np.array(partner, np.int64), run) + within, np.repeat(np.array(ends, bool), run)


@functools.lru_cache(maxsize=4)
def _piece_bytes(model_path: str) -> list[bytes]:
    """The bytes of every piece, with markers as spaces."""
    model = load_model(model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)]


@functools.lru_cache(maxsize=4)
def _token_lengths(rank_file: str) -> np.ndarray:
    encoding = load_encoding(rank_file)
    lengths = np.zeros(encoding.max_token_value + 1, np.int64)
    for token in encoding.token_byte_values():
        lengths[encoding.encode_single_token(token)] = len(token)
    return lengths


class AlignedWords:
    """Words met so far, by hash: their numbers of tokens and groups, linked pairs and groups written out.

    ``sizes`` has a row per word: tokens on both sides, groups, links, bytes
    of the groups' text, and whether the second side has other bytes.
    """

    def __init__(self, rank_file: str, model_path: str):
        self.rank_file, self.model_path = rank_file, model_path
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.sizes = np.zeros((0, 6), np.int64)
        self.links = np.zeros(0, np.int64)
        self.groups = np.zeros(0, np.uint8)
        self.first_link = np.zeros(0, np.int64)
        self.first_byte = np.zeros(0, np.int64)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each word's row; words are spans of ``data`` that begin with a space."""
        if len(self.keys) > _WORDS_KEPT:
            self.clear()
        distinct, first, back = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            self._add([raw[s:e] for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.place = np.insert(self.place, at[new], len(self.sizes) - len(new) + np.arange(len(new)))
            at = np.searchsorted(self.keys, distinct)
        return self.place[at][back]

    def _add(self, words: list[bytes]) -> None:
        encoding, model, piece_bytes = load_encoding(self.rank_file), load_model(self.model_path), _piece_bytes(self.model_path)
        texts = [w.decode() for w in words]
        one = [encode_text(encoding, t) for t in texts]
        alone = [model.piece_to_id(MARKER)]
        two = [ids if len(t) > 1 else alone for t, ids in zip(texts, model.encode([t[1:] for t in texts], num_threads=1))]
        other = np.array([b"".join([piece_bytes[i] for i in ids]) != w for ids, w in zip(two, words)])
        two = [[] if x else ids for ids, x in zip(two, other)]
        one = [[] if x else ids for ids, x in zip(one, other)]
        n_one, n_two = (np.fromiter(map(len, side), np.int64, len(words)) for side in (one, two))
        flat_one, flat_two = (np.fromiter((i for ids in side for i in ids), np.int64) for side in (one, two))
        piece_lengths = np.fromiter(map(len, piece_bytes), np.int64, len(piece_bytes))
        i, j, end = align(np.cumsum(_token_lengths(self.rank_file)[flat_one]).tolist(), np.cumsum(piece_lengths[flat_two]).tolist())
        word = np.repeat(np.arange(len(words)), n_one)[i] if len(i) else i
        n_links, n_groups = np.bincount(word, minlength=len(words)), np.bincount(word[end], minlength=len(words))
        # The groups written out: "a1,a2|b1;" for each, ids in decimal.
        close_i, close_j = i[end] + 1, j[end] + 1
        text_one, text_two = list(map(str, flat_one.tolist())), list(map(str, flat_two.tolist()))
        parts, a, b = [], 0, 0
        for to_a, to_b in zip(close_i.tolist(), close_j.tolist()):
            parts.append(f"{text_one[a]}|{text_two[b]};" if to_a - a == 1 == to_b - b else f"{','.join(text_one[a:to_a])}|{','.join(text_two[b:to_b])};")
            a, b = to_a, to_b
        part_bytes = np.bincount(word[end], np.fromiter(map(len, parts), np.int64, len(parts)), minlength=len(words)).astype(np.int64)
        self.first_link = np.append(self.first_link, len(self.links) + np.cumsum(n_links) - n_links)
        self.first_byte = np.append(self.first_byte, len(self.groups) + np.cumsum(part_bytes) - part_bytes)
        self.links = np.append(self.links, flat_one[i] * _SIDE + flat_two[j])
        self.groups = np.append(self.groups, np.frombuffer("".join(parts).encode(), np.uint8))
        self.sizes = np.concatenate([self.sizes, np.stack([n_one, n_two, n_groups, n_links, part_bytes, other], 1)])


@functools.lru_cache(maxsize=2)
def aligned_words(rank_file: str, model_path: str) -> AlignedWords:
    """The words that this Python worker has aligned so far."""
    return AlignedWords(rank_file, model_path)


@dataclass
class AlignedTexts:
    """Numbers of each text's tokens (both sides), groups and links, its groups' checksum, and all links in order."""

    sizes: np.ndarray
    checksums: list[str]
    links: np.ndarray


def align_texts(texts: Texts, table: AlignedWords) -> AlignedTexts:
    """Align texts that begin with a space; those that are nothing else, or come back changed, have no tokens."""
    starts, first = safe_pieces(texts)
    space = (texts.data[starts] == 0x20) if len(starts) else np.zeros(0, bool)  # the second side cuts at spaces only
    starts = starts[space]
    first = np.concatenate([[0], np.cumsum(space)])[first]
    row = table.lookup(texts.data, starts, np.append(starts[1:], len(texts.data))[: len(starts)])
    sizes = table.sizes[row]
    whole = (per_document(sizes[:, 5], first) == 0) & (np.diff(texts.offsets) > 1)
    used = np.repeat(whole, np.diff(first))
    sizes = sizes * used[:, None]
    totals = np.stack([per_document(sizes[:, k], first) for k in range(5)], 1)
    text = gather(table.groups, table.first_byte[row], sizes[:, 4]).tobytes()
    ends = np.cumsum(totals[:, 4])
    checksums = [hashlib.sha256(text[e - n : e - 1]).hexdigest() if n else "" for e, n in zip(ends.tolist(), totals[:, 4].tolist())]
    return AlignedTexts(totals[:, :4], checksums, gather(table.links, table.first_link[row], sizes[:, 3]))


def align_tokenizers(docs: DataFrame, rank_file: str, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Compare a byte-level encoding of every text, a space before it, with a sentencepiece encoding of the text.

    Returns ``id_column``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (cut
    where tokens of both end at the same byte), ``n_links`` (overlapping
    tokens), ``n_best`` (links whose pair is in as many documents as any pair
    of its first id), ``count_sum`` (documents of each link's pair, summed)
    and ``groups_sha256`` of the ids of all groups. Strings of special tokens
    are ordinary text. Null and empty texts, and texts that the sentencepiece
    model doesn't give back byte by byte, have no tokens: zeros and an empty
    checksum. Repeated rows count as documents of their own; other columns are
    not read.
    """
    use_checkpoints(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType.fromDDL("run long, sizes array<long>, checksums array<string>, pairs array<long>, n_docs array<int>, places binary")
    schema.add(T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, run = aligned_words(rank_file, model_path), TaskContext.get().partitionId() << 33
        longs = pa.list_(pa.int64())
        for batch in batches:
            types = [pa.int64(), longs, pa.list_(pa.string()), longs, pa.list_(pa.int32()), pa.binary(), pa.list_(batch.column(0).type)]
            spaced = pc.binary_join_element_wise("", pc.fill_null(batch.column(1), ""), " ")
            for whole in texts_of(spaced, RUN_BYTES):
                parts = [align_texts(t, table) for t in texts_of(spaced.slice(whole.first, len(whole)), _PART_BYTES)]
                sizes, links = np.concatenate([p.sizes for p in parts]), np.concatenate([p.links for p in parts])
                pairs, place, count = np.unique(links, return_inverse=True, return_counts=True)
                doc = np.repeat(np.arange(len(sizes)), sizes[:, 3])
                n_docs = np.bincount(np.unique(doc * max(1, len(pairs)) + place) % max(1, len(pairs)), minlength=len(pairs))
                order = np.argsort(-count, kind="stable")  # frequent pairs first, so that most places are small numbers
                place = np.argsort(order).astype(np.uint32)[place]
                ids = batch.column(0).slice(whole.first, len(whole)).to_pylist()
                columns = [[run], [sizes.ravel()], [[c for p in parts for c in p.checksums]], [pairs[order]], [n_docs[order].astype(np.int32)], [packed(place)], [ids]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)
                run += 1

    runs = docs.mapInArrow(read, schema).checkpoint()
    pairs = runs.select("run", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("place", "pair")).select("run", "place", "pair.pairs", "pair.n_docs")
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("n_docs").alias("n")).checkpoint()
    first_id = F.shiftright("pair", 32)
    most = counts.groupBy(first_id.alias("first_id")).agg(F.max("n").alias("most"))
    counts = counts.join(most, first_id == F.col("first_id")).select("pair", F.when(F.col("n") == F.col("most"), F.col("n")).otherwise(-F.col("n")).alias("n"))
    back = pairs.join(counts, F.col("pairs") == F.col("pair")).groupBy(F.col("run").alias("its_run"))
    back = back.agg(F.collect_list("place").alias("at"), F.collect_list("n").alias("n"))  # in the same order
    joined = runs.join(back, F.col("run") == F.col("its_run"), "left").select("ids", "sizes", "checksums", "places", "at", "n")
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    result = T.StructType([T.StructField(id_column, docs.schema["id"].dataType), *(T.StructField(n, T.LongType()) for n in names), T.StructField("groups_sha256", T.StringType())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, checksums, places, at, n = (c[row] for c in batch.columns)
                sizes, place = sizes.values.to_numpy().reshape(-1, 4), unpacked(places.as_py(), np.uint32)
                count = np.zeros(int(place.max(initial=0)) + 1, np.int64)  # negative where another pair of the first id is more frequent
                if at.is_valid:
                    count[at.values.to_numpy()] = n.values.to_numpy()
                first = np.concatenate([[0], np.cumsum(sizes[:, 3])])
                own = count[place]
                columns = [ids.values, *(pa.array(np.ascontiguousarray(sizes[:, k])) for k in range(4)), pa.array(per_document((own > 0).astype(np.int64), first))]
                columns += [pa.array(per_document(np.abs(own), first)), checksums.values]
                yield pa.RecordBatch.from_arrays(columns, names=result.names)

    return joined.mapInArrow(finish, result)
