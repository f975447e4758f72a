"""Encode texts with a word-end BPE vocabulary and decode the ids again.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer: words share prefixes and suffixes, and the numbers
along a word's path add up to its place in the list of encodings. Tasks map the
automaton into memory and walk it for all words of a batch at once. Words that
it lacks are merged pair by pair, also many at a time.
"""

from __future__ import annotations

import functools
import json
import os
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credora.llm.tables import read

LEXICON_WORDS = 32_768
COUNTED_WORDS = 1 << 17
SLICE = 1 << 20
NO_PAIR = 1 << 30
ENCODED = pa.schema([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [chr(b).isprintable() and chr(b) != " " for b in range(256)]
    others = iter(range(256, 512))
    return [chr(b) if p else chr(next(others)) for b, p in enumerate(plain)]


def split_words(text: str, special: Iterable[str]) -> list[str]:
    """Words between white space, in order; a special token stands alone
    behind a capital, which lower-cased words never have."""
    parts = [text]
    if any(s in text for s in special):
        parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text)
    out: list[str] = []
    for part in parts:
        if part in special:
            out.append("S" + part)
        else:
            # letter by letter: the last sigma of a word is no exception
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # str.split also cuts at these four, which are no white space here
            odd = any(c in lowered for c in "\x1c\x1d\x1e\x1f")
            out += regex.findall(r"\S+", lowered) if odd else lowered.split()
    return out


@dataclass
class Vocabulary:
    """A tokenizer file in arrays: how bytes start, which pairs merge, and names."""

    words: regex.Pattern
    special: dict[str, int]
    inner: np.ndarray
    final: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    names: np.ndarray

    @staticmethod
    def load(content: str) -> Vocabulary:
        """Read the JSON of a tokenizer with word ends, lower case and no decoder."""
        file = json.loads(content)
        model, ids = file["model"], file["model"]["vocab"]
        end = model["end_of_word_suffix"]
        split = next(p for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        if not end or file["decoder"] or model["continuing_subword_prefix"] or len(set(ids)) != len(model["merges"]) + 512:
            raise ValueError("only vocabularies with word ends, 512 byte tokens and one merge per other token are supported")
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        names = np.full(max([*ids.values(), *special.values()]) + 1, "", dtype=object)
        for name, i in [*ids.items(), *special.items()]:
            names[i] = name
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in model["merges"]], dtype=np.int64)
        merged = np.array([ids[a + b] for a, b in model["merges"]], dtype=np.int64)
        letters = _byte_letters()
        inner, final = np.array([ids[c] for c in letters]), np.array([ids[c + end] for c in letters])
        return Vocabulary(regex.compile(split["pattern"]["Regex"]), special, inner, final, pairs, merged, names)

    @functools.cached_property
    def sorted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs in order and their ranks."""
        order = np.argsort(self.pairs)
        return self.pairs[order], order

    def split(self, text: str) -> list[str]:
        return split_words(text, self.special)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, order = self.sorted_pairs
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where(pairs[at] == wanted, order[at], NO_PAIR)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        pieces = [[w] if w[0] == "S" else self.words.findall(w) for w in words]
        ids, count = self.merge([p for some in pieces for p in some])
        upto = np.concatenate([[0], np.cumsum(count)])
        return ids, np.diff(upto[np.cumsum([0, *map(len, pieces)])])

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that the vocabulary's pattern leaves whole.

        In every round each piece merges its lowest-ranked pair wherever it
        occurs; as every token comes from one merge, no new pair can come first.
        """
        coded = [b"S" if p[0] == "S" else p.encode() for p in pieces]
        size = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        data = np.frombuffer(b"".join(coded), dtype=np.uint8)
        tokens, owner = self.inner[data], np.repeat(np.arange(len(pieces)), size)
        last = np.cumsum(size) - 1
        tokens[last] = self.final[data[last]]
        for k in [k for k, p in enumerate(pieces) if p[0] == "S"]:
            tokens[last[k]] = self.special[pieces[k][1:]]
        rank = np.full(len(tokens), NO_PAIR)
        rank[:-1] = np.where(owner[1:] == owner[:-1], self.ranks(tokens[:-1], tokens[1:]), NO_PAIR)
        done: list[tuple[np.ndarray, np.ndarray]] = [(owner[:0], tokens[:0])]
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
            still = lowest < NO_PAIR
            done.append((owner[~still], tokens[~still]))
            hit = still & (rank == lowest)
            run = np.flatnonzero(hit)
            # of neighbouring pairs that overlap, every other one merges
            first = run[np.diff(run, prepend=-2) > 1]
            run = run[(run - first[np.searchsorted(first, run, side="right") - 1]) % 2 == 0] if len(first) < len(run) else run
            tokens[run] = self.merged[rank[run]]
            stale = np.zeros(len(tokens), dtype=bool)
            stale[run] = True
            still[run + 1] = False
            tokens, owner, rank, stale = tokens[still], owner[still], rank[still], stale[still]
            stale[:-1] |= stale[1:]
            changed = np.flatnonzero(stale)
            rank[changed] = NO_PAIR
            changed = changed[changed + 1 < len(tokens)]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self.ranks(tokens[changed], tokens[changed + 1])
        owners, ids = (np.concatenate(c) for c in zip(*done, strict=True))
        return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(pieces))


@dataclass
class Transducer:
    """``steps[0]`` holds the next state and ``steps[1]`` the number to add, by
    state and letter class; state 0 rejects, state 1 starts."""

    steps: np.ndarray
    accepts: np.ndarray
    classes: np.ndarray
    ids: np.ndarray
    ends: np.ndarray

    def find(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Place of each word among the encodings, or -1."""
        state, number = np.ones(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        active, k = np.flatnonzero(sizes > 0), 0
        while len(active):
            letter = self.classes[data[starts[active] + k]]
            number[active] += self.steps[1][state[active], letter]
            state[active] = self.steps[0][state[active], letter]
            k += 1
            active = active[(state[active] > 0) & (sizes[active] > k)]
        return np.where(self.accepts[state] > 0, number, -1)


def compile_words(words: list[str], vocabulary: Vocabulary) -> Transducer:
    """Smallest automaton for the words: states with equal futures are one."""
    coded = sorted({w.encode() for w in words})
    register: dict[tuple, int] = {}
    futures: list[tuple] = [(False, ())]
    below = [0]
    open_: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(open_) > depth:
            final, edges = open_.pop()
            future = (final, tuple(edges))
            if future not in register:
                register[future] = len(futures)
                futures.append(future)
                below.append(final + sum(below[s] for _, s in edges))
            if open_:
                open_[-1][1][-1] = (open_[-1][1][-1][0], register[future])

    last = b""
    for word in coded:
        shared = len(os.path.commonprefix([last, word]))
        close(shared + 1)
        for letter in word[shared:]:
            open_[-1][1].append((letter, 0))
            open_.append([False, []])
        open_[-1][0] = True
        last = word
    close(0)

    start = len(futures) - 1
    place = np.arange(len(futures))
    place[[1, start]] = start, 1
    used = sorted({b for w in coded for b in w})
    classes = np.zeros(256, dtype=np.int32)
    classes[used] = np.arange(1, len(used) + 1)
    steps = np.zeros((2, len(futures), len(used) + 1), dtype=np.int32)
    accepts = np.zeros(len(futures), dtype=np.int32)
    for k, (final, edges) in enumerate(futures):
        accepts[place[k]] = final
        number = int(final)
        for letter, to in edges:
            steps[:, place[k], classes[letter]] = place[to], number
            number += below[to]
    ids, count = vocabulary.encode([w.decode() for w in coded])
    return Transducer(steps, accepts, classes, ids.astype(np.int32), np.cumsum(count).astype(np.int32))


def frequent_words(texts: DataFrame, content: str, most: int) -> list[str]:
    """The ``most`` frequent words; words seen once among some ``COUNTED_WORDS`` different
    ones don't count there."""
    special = [t["content"] for t in json.loads(content)["added_tokens"]]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(split_words(text or "", special))
                if len(seen) > COUNTED_WORDS:
                    yield _counted(seen)
                    seen = Counter()
        yield _counted(seen)

    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


def _counted(seen: Counter) -> pa.RecordBatch:
    rows = [(w, n) for w, n in seen.items() if n > 1]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in ((0, pa.string()), (1, pa.int64()))], ["word", "n"])


@functools.cache
def served_folder() -> tempfile.TemporaryDirectory:
    """Files that Spark's driver serves; executors that join later fetch them
    too, so they stay until the process ends."""
    return tempfile.TemporaryDirectory(prefix="credora-served-")


def share(spark: SparkSession, lexicon: Transducer) -> tuple[str, list[tuple]]:
    """Hand the automaton to every executor as one file of integers."""
    arrays = [lexicon.steps, lexicon.accepts, lexicon.classes, lexicon.ids, lexicon.ends]
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(served_folder().name, name)
    np.concatenate([a.ravel() for a in arrays]).astype(np.int32).tofile(path)
    spark.sparkContext.addFile(path)
    return name, [a.shape for a in arrays]


def mapped(name: str, shapes: list[tuple]) -> Transducer:
    flat = np.memmap(SparkFiles.get(name), dtype=np.int32, mode="r")
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    return Transducer(*(part.reshape(s) for part, s in zip(np.split(flat, cuts), shapes, strict=True)))


def encode_all(texts: list[str], vocabulary: Vocabulary, lexicon: Transducer) -> Iterator[np.ndarray]:
    """Ids of each text."""
    words = [vocabulary.split(t) for t in texts]
    flat = [w for some in words for w in some]
    # words hold no line breaks
    data = np.frombuffer("\n".join([*flat, ""]).encode(), dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    place = lexicon.find(data, starts, ends - starts)
    missing = np.flatnonzero(place < 0)
    new: dict[str, int] = {}
    for k in missing:
        place[k] = len(lexicon.ends) + new.setdefault(flat[k], len(new))
    ids, count = vocabulary.encode(list(new))
    known = np.concatenate([lexicon.ids, ids])
    upto = np.concatenate([[0], lexicon.ends, len(lexicon.ids) + np.cumsum(count)]).astype(np.int64)
    size = upto[place + 1] - upto[place]
    total = np.concatenate([[0], np.cumsum(size)])
    out = known[np.repeat(upto[place] - total[:-1], size) + np.arange(total[-1])]
    borders = total[np.cumsum([0, *map(len, words)])]
    return (out[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True))


def encode_texts(docs: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS, decode: bool = True) -> DataFrame:
    """Add ``ids`` and ``decoded`` under a struct ``encoding`` to the columns of ``docs``.

    A column named ``encoding`` is replaced. Without ``decode``, ``decoded`` is null.

    ``text`` is encoded whole; null counts as empty and gets no ids. Strings of
    special tokens become those tokens. Decoding joins the tokens' names by one
    space, as these vocabularies have no decoder. ``tokenizer_file`` is read
    where this is called; ``lexicon_words`` bounds the automaton, not the result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    text = F.col("text").cast("string").alias("text")
    words = frequent_words(docs.select(text), content, lexicon_words)
    name, shapes = share(docs.sparkSession, compile_words(words, Vocabulary.load(content)))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, lexicon = Vocabulary.load(content), mapped(name, shapes)
        for batch in batches:
            low = 0
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for high in _slices(texts):
                rows = [{"ids": i, "decoded": " ".join(vocabulary.names[i]) if decode else None} for i in encode_all(texts[low:high], vocabulary, lexicon)]
                added = pa.array(rows, pa.struct(list(ENCODED)))
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(low, high - low), added], ["row", "encoding"])
                low = high

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "encoding"]
    rows = docs.select(F.struct(*kept).alias("row"), text)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, encoding struct<ids:array<int>,decoded:string>"
    return rows.mapInArrow(encode, schema).select("row.*", "encoding")


def _slices(texts: list[str]) -> Iterator[int]:
    """Ends of slices of about ``SLICE`` letters."""
    size = 0
    for k, text in enumerate(texts, 1):
        size += len(text)
        if size >= SLICE or k == len(texts):
            yield k
            size = 0


def default_file() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document's ids and decoded text."""
    encoded = encode_texts(read(spark, folder, "documents").select("doc_id", "text"), default_file())
    return encoded.select(
        "doc_id", F.size("encoding.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("encoding.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("encoding.decoded", 256).alias("decoded_sha256"),
    )
