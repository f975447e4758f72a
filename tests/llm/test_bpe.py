"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import json
import os
import random

import numpy as np
from tokenizers import Tokenizer

from credora.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    """Made-up texts: every low character, mixed scripts, specials, long words."""
    rng = random.Random(2)
    letters = [chr(c) for c in [*range(0x250), *range(0x370, 0x500), 0x1E9E, 0x2028, 0x3000, 0x65E5, 0x1F600, 0x301, 0xFB01, 0x200B]]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(400)]
    texts += ["".join(rng.choice("etaoinshrdlu' ") for _ in range(300)) for _ in range(100)] + letters
    texts += ["<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>", "ΟΔΟΣ ΟΔΟΣ", "a" * 5001, "It's we'll THEY'VE", "", " \n\t", "aaa aaaa aaaaa", "word " * 50_000]
    return texts


def test_matches_the_tokenizers_library(spark):
    texts = odd_texts()
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(None, None, "clash"), (3, texts[3], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = bpe.encode_texts(docs, FILE, lexicon_words=50).collect()
    library = Tokenizer.from_file(FILE)
    assert len(found) == len(rows)
    for r in found:
        wanted = library.encode(r.text or "", add_special_tokens=False).ids
        assert list(r.encoding.ids) == wanted, r.text
        assert r.encoding.decoded == library.decode(wanted, skip_special_tokens=False)
    assert bpe.encode_texts(docs.limit(0), FILE).count() == 0


def test_transducer_shares_suffixes_and_knows_only_its_words():
    with open(FILE, encoding="utf-8") as f:
        vocabulary = bpe.Vocabulary.load(f.read())
    words = [a + b for a in ("walk", "talk", "jump") for b in ("", "ed", "ing", "s")]
    lexicon = bpe.compile_words(words, vocabulary)
    assert len(lexicon.accepts) < 20
    asked = [*words, "walke", "x", "jumpings"]
    data = np.frombuffer("".join(asked).encode(), dtype=np.uint8)
    sizes = np.array([len(w) for w in asked])
    assert lexicon.find(data, np.cumsum(sizes) - sizes, sizes).tolist() == [sorted(words).index(w) if w in words else -1 for w in asked]


def test_words_are_counted_without_the_vocabulary(spark):
    """Counting needs only the special tokens, so its workers stay small."""
    texts = spark.createDataFrame([("b a B a a <x>",), ("b <x> c",), (None,)], "text string").coalesce(1)
    content = json.dumps({"added_tokens": [{"content": "<x>", "id": 0}]})
    assert bpe.frequent_words(texts, content, 3) == ["a", "b", "S<x>"]
