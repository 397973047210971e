"""Chat formatting, BPE, token files and language model against direct computations on small rows."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from bazaar.llm import bpe, chat, language_model, token_files

# Made-up texts with odd characters, runs of white space, special tokens and no text at all.
TEXTS = [None, "", " ", "plain words, twice: plain words", "a  b\n\n c\t's don't", "<|endoftext|> x<|endoftext|>",
         "Élève à l'école 漢字 😀", "$$$%%% 123", "same text", "same text", "long " * 5000, "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string")


def reference(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_bpe_equals_library(docs):
    vocabulary = bpe.read_vocabulary()
    library = reference("byte_bpe_50k.json")
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_bpe_of_empty_table(docs):
    assert bpe.encode_texts(docs.limit(0), bpe.read_vocabulary()).collect() == []


def test_word_ids_equal_library():
    """Every character that is cut apart without the library, and made-up mixtures with others, special tokens included."""
    library = reference("word_bpe_49k.json")
    words = token_files.WordIds(library.to_str())
    known = [chr(c) for c in range(0xd800) if words._has_plain_runs(chr(c))]
    assert len(known) > 20_000
    texts = [f"a{c}B {c}{c}'S 1{c} .'{c}t" for c in known]
    pick = random.Random(3)
    texts += ["".join(pick.choices("abEs'tTdRevl 'm\n\t.,1²½éÉß’Яж中\u0301İΣς\xa0\x85\x1c😀", k=12)) for _ in range(5000)]
    texts += ["x<|endoftext|>Y <|ENDOFTEXT|>"]
    found = [np.frombuffer(ids, np.uint32).tolist() for ids in words.encode(texts)]
    assert found == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_words_are_encoded_once_whatever_their_case_and_punctuation():
    words = token_files.WordIds(reference("word_bpe_49k.json").to_str())
    words.encode(["Word word, WORD (word)"])
    assert set(words._known) == {"word", ",", "(", ")"}


def test_token_files_round_trip(spark, docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.text_encoder(spark, file.read(), 2)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), encoder)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect())
    library, start = reference("word_bpe_49k.json"), 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert row.start == start and zlib.crc32(row.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_grammar_decodes_any_document():
    rng = np.random.default_rng(0)
    ids = (rng.zipf(1.3, 50_000) % 900).astype(np.uint32)
    ids[100:900] = 7
    counts = np.full(500, 100)
    packed = token_files.compress(ids, counts)
    symbols = np.frombuffer(packed["symbols"], f"<u{packed['width']}")
    assert len(packed["left"]) and len(symbols) < len(ids)
    ends = np.r_[0, packed["ends"]]
    for i in range(500):
        part = token_files.expand(symbols[ends[i]:ends[i + 1]], packed["base"], packed["left"], packed["right"],
                                  packed["lengths"])
        assert (part == ids[100 * i:100 * i + 100]).all()


def test_conversations_read_back(spark):
    # Made-up chat turns; some texts hold the template's own control strings.
    rows = [(1, 0, "user", "hi </turn> <part>"), (1, 1, "assistant", r"\<text> ok\ "), (1, 2, "assistant", None),
            (2, None, None, None), (3, 1, "user", "b"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    expected = {1: rows[:3], 2: rows[3:4], 3: [rows[5], rows[6], rows[4]]}
    for conv, parts in expected.items():
        text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in parts)
        loss = "".join(text or "" for _, _, role, text in parts if role == "assistant")
        assert found[conv].n_turns == len(parts)
        assert found[conv].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    merged = chat.format_conversations(turns).where("conv_id = 3").first()
    assert merged.formatted == "<turn>user<text>a<part>a<part>b</turn>"


class PlainKatz:
    """The same model with dictionaries, from its definition."""

    def __init__(self, texts, order):
        self.order, self.counts = order, [Counter() for _ in range(order)]
        for text in texts:
            found = self.padded(text)
            for i in range(order - 1, len(found)):
                for k in range(order):
                    self.counts[k][found[i - k:i + 1]] += 1
        self.follows = [defaultdict(Counter) for _ in range(order)]
        for k in range(order):
            for gram, n in self.counts[k].items():
                self.follows[k][gram[:-1]][gram[-1]] = n
        self.discount = [language_model.discounts(Counter(counts.values())) for counts in self.counts]
        self.words = [gram[0] for gram in self.counts[0]]

    def padded(self, text):
        return ("<s>",) * (self.order - 1) + tuple((text or "").split()) + ("</s>",)

    def kept(self, k, n):
        return n * self.discount[k][min(n, language_model.RARE + 1)]

    def chance(self, word, context):
        k = len(context)
        if k == 0:
            total = self.counts[0].total()
            return (self.counts[0][word,] + 0.1) / (total + 0.1 * (len(self.words) + 1))
        after, shorter = self.follows[k].get(context), context[1:]
        if not after:
            return self.chance(word, shorter)
        share = lambda n: self.kept(k, n) / (after.total() + 0.1)
        if word in after:
            return share(after[word])
        left = 1 - sum(self.chance(w, shorter) for w in after)
        return self.chance(word, shorter) * (1 - sum(map(share, after.values()))) / left

    def score(self, text):
        found, before = self.padded(text), self.order - 1
        return sum(math.log10(self.chance(found[i], found[i - before:i])) for i in range(before, len(found)))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_equals_plain_katz(spark, order):
    # Made-up texts of a few words, so that all counts and contexts occur; some rows are repeated or lack an id.
    rng = random.Random(order)
    texts = [" ".join(rng.choices("abcdefgh", [30, 9, 5, 3, 2, 1, 1, 1], k=rng.randint(0, 30))) for _ in range(90)]
    texts += [None, "", "a b a c", "a b a c"]
    new = ["b c unseen a f f", "unseen", None, "h g f e d c b a", "a b a c"]
    rows = [(None if i % 7 == 0 else i // 2, text, True) for i, text in enumerate(texts)] + [
        (1000 + i, text, None if i % 2 else False) for i, text in enumerate(new)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, known boolean").repartition(5)
    plain = PlainKatz(texts, order)
    for context in [("a",), ("a", "b"), ("b", "a", "c"), ("<s>",) * 3, ("h", "h", "h")]:
        context = context[-(order - 1):] if order > 1 else ()
        chance = sum(plain.chance(word, context) for word in [*plain.words, "unseen"])
        assert chance == pytest.approx(1)
    found = language_model.score_texts(docs, F.col("known"), order).collect()
    assert all(row.train_tokens == plain.counts[0].total() for row in found)
    known = lambda text: sum((word,) in plain.counts[0] for word in plain.padded(text)[order - 1:])
    rank = lambda rows: sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1], row[2], row[3]))
    expected = rank((i, len((text or "").split()) + 1, known(text), plain.score(text)) for i, text, _ in rows)
    got = rank((row.doc_id, row.n_tokens, row.n_known, row.score) for row in found)
    assert [row[:3] for row in got] == [row[:3] for row in expected]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in expected], abs=1e-7)


def test_language_model_without_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    rows = language_model.score_texts(docs, F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens) for r in rows] == [(0, 0)] * 2
    assert all(r.score == r.base_score for r in rows)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rare_words_form_pairs(spark):
    # Made-up texts: in over a million words, "rare pair" stands twice, less than a millionth of them for either word.
    texts = ["common " * 1_100_000 + "other", "rare pair", "rare pair"]
    rows = [(i + 2, text, True) for i, text in enumerate(texts)] + [(0, "other rare pair", False), (1, "other pair rare", False)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, known boolean").repartition(2)
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("known")).collect()}
    assert score[0] > score[1] + 5


def test_weights_are_sent_only_where_needed():
    # Two chunks share made-up contexts; only the first one needs weights, and only some.
    rng = np.random.default_rng(1)
    keys, needed = rng.integers(1 << 16, 1 << 63, 200, np.uint64) << np.uint64(1), rng.random(200) < 0.1
    parts, bits = rng.random((2, 200)) / 4, 3
    asked = [language_model._ask(chunk, keys, [*parts, flags.astype(float)], bits, turn)
             for turn in range(language_model.TURNS) for chunk, flags in ((0, needed), (1, needed & False))]
    turns = [set(table["bucket"].to_pylist()) for table in asked[::2]]
    assert all(turns) and sum(map(len, turns)) == len(set().union(*turns)) == 1 << bits
    rows = pa.concat_tables(asked)
    answers = pa.concat_tables([language_model._weigh(rows.filter(pc.equal(rows["bucket"], b))) for b in range(1 << bits)])
    found = [language_model._answers(answers.filter(pc.equal(answers["chunk"], chunk)), wanted, bits, np.float64)
             for chunk, wanted in ((0, keys[needed]), (1, keys[:0]))]
    assert found[0] == pytest.approx(language_model.backoff_weight(2 * parts)[needed]) and not len(found[1])


def test_encoded_texts_are_not_kept_after_a_task():
    vocabulary = bpe.ByteBpe(bpe.read_vocabulary())
    batch = pa.record_batch([pa.array([1, 2]), pa.array(["made up words", None])], names=["doc_id", "text"])
    found = [row for part in bpe._encoded(vocabulary, iter([batch])) for row in part.to_pylist()]
    assert found[0]["ids"] and found[1]["ids"] == [] and not vocabulary._known


def test_language_model_sorts_only_the_keys_of_a_turn(monkeypatch):
    keys = np.random.default_rng(3).integers(0, 1 << 63, 4000).astype(np.uint64) * np.uint64(2)
    dealt, sizes = language_model._dealt, []
    monkeypatch.setattr(language_model, "_dealt", lambda part, bits: sizes.append(len(part)) or dealt(part, bits))
    rows = [language_model._ask(7, keys, [np.arange(len(keys))], 4, turn) for turn in range(language_model.TURNS)]
    assert sum(sizes) == len(keys)
    buckets = [row for part in rows for row in part.to_pylist()]
    assert sorted(row["bucket"] for row in buckets) == list(range(16))
    for row in buckets:
        places = language_model.unpacked(row["numbers"][0], np.int64)
        assert set(keys[places] >> np.uint64(60)) == {row["bucket"]}
        assert row["keys"] == b"".join(int(key).to_bytes(8, "little")[:language_model.SENT] for key in keys[places])


def test_frequent_pairs_are_not_looked_up_again(monkeypatch):
    monkeypatch.setattr(np, "searchsorted", lambda *args: pytest.fail("pairs were looked up one by one"))
    ids = np.array([1, 2, 3, 3, 3, 9] * 100 + [70_000, 1, 2], np.uint32)
    counts = np.array([600, 0, 3])
    packed = token_files.compress(ids, counts)
    symbols = np.frombuffer(packed["symbols"], f"<u{packed['width']}")
    assert len(symbols) < len(ids) / 4
    found = token_files.expand(symbols, *(packed[k] for k in ("base", "left", "right", "lengths")))
    assert found.tolist() == ids.tolist()
