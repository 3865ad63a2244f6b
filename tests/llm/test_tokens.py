import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.byte_bpe import PATTERN, RANKS_FILE, codec, encode_texts, read_ranks
from strata.llm.token_store import TOKENIZER_FILE, WordEncoder, pack, read_tokens, unpack, write_tokens
from tests.llm.rows import documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
WORD_LIBRARY = Tokenizer.from_file(WORDS)
TEXTS = [None, "", " ", "Hello, world! It's  fine.\n\n\tNext", "naïve Straße 東京 😀é", "a" * 50_000, "x\x1cy  z", "<|endoftext|>", "ΟΔΟΣ"]


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aeinrst theoß'0123!&\n\t 中é́\xa0\x1c😀"), max_size=80) | st.text(max_size=40))
def test_codec_agrees_with_the_library(text):
    ids = codec(RANKS).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == LIBRARY.encode_ordinary(text)
    assert codec(RANKS).decode(ids, step=7) == text.encode()


def test_encoded_rows(spark):
    rows = {i: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for i, r in enumerate(sorted(
        encode_texts(documents(spark, list(enumerate(TEXTS))), RANKS).collect(), key=lambda r: r.doc_id))}
    for i, text in enumerate(TEXTS):
        ids = np.array(LIBRARY.encode_ordinary(text or ""), "<u4").tobytes()
        assert rows[i] == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aeHKst oß'01!,.?<|>$_\n\" ÉñÇÿ×÷ª\u0331é\u0301\xa0ΣσİK"), max_size=40) | st.text(max_size=30))
def test_word_encoder_agrees_with_the_library(text):
    text = text + " <|endoftext|>, <|ENDOFTEXT|>. Isn't it's"
    ids = WordEncoder(WORDS).encode([text.encode()])[0]
    assert np.frombuffer(ids, "<u4").tolist() == WORD_LIBRARY.encode(text, add_special_tokens=False).ids


def test_word_encoder_forgets_only_its_memory():
    rng = random.Random(3)
    encoder = WordEncoder(WORDS, max_words=20)
    for _ in range(50):
        text = " ".join("".join(rng.choices("abé.$", k=2)) for _ in range(rng.choice([5, 60])))
        assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == WORD_LIBRARY.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    for start, stop in ((0, 1001), (0, 0), (3, 4), (500, 777)):
        assert (unpack(packed, bits, start, stop) == ids[start:stop]).all()


def test_token_store_round_trip(spark, tmp_path):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["Alpha", "beta,", "gamma-7", "δέλτα"], k=rng.randrange(90))) for _ in range(60)]
    ids = rng.sample(range(-50, 10**6), len(texts))
    path = str(tmp_path / "tokens")
    write_tokens(documents(spark, list(zip(ids, texts))), path, WORDS, block_tokens=100)
    library = Tokenizer.from_file(WORDS)
    expected, start = [], 0
    for doc_id, text in sorted(zip(ids, texts), key=lambda x: x[0]):
        tokens = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(tokens), zlib.crc32(tokens.tobytes())))
        start += len(tokens)
    assert sorted(tuple(r) for r in read_tokens(spark, path).collect()) == expected


def test_token_store_of_odd_tables(spark, tmp_path):
    write_tokens(documents(spark, [(None, "b"), (3, "a"), (3, "a"), (3, "c")]), str(tmp_path / "odd"), WORDS)
    rows = sorted(read_tokens(spark, str(tmp_path / "odd")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (3, 2), (3, 4), (3, 6)]
    write_tokens(documents(spark, []), str(tmp_path / "none"), WORDS)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
