"""Tests that the encoder returns the same ids as the tokenizer libraries do for unsplit text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rationcast.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.llm.corpus import generate_prose

# Naively splitting at the boundaries between these fragments would change the tokenization.
FRAGMENTS = [*"  \n\n\t\r\x1f\x85\xa0\0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"]
FRAGMENTS += [
    *"aé×ж中7.,!'…<|\N{COMBINING ACUTE ACCENT}",
    "The",
    "'s",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=8
)


def encode_per_text(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])]


@pytest.fixture(scope="module")
def byte_level():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    return Encoder(path), Tokenizer.from_file(path)


@settings(max_examples=600, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_splitting_and_caching_preserve_token_ids(byte_level, texts):
    encoder, reference_tokenizer = byte_level
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_per_text(encoder, texts) == expected


def test_other_tokenizers_encode_text_without_splitting():
    texts = ["", "  Two  spaces <s>", generate_prose(1, 200)]
    word_bpe_path = resolve_tokenizer_path("word_bpe_49k.json")
    sentencepiece_path = resolve_tokenizer_path("piece_bpe_32k.model")
    encodings = Tokenizer.from_file(word_bpe_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_per_text(Encoder(word_bpe_path), texts) == [
        encoding.ids for encoding in encodings
    ]
    assert encode_per_text(
        Encoder(sentencepiece_path), texts
    ) == SentencePieceProcessor(sentencepiece_path).encode(texts)


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("byte_bpe_50k.json")


def test_cache_avoids_reencoding_large_vocabulary(byte_level, monkeypatch):
    # Generate synthetic words from random letters.
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (4, 60_000, 11), np.uint8
    )
    letters[:, :, 0] = ord(" ")
    encoder = Encoder(resolve_tokenizer_path("byte_bpe_50k.json"))
    cache_misses = []
    for text in (words.tobytes().decode() for words in letters):
        encode_per_text(encoder, [text])
    original_encode = encoder._encode_pieces
    monkeypatch.setattr(
        encoder,
        "_encode_pieces",
        lambda pieces: cache_misses.extend(pieces) or original_encode(pieces),
    )
    assert encode_per_text(encoder, [text]) == [
        byte_level[1].encode(text, add_special_tokens=False).ids
    ]
    assert len(cache_misses) < 600
