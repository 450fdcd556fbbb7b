import functools
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventmarts.llm import byte_pairs, token_counts
from tests.llm.rows import ODD_TEXTS, documents


@functools.cache
def library_of(name):
    return Tokenizer.from_file(tokenizer_file(name))


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.lists(st.sampled_from(
    ["<|endoftext|>", "'s", "'LL", "  ", "\n", "Σ", "word", " The", "1", "%%", "é"]), max_size=12).map("".join)))
def test_ids_equal_the_library(name, text):
    library = library_of(name)
    own = byte_pairs.codec(byte_pairs.read_definition(tokenizer_file(name)))
    assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_documents_survive_a_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    definition, library = byte_pairs.read_definition(path), Tokenizer.from_file(path)
    encoded = byte_pairs.encode_documents(documents(spark, ODD_TEXTS), definition)
    got = {r.doc_id: r for r in byte_pairs.decode_documents(encoded, definition).collect()}
    assert len(got) == len(ODD_TEXTS)
    assert got == {r.doc_id: r for r in byte_pairs.recode_documents(documents(spark, ODD_TEXTS), definition).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert got[i].token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert got[i].text == (text or "")


def test_no_documents(spark):
    definition = byte_pairs.read_definition(tokenizer_file("byte_bpe_50k.json"))
    assert byte_pairs.encode_documents(documents(spark, ODD_TEXTS).limit(0), definition).collect() == []


def test_token_counts_and_their_table(spark, tmp_path):
    path, cache = tokenizer_file("word_bpe_49k.json"), str(tmp_path / "counts")
    definition, library = byte_pairs.read_definition(path), Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "two  words", "two words", " two\nwords ", "two \x0b words", "TWO words"]
    docs = documents(spark, texts)
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, definition, cache).collect()}
        assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                       for i, t in enumerate(texts)}
        rows = spark.read.parquet(cache)
        assert rows.count() == rows.select("content").distinct().count()
    added = documents(spark, ["two words", "a new text"])
    before = rows.count()
    token_counts.count_tokens(added, definition, cache).collect()
    assert spark.read.parquet(cache).count() == before + 1
    assert token_counts.count_tokens(docs.limit(0), definition).collect() == []
