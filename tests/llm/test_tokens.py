"""Token ids against the tokenizers library, and exact round trips through token files."""

import hashlib
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storeline.llm import bpe, token_files

LIBRARY = Tokenizer.from_file(bpe.vocabulary_path())
OWN = bpe.BytePairEncoder(bpe.vocabulary_path())
CACHED = token_files.LibraryEncoder(bpe.vocabulary_path())
ODD = ["", "  ", "It's the DON'T end", "ΟΔΟΣ İstanbul ﬁne", "a\x1cb \x85x", "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|>", "x" * 5000, "ab" * 3000, "12³½ Ⅷ", "é$$$ a_b", "ª º µ ß ÿ"]


@pytest.mark.parametrize("encoder", [OWN, CACHED])
@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.sampled_from(ODD), st.text(st.characters(exclude_categories=["Cs"]), max_size=60)))
def test_ids_equal_the_librarys(encoder, text):
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want
    assert OWN.decode(np.array(want, int)) == LIBRARY.decode(want, skip_special_tokens=False)


def test_all_characters_between_letters():
    """Every character there is, also those that Python's tables do not know yet.  Planes without any are left out."""
    words = [f"a{chr(c)}b" for c in [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0400)]]
    for at in range(0, len(words), 100_000):
        some = words[at : at + 100_000]
        wanted = LIBRARY.encode_batch(some, add_special_tokens=False)
        assert [w for w, e in zip(some, wanted) if np.frombuffer(OWN.encode(w), "<u4").tolist() != e.ids] == []


@settings(max_examples=100, deadline=None)
@given(bits=st.integers(1, 32), data=st.data())
def test_packed_ids_unpack_at_any_place(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**bits - 1), min_size=1, max_size=50)), np.uint32)
    packed = np.frombuffer(token_files.pack(ids, bits), np.uint8)
    assert len(packed) == -(-len(ids) * bits // 8)
    first = data.draw(st.integers(0, len(ids)))
    assert token_files.unpack(packed, bits, first, len(ids) - first).tolist() == ids[first:].tolist()


def test_digests_of_odd_documents(odd_documents):
    got = bpe.round_trip_digests(odd_documents, bpe.vocabulary_path()).collect()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    assert len(got) == 11
    for r in got:
        ids = LIBRARY.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(LIBRARY.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_token_files_hold_all_documents_in_order(spark, odd_documents, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_documents.where("lang = 'en'").dropDuplicates(["doc_id"]), path, bpe.vocabulary_path())
    start = 0
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*LIBRARY.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert start


def test_empty_tables(spark, odd_documents, tmp_path):
    none = odd_documents.limit(0)
    assert bpe.encode_documents(none, bpe.vocabulary_path()).count() == 0
    token_files.write_token_files(none, str(tmp_path / "t"), bpe.vocabulary_path())
