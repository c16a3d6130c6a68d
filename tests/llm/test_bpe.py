"""Test that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import random
from itertools import accumulate, compress, product

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    create_df,
    read_sample_rows,
)
from tunetally.llm import bpe
from tunetally.llm.audits import token_digests
from tunetally.llm.pretokens import (
    SPLIT_PATTERN,
    pretoken_start_mask,
    piece_end,
    piece_lengths,
)

FRAGMENTS = [
    "'",
    "'ll",
    "'s",
    "re",
    "l",
    " ",
    "   ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "word",
    "é漢",
    "12",
    "½",
    "!?",
    "😀",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_pretokenization_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'srel1! \n", repeat=length)
    ]
    texts += [
        f"I{suffix}{suffix}x {suffix}"
        for suffix in ("'t", "'ve", "'m", "'d", "'S", "'v", "’s")
    ]
    pretokens = [
        pretoken for text in texts for pretoken in regex.findall(SPLIT_PATTERN, text)
    ]
    assert pretoken_start_mask(texts).tolist() == [
        offset == 0 for pretoken in pretokens for offset in range(len(pretoken))
    ]


@pytest.mark.parametrize(
    ("member", "pattern"), [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_character_classes_match_tiktoken(member, pattern):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = list(
        class_encoding.decode(class_encoding.encode_ordinary("".join(characters)))
    )
    continuation_mask = ~pretoken_start_mask(
        [member + character for character in characters]
    )[1::2]
    assert list(compress(characters, continuation_mask)) == expected
    candidates = regex.findall(pattern, "".join(characters))
    assert [
        character for character in candidates if piece_end(member + character, 0) == 2
    ] == expected
    assert [
        character for character in candidates if piece_end("!" + character, 0) == 1
    ] == expected


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_merged_chunk_boundaries_match_unchunked_text(text, step, overlap):
    chunks = [
        piece_lengths(text[start : start + step + overlap])
        for start in range(0, len(text), step)
    ]
    assert list(bpe.merge_chunk_boundaries(text, chunks, step)) == list(
        accumulate(piece_lengths(text), initial=0)
    )


def test_edge_cases_round_trip_with_small_chunks(spark, ranks, expected_ids):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "<|endoftext|>",
        " " * 999 + "a",
        "😀a" * 9000,
        "a\U000323b0's" * 50,
    ]
    rows = [
        (index % 7 or None, text, "old", "mine") for index, text in enumerate(texts)
    ]
    rows += rows[::5]
    docs = create_df(
        spark, "doc_id bigint, text string, token_ids string, row string", rows
    )
    result = bpe.decode(bpe.encode(docs, ranks, chunk_chars=40, overlap=9), ranks)
    expected = [
        (doc_id, expected_ids(text), "mine", (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_sample_corpus_token_ids_match_tiktoken(spark, sample_store, expected_ids):
    digests = collect_by_key(token_digests(spark, sample_store))
    for doc in read_sample_rows(sample_store):
        ids = expected_ids(doc["text"])
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        assert digests.pop(doc["doc_id"])[1:] == (len(ids), *hashes)
    assert not digests


def test_decode_returns_raw_bytes_or_null(spark, ranks):
    token_id_lists = [[ranks[b"\xf0"]], [], None, [1, None], [-1], [10**6]]
    decoded = bpe.decode(
        create_df(spark, "token_ids array<int>", [(ids,) for ids in token_id_lists]),
        ranks,
    )
    assert [row.decoded for row in decoded.collect()] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_table_and_incomplete_vocabulary(spark, ranks):
    assert bpe.encode(documents(spark, []), ranks).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})
