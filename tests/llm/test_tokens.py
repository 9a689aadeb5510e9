"""Encoding against an independent encoder, and the exact way back."""

import os
import random

import pytest
import tiktoken

from feedkiln.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    with open(PATH, "rb") as file:
        return bpe.parse_ranks(file.read())


def test_every_token_is_found_by_one_probe(ranks):
    table = bpe.PerfectHash(ranks)
    assert all(table.find(token) == i for token, i in ranks.items())
    assert table.find(b"not a token at all") == -1


def test_ids_match_a_reference_encoder(ranks):
    encoding = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder, chance = bpe.BytePairCoder(ranks), random.Random(3)
    texts = ["", "a" * 3000, " 's 'll I'll !'s ½² 12a\x1c \x85\xa0x  \n\n y\t"]
    texts += ["".join(chance.choices("ab 'stlé日😀\n\t1²!\x1c ", k=60)) for _ in range(500)]
    for text in texts:
        ids = coder.encode(text)
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_odd_rows_round_trip(odd_docs, no_docs):
    coded = bpe.encode_and_decode(odd_docs, PATH, ["doc_id", "text"]).collect()
    assert len(coded) == odd_docs.count()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in coded)
    assert bpe.digests(bpe.encode_and_decode(no_docs, PATH)).count() == 0
