"""Texts whose ids depend on more than their words, against the tokenizers library."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkrank.llm.queries import vocabulary
from linkrank.llm.token_file import TextEncoder

TEXTS = [
    "", " ", "a <|endoftext|> b", "<|endoftext|>", "x \n <|endoftext|>  <|endoftext|>y", "two  blanks", "end ", "Ünï cödé ‰ 漢字", "tab\t next",
    "a long text about word%d " * 3 % (1, 2, 3) + " ".join(f"w{i}x{i * 7919 % 104729}" for i in range(60_000)),
]


@pytest.mark.parametrize("remembered", [0, TextEncoder.REMEMBERED_BYTES])
def test_ids_equal_the_library(remembered, monkeypatch):
    monkeypatch.setattr(TextEncoder, "REMEMBERED_BYTES", remembered)
    encoder, plain = TextEncoder(vocabulary("byte_bpe_50k.json")), Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for _ in range(2):  # the second time, words are remembered
        ids, sizes = encoder.encode(pa.array(TEXTS), 0)
        want = [[*plain.encode(text, add_special_tokens=False).ids, 0] for text in TEXTS]
        assert sizes.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]
