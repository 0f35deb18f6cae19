"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from shoplake.llm import bpe


def test_ids_and_texts_match_the_library(make_docs, odd_texts, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    # Made up to touch every branch of the split pattern, added tokens and rare white space.
    texts = [*odd_texts, "it's we'll  I'D x  \x1c\x85 tab\t\tend  ", "a<|endoftext|>b <|endoftext|><|endoftext|>", "aaaaabaaab" * 300, "12345 ½ ²³ १२ é ​﻿", " ", "\n\n x", "\x00\x01"]
    library = Tokenizer.from_file(path)
    docs = make_docs(list(enumerate(texts)))
    _, decode = bpe.codec_functions(spark, path)
    rows = {r.doc_id: r for r in bpe.tokenized(docs, path).withColumn("text", decode("ids")).collect()}
    for k, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[k].ids, "<u4").tolist() == want, repr(text)[:50]
        assert rows[k].n_tokens == len(want)
        assert rows[k].text == library.decode(want, skip_special_tokens=False)
    assert bpe.tokenized(docs.limit(0), path).count() == 0
