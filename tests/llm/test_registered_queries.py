"""The columns of whole queries, by value, on a folder of odd documents made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from shoplake.llm import bpe, exact_dedup, importance, kd_shards, mixing, near_dedup, repeated_bytes, repetition, spelling

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, make_docs, odd_texts, prose, tmp_path_factory):
    """The folder, and the text of each doc_id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = dict(enumerate([*odd_texts, *(prose(60 + k, 700 + k) for k in range(30)), prose(66, 706) + " end", "lettering " * 7 + "lettring"]))
    make_docs([(k, t, "en", [None, "a", "b"][k % 3], 1) for k, t in texts.items()]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(80, 1)), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_repetition(spark, corpus):
    folder, texts = corpus
    found = by_id(repetition.repetition_query(spark, folder))
    for k, text in texts.items():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines, seen = 0, set()
        for line in (text or "").split("\n"):
            lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), lines, len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_byte_pairs(spark, corpus):
    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for k, r in by_id(bpe.bpe_round_trip_query(spark, folder)).items():
        ids = tokenizer.encode(texts[k] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)))
        assert r.decoded_sha256 == sha(tokenizer.decode(ids, skip_special_tokens=False))


def test_equal_texts(spark, corpus):
    folder, texts = corpus
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[text or ""].append(k)
    found = by_id(exact_dedup.exact_duplicates_query(spark, folder))
    assert {k: (r.keep_id, r.group_size, r.kept, r.text_sha256) for k, r in found.items()} == {
        k: (max(g), len(g), k == max(g), sha(text)) for text, g in groups.items() for k in g}


def test_shards(spark, corpus):
    folder, texts = corpus
    found = by_id(kd_shards.kd_sharding_query(spark, folder))
    assert all((r["size"], r.text_crc32, r.law) == (len((texts[k] or "").encode()) + 16, zlib.crc32((texts[k] or "").encode()), "bytes") for k, r in found.items())
    slots = defaultdict(list)
    for r in found.values():
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_passages(spark, corpus):
    folder, texts = corpus
    first = {}
    for k, text in sorted(texts.items()):
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], k)
    for k, r in by_id(repeated_bytes.repeated_bytes_query(spark, folder)).items():
        data = (texts[k] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < k:
                gone[p:p + 50] = b"\1" * 50
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert r.kept_sha256 == sha(bytes(b for b, g in zip(data, gone) if not g))


def test_near_duplicates(spark, corpus):
    folder, texts = corpus
    sets = {}
    for k, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    root = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_dedup.near_duplicates_query(spark, folder))
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {k: (len(sets[k]), root[k], root[k] == k) for k in texts}


def test_mixture(spark, corpus):
    folder, texts = corpus
    found = by_id(mixing.mixing_query(spark, folder))
    sizes, taken = {k: len(WORD.findall(t or "")) for k, t in texts.items()}, Counter()
    for k, r in found.items():
        assert r["size"] == sizes[k] and r.taken <= 3 * sizes[k] and r.source_size == sum(sizes[j] for j in texts if j % 3 == k % 3)
        taken[k % 3] += r.taken
    # A source comes as near as half of its longest text.
    assert all(abs(taken[k % 3] - r.target) <= max(sizes[j] for j in texts if j % 3 == k % 3) / 2 for k, r in found.items())
    assert sum({k % 3: r.target for k, r in found.items()}.values()) == pytest.approx(sum(sizes.values()))


def test_spelling_and_resampling(spark, corpus):
    folder, texts = corpus
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants_query(spark, folder).collect()}
    assert found["lettering"] == (None, "lettering", 7, 0, None) and "lettring" not in found
    drawn = by_id(importance.resampling_query(spark, folder))
    fit = [k for k, r in drawn.items() if r.n_features >= 20]
    best = sorted(fit, key=lambda k: (-drawn[k].score, k))[:len(fit) // 10]
    assert {k: r["rank"] for k, r in drawn.items() if r["rank"]} == {k: n for n, k in enumerate(best, 1)} and set(drawn) == set(texts)
