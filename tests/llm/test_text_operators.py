"""Tokenisers against their libraries, and document operators against brute force, on small rows made for the test."""

import hashlib
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, packing, quality_rules, simhash, suffix_dedup, token_counts

SCHEMA = "doc_id long, text string, fingerprint string, count long, length string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")


def make_texts():
    """Invented texts: empty, null, very long, repeated, with odd white space, marks and special tokens."""
    rnd = random.Random(5)
    words = ["the", "The", "house's", "naïve", "Straße", "日本語", "😀", "<|endoftext|>", "$%&", "...", "123", "é", "ΟΔΟΣ", "www.x.org", "▁", "aaaa"]
    blanks = [" ", " ", " ", "  ", "\n", "\t", " ", "\r\n", ""]
    texts = ["".join(rnd.choice(words) + rnd.choice(blanks) for _ in range(rnd.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "\n\n", "x", "a" * 20_000, "ab " * 20_000, *texts, texts[0], texts[0], texts[1] + " x"]


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, "f", 1, "l") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def read(name, mode="rb"):
    with open(os.path.join(FOLDER, name), mode) as f:
        return f.read()


def test_bpe_equals_the_library_and_handles_empty_tables(docs, no_docs):
    spec = read("word_bpe_49k.json", "r")
    library = Tokenizer.from_str(spec)
    column = bpe.encode_and_decode("text", spec)
    for row in docs.select("text", column.alias("e")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.e.n_tokens, bytes(row.e.ids)) == (len(ids), np.array(ids, "<u4").tobytes())
        assert row.e.decoded == library.decode(ids, skip_special_tokens=False)
    assert no_docs.select(column).count() == 0


def test_fragments_join_to_the_whole_word():
    encoder = bpe.encoder(read("word_bpe_49k.json", "r"))
    symbols = list("internationalization" * 10)
    assert encoder.merge(list(symbols)) == encoder.merge_long(list(symbols))
    assert ("x", "q") not in encoder.joined or "xq" in "".join(encoder.ids)


def test_token_counts_equal_the_library(docs):
    model = read("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in docs.select("text", token_counts.token_count("text", model).alias("n")).collect():
        assert row.n == len(library.encode(row.text or ""))


def test_very_long_words_are_counted_in_time():
    """Made-up words of 200,000 letters: one letter, a short pattern, and letters by chance, some unknown to the model."""
    model = read("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    dice = random.Random(4)
    words = ["a" * 200_000, "then" * 50_000, "".join(dice.choices("etaoinéж\u1234\U0001F9FF", k=200_000))]
    counter = token_counts.counter(model)
    started = time.process_time()
    counts = counter.texts(words)
    assert time.process_time() - started < 15  # over a minute each when merged like short words
    assert counts == [len(library.encode(w)) for w in words] and not any(len(w) > 100 for w in counter.known)


def test_packing_places_every_token_once(docs, no_docs):
    spec = read("byte_bpe_50k.json", "r")
    library, capacity = Tokenizer.from_str(spec), 64
    rows = packing.pack_documents(docs, spec, 2, capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % capacity or capacity
        assert [(r.start, r.length) for r in pieces[i]] == [(0, first), *((s, capacity) for s in range(first, len(ids), capacity))]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces[i])
    for places in map(sorted, sequences.values()):
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    assert packing.pack_documents(no_docs, spec, 2, capacity).count() == 0


@pytest.mark.parametrize("n", [1, 30, 50_000])
def test_packing_plan_is_close_to_full(n):
    counts = Counter(np.random.default_rng(n).integers(1, 1025, n).tolist())
    blocks = packing.plan_packing(counts, 1024)
    placed = Counter()
    for times, runs in blocks:
        assert sum(length for length, _ in runs) <= 1024
        for length, _ in runs:
            placed[length] += times
    assert placed == counts
    assert sum(times for times, _ in blocks) <= 1.01 * sum(k * v for k, v in counts.items()) / 1024 + 2


def brute_repeats(texts):
    """Bytes removed, spans and what is kept, string by string."""
    seen, found = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        found[i] = sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
    return found


def test_a_repeated_row_keeps_its_text(spark):
    """Made-up text, twice with one id and once more with another."""
    text = "".join(random.Random(8).choices("abcdefgh ", k=900))
    rows = [(1, text, "f", 1, "l"), (1, text, "f", 1, "l"), (2, "x" + text, "f", 1, "l")]
    for parts in (1, 3):
        cut = suffix_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(parts))
        assert sorted((r.doc_id, r.cut.n_removed) for r in cut.collect()) == [(1, 0), (1, 0), (2, 900)]


def test_repeated_passages_go_and_the_first_stays(spark, no_docs):
    """Made-up text: passages of 99, 100 and more bytes, copied whole, in part, twice, and inside one document."""
    rnd = random.Random(3)
    base = "".join(rnd.choice("abcdefgh é") for _ in range(3000))
    texts = [None, "a" * 700, base, base[100:900] + "x" + base[950:1300], "", "ab" * 300, base[300:399], base[300:400], base + base, "q" + base[2000:2150]]
    rows = [(i, t, "f", 1, "l") for i, t in enumerate(texts)]
    cut = suffix_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r.doc_id: (r.n_removed, r.n_spans, r.h) for r in cut.select("doc_id", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("h")).collect()}
    assert got == brute_repeats(texts)
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_sorted_suffixes_tell_apart_strings_that_agree_at_both_ends():
    """The two strings differ only in the middle, where names of the cover decide."""
    one = bytes(range(100))
    other = one[:50] + b"\xff" + one[51:]
    data = np.frombuffer(one + other + b"zz" + one + other, np.uint8)
    assert suffix_dedup.seen_before(data, np.array([0, 100, 202, 302])).tolist() == [False, False, True, True]


def test_near_duplicates_equal_brute_force(spark, docs, no_docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(TEXTS)}
    assert all(found[i].fingerprint % (1 << 64) == p for i, p in prints.items())
    root = dict(zip(prints, prints))
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {i: r.component_id for i, r in found.items()} == root
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("crowded", [1, 64])
def test_links_reach_all_close_fingerprints(spark, crowded):
    """Made-up fingerprints around a few centres; with ``crowded=1`` all links go over shared neighbours."""
    rnd = random.Random(7)
    centres = [rnd.getrandbits(64) for _ in range(5)]
    prints = sorted({c ^ (1 << rnd.randrange(64)) ^ (rnd.random() < 0.5) * (1 << rnd.randrange(64)) for c in centres for _ in range(40)})
    df = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fp long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.fingerprint_links(df, crowded=crowded).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)

    def groups(pairs):
        root = {p: p for p in prints}
        for _ in range(len(prints)):
            before = dict(root)
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
            if root == before:
                return root

    assert groups(links) == groups([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2])


def test_quality_ledger(docs, no_docs):
    """``measure`` counts by hand-checked definitions; policies and ablations only read the ledger's bits."""
    text = "one two three\n\none two three\n# a"
    assert quality_rules.measure(text) == (8, 24, 1, 4, 1, 6)
    assert quality_rules.measure(None) == quality_rules.measure("") == (0, 0, 0, 1, 0, 0)
    ledger = quality_rules.rule_ledger(docs)
    rows = ledger.collect()
    mask = quality_rules.STANDARD.mask
    kept = {r.doc_id for r in rows if not r.failed & mask}
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == kept
    bits = {r.name: 1 << r.bit for r in quality_rules.RULES}
    for row in quality_rules.ablations(ledger, quality_rules.STANDARD).collect():
        assert row.n_failed == sum(bool(r.failed & bits[row.rule]) for r in rows)
        assert row.n_only_this == sum(r.failed & mask == bits[row.rule] for r in rows)
    assert quality_rules.rule_ledger(no_docs).count() == 0
