"""Corpus operators on made-up texts, against other libraries and brute force."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import pytest
import tiktoken
from tokenizers import Tokenizer

from touchcredit.llm import byte_bpe, minhash_dedup, mixing, sharding, suffix_dedup, token_counts

ODD_TEXTS = [
    None, "", " ", "\n\n  x  ", "ΑΣ ΟΔΟΣ İstanbul", "a\x1cb \x85 \xa0x", "é ́a ﬁ", "'ll 'LL it'S 12345 !!!?",
    "日本語テキスト 🎉🎉", "a" * 30_000, "<|endoftext|>x <|endoftext|>", "one two", "one two",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, sources=None):
    """Made-up rows with a column whose name clashes with the operators' own."""
    rows = [(i, t, (sources or ["s"])[i % len(sources or ["s"])], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string").repartition(3)


def made_up(seed, n, words=("alpha", "beta", "gamma", "delta", "Eps", "zeta"), longest=60):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) + str(rng.randint(0, 9)) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    texts = ODD_TEXTS + made_up(1, 50)
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    out = token_counts.count_tokens(documents(spark, texts), vocabulary("word_bpe_49k.json"), limit=100).collect()
    assert len(out) == len(texts)
    for r in out:
        text = texts[r["doc_id"]] or ""
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), expected, expected > 100)


def test_byte_level_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = ODD_TEXTS + made_up(2, 50)
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, texts)
    decoder = byte_bpe.Decoder(byte_bpe.build_tokenizer(ranks))
    digests = {r["doc_id"]: r for r in byte_bpe.round_trip_digest(docs, vocabulary("byte_bpe_50k.tiktoken")).collect()}
    encoded = byte_bpe.encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))
    assert encoded.columns == ["doc_id", "source", "id", "n_tokens", "ids", "ends"]
    for r in encoded.collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and decoder.to_text(r["ids"]) == text
        assert not text or r["ends"][-1] == len(text.encode())
        found = digests[r["doc_id"]]
        assert found["ids_sha256"] == hashlib.sha256(" ".join(map(str, r["ids"])).encode()).hexdigest()
        assert found["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest() and found["n_tokens"] == len(r["ids"])


def test_byte_level_ids_equal_another_library_and_survive_long_white_space():
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken")))
    other = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    other.encode_special_tokens = True
    for text in [t for t in ODD_TEXTS if t and "\x1c" not in t] + made_up(3, 20) + ["one" + " \n" * 600_000 + "two 'll"]:
        assert encoder.encode(text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_byte_level_encoding_remembers_no_pieces():
    """Texts whose words hardly repeat leave nothing behind in a task that encodes many of them."""
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken")))
    rng = random.Random(4)
    encoder.encode("warm")
    tracemalloc.start()
    for _ in range(100):
        encoder.encode(" ".join(f"{rng.getrandbits(40):x}" for _ in range(1_000)))
    left = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert left < 1_000_000


def test_subset_counts_are_the_best_possible():
    import numpy as np

    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.choice(np.arange(1, 40), 4, replace=False)
        counts, budget = rng.integers(0, 4, 4), int(rng.integers(0, 120))
        taken = mixing.subset_counts(lengths, counts, budget)
        totals = {0}
        for length, most in zip(lengths, counts):
            totals = {t + int(length) * k for t in totals for k in range(most + 1)}
        assert (taken <= counts).all() and taken @ lengths == max(t for t in totals if t <= budget)


def test_mix_reaches_its_targets(spark):
    docs = documents(spark, ODD_TEXTS + made_up(4, 300), sources=["b", "a", None, "B"])
    rows = mixing.mix_sources(docs).collect()
    size = sum(r["size"] for r in rows)
    by_source = Counter()
    for r in rows:
        by_source[(r["source_size"], r["target"])] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"]) and r["target"] <= 2 * r["source_size"]
    assert all(abs(taken - target) <= 1 for (_, target), taken in by_source.items())
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * size)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))
    # "B" comes first in code-point order with weight 5, null last with weight 5 again.
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_equally_large_sources_share_the_whole_budget(spark):
    sizes = spark.createDataFrame([(s, 1_000) for s in "abcde"], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 2_000, "b": 1_400, "c": 700, "d": 2_000, "e": 1_400})


def test_shards_are_even_and_gapless(spark):
    texts = made_up(5, 3_000) + ["same text"] * 1_500 + [None] * 500
    rows = sharding.shard_documents(documents(spark, texts), shards=4).collect()
    bytes_in, slots = Counter(), {}
    for r in rows:
        bytes_in[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == len(texts) and set(bytes_in) == {0, 1, 2, 3}
    assert max(bytes_in.values()) < 1.03 * min(bytes_in.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_share_a_shard_unless_larger_than_it(spark):
    small = made_up(8, 60) * 2 + ["one large text " * 200] * 2 + [None] * 300
    hot = made_up(9, 500) + ["text with very many copies"] * 2_000
    for texts, split in ((small, set()), (hot, {"text with very many copies"})):
        rows = sharding.shard_documents(documents(spark, texts), shards=4).collect()
        shards_of, bytes_in = {}, Counter()
        for r in rows:
            shards_of.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
            bytes_in[r["shard"]] += r["size"]
        assert {t for t, s in shards_of.items() if len(s) > 1} == split
        if split:
            assert max(bytes_in.values()) < 1.05 * min(bytes_in.values())
        assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, k) for s in range(4) for k in range(sum(r["shard"] == s for r in rows))]


def similar_texts(seed):
    """Made-up families of texts in which some words were replaced."""
    rng = random.Random(seed)
    texts = []
    for base in made_up(seed, 15, longest=120):
        words = base.split()
        for _ in range(rng.randint(1, 8)):
            copy = [w if rng.random() > 0.015 else "new" + str(rng.random()) for w in words]
            texts.append("  ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy))
    return texts


def test_table_keys_are_made_row_by_row(spark):
    sketches = spark.createDataFrame([(1, [1, 2], [3, 4]), (2, [2, 5], [4, 6])], "id long, left array<long>, right array<long>")
    keys = minhash_dedup.table_keys(sketches)
    by_key = {}
    for r in keys.collect():
        by_key.setdefault(r["key"], []).append(r["id"])
    assert sorted(map(sorted, by_key.values())) == [[1], [1], [1], [1, 2], [2], [2], [2]]
    assert "lambda" not in keys._jdf.queryExecution().toString()  # no array of all pairs


def test_near_duplicates_equal_brute_force(spark):
    texts = similar_texts(6) + ODD_TEXTS
    sets = []
    for t in texts:
        words = (t or "").translate({i: i + 32 for i in range(65, 91)}).translate({i: 32 for i in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    for r in minhash_dedup.near_duplicates(docs).collect():
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), group[i], group[i] == i)
    assert minhash_dedup.without_near_duplicates(docs).count() == len(set(group))


def test_pairs_at_any_threshold_are_missed_as_rarely():
    for percent in (60, 70, 80, 85, 90):
        shared = 1 - (1 - (percent / 100) ** minhash_dedup.ROWS) ** minhash_dedup.bands_for(percent)
        assert 1 - shared**2 <= 0.001
    assert minhash_dedup.bands_for(85) == 8


def test_repeats_equal_brute_force(spark):
    rng = random.Random(8)
    pool = ["".join(rng.choice("abcdé \n") for _ in range(rng.choice([15, 30, 80]))) for _ in range(12)]
    texts = ["".join(rng.choice(pool)[rng.randint(0, 5) :] for _ in range(rng.randint(0, 5))) for _ in range(150)]
    texts += ["x" * 900, "x" * 50, "x" * 19, "xy" * 60, None] + texts[:5]
    length, first = 20, {}
    encoded = [(t or "").encode() for t in texts]
    for i, t in enumerate(encoded):
        for p in range(len(t) - length + 1):
            first.setdefault(t[p : p + length], i)
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in suffix_dedup.repeat_digest(docs, length).collect()}
    cut = {r["doc_id"]: r["text"] for r in suffix_dedup.remove_repeats(docs, length).collect()}
    assert len(found) == len(cut) == len(texts)
    for i, t in enumerate(encoded):
        gone = [False] * len(t)
        for p in range(len(t) - length + 1):
            if first[t[p : p + length]] < i:
                gone[p : p + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and not h for g, h in zip(gone, [False, *gone]))
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(t), sum(gone), runs)
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert cut[i] == (None if texts[i] is None else kept.decode("utf-8", "ignore"))


def test_a_passage_of_many_texts_is_not_gathered_in_one_array(spark, monkeypatch):
    limit, whole = 8 << 10, suffix_dedup.repeats

    def bounded(text, *others):
        assert len(text) < 2 * limit  # several small keys share an array
        return whole(text, *others)

    monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", limit)
    monkeypatch.setattr(suffix_dedup, "repeats", bounded)
    rng = random.Random(9)
    passages = ["".join(rng.choice("abcdefgh") for _ in range(300)) for _ in range(2)]
    # Made-up texts: all but two share one passage, those two another.
    own = [["".join(rng.choice("ijklmnop") for _ in range(100)) for _ in range(2)] for _ in range(400)]
    texts = [passages[i >= 398].join(sides) for i, sides in enumerate(own)]
    first = {}
    for i, t in enumerate(texts):
        for p in range(len(t) - 49):
            first.setdefault(t[p : p + 50], i)
    cut = {r["doc_id"]: r["text"] for r in suffix_dedup.remove_repeats(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        gone = {p + j for p in range(len(t) - 49) if first[t[p : p + 50]] < i for j in range(50)}
        assert cut[i] == "".join(c for p, c in enumerate(t) if p not in gone)
    assert cut[0] == texts[0] and cut[398] == texts[398] and len(cut[399]) <= 200


def test_empty_tables_give_empty_results(spark):
    empty = documents(spark, ["x"]).where("false")
    words, ranks = vocabulary("word_bpe_49k.json"), vocabulary("byte_bpe_50k.tiktoken")
    for out in (
        token_counts.count_tokens(empty, words), byte_bpe.round_trip_digest(empty, ranks), byte_bpe.encode_documents(empty, ranks),
        mixing.mix_sources(empty), mixing.mixed_documents(empty), sharding.shard_documents(empty),
        minhash_dedup.near_duplicates(empty), suffix_dedup.repeat_digest(empty), suffix_dedup.remove_repeats(empty),
    ):
        assert out.count() == 0
