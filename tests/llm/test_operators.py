"""Text preparation operators against brute force, exact round trips and held-out labels.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomtext.llm import (
    components, fingerprints, html, jaccard, language, packing, quality, secrets, sharding, shingles, tokens,
    toxicity,
)
from loomtext.llm.common import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PLAIN = "The quick brown fox looks at the lazy dog while seven small birds sing above the old stone bridge. "


def rows(*texts, first=0):
    return [(first + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, ties and repeated rows, and a column with a name used inside."""
    long_text = " ".join(f"w{i}" for i in range(30_000))
    made = [*rows(None, "", " \n\t", "word", PLAIN, PLAIN, PLAIN.upper(), long_text, "x" * 50_000, "日本語 😀 é"),
            (4, PLAIN, "en", "s", 5), (None, PLAIN, None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(made, ODD).withColumn("size", F.lit("kept")).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], ODD)


# ---- quality ----

def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_quality_measures_equal_brute_force(spark, odd_docs):
    draw = random.Random(3)
    texts = [" ".join(draw.choice("a b c d #x | \n a\n".split(" ")) for _ in range(draw.randint(0, 60)))
             for _ in range(300)]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    for r in quality.ledger(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_measures(r.text), r.text


def test_policy_and_ablation_read_bits_only(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (2,), (8,)], "failed_bits bigint")
    policy = quality.POLICIES["length_and_repeats"]
    assert ledger.where(quality.passes(quality.policy_mask(policy))).count() == 2
    found = {r.rule: (r.failed, r.rejected_alone) for r in quality.ablation(ledger, policy).collect()}
    assert found == {"few_words": (2, 1), "repeated_windows": (2, 1)}


def test_good_documents_keep_their_columns(odd_docs, no_docs):
    kept = quality.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.text for r in kept.collect()} >= {PLAIN}
    assert quality.keep_good(no_docs).count() == 0


# ---- secrets ----

def test_trigram_queries_are_necessary():
    assert secrets.trigram_queries("[0-9a-f]{24,}") == []
    assert secrets.trigram_queries("abcd[0-9]+") == [frozenset({frozenset({"abc", "bcd"})})]
    either = secrets.trigram_queries("(foo|bar?)x[0-9]+")
    assert either == [frozenset({frozenset({"foo", "oox"}), frozenset({"bax"}), frozenset({"bar", "arx"})})]


def plain_spans(text):
    text, found = text or "", []
    for rank, rule in enumerate(r for r in secrets.RULES):
        found += [(m.start(), rank, m.end(), rule.kind) for m in re.finditer(rule.pattern, text)
                  if len(m[rule.group]) >= rule.least]
    return sorted(found)


def test_secrets_equal_a_full_scan(spark, odd_docs):
    hexes, key = "0123456789abcdef" * 2, "AKIA" + "Z9" * 10  # made up
    texts = [f"é😀 password = {hexes} and {key}.", "token=ab token: abcdefgh", f"TOKEN:'{hexes}' x {hexes}",
             "secret=token:abcdefgh", f"{key}{key}", "api_key==abc apikey : abcdef", "x" * 30 + hexes,
             "-----BEGIN PRIVATE KEY-----\nabc\n-----END PRIVATE KEY-----", "ghp_" + "a1" * 20, "pass wor token"]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    found = secrets.find_secrets(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert [tuple(s) for s in r.secrets] == plain_spans(r.text), r.text


def test_redaction_removes_each_secret(spark):
    value = "0123456789abcdef" * 2  # made up
    docs = spark.createDataFrame([(1, f"a token={value} b {value} c"), (2, "clean"), (3, None)],
                                 "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in secrets.redact(secrets.find_secrets(docs)).collect()}
    assert clean == {1: "a [removed] b [removed] c", 2: "clean", 3: None}


# ---- tokens ----

PIECES = ["a", "b", " ", "  ", "\n", "'", "'re", "é", "1", "23", "!", "\t", " ", "\x1c", "\x85", "the", " of",
          "日本", "😀", " ", "\r\n", "'ll", "s", "İ", "Σ", "\0", "<|endoftext|>", "A", "B", "́"]


def random_texts(count, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 60))) for _ in range(count)]


def test_tree_encoding_equals_one_encoding():
    enc = tokens.encoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for text in [*random_texts(3000), "ab" * 30_000, "word " * 9_000]:
        whole = enc.encode_ordinary(text)
        for leaf in (1, 5, tokens.LEAF):
            if len(text) < 100 or leaf == tokens.LEAF:
                ids = tokens.encode(text, enc, leaf)
                assert ids.tolist() == whole, text[:80]
                assert tokens.decode(ids, enc, leaf).decode() == text


def test_token_digests_of_odd_rows(odd_docs, no_docs):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = tokens.token_digests(odd_docs, ranks).collect()
    assert len(found) == odd_docs.count()
    empty = hashlib.sha256(b"").hexdigest()
    assert sum(r.n_tokens == 0 and r.decoded_sha256 == empty for r in found) == 3
    assert tokens.token_digests(no_docs, ranks).count() == 0


# ---- packing ----

def test_word_ids_equal_the_tokenizer():
    known = packing.word_ids(tokenizer_file("word_bpe_49k.json"))
    texts = random_texts(3000, seed=2)
    for text, ids in zip(texts, known.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once(seed):
    draw, capacity = random.Random(seed), 60
    counts = {n: draw.randint(1, 40) for n in draw.sample(range(1, capacity + 1), 25)}
    filled = collections.defaultdict(list)
    for length, first, many, sequence, offset in packing.plan(counts, capacity):
        for i in range(many):
            filled[sequence + i].append((offset, length, first + i))
    for parts in filled.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert sorted((n, k) for p in filled.values() for _, n, k in p) == sorted(
        (n, k) for n, c in counts.items() for k in range(c))
    rooms: list[int] = []  # best fit, longest first, piece by piece
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    assert len(filled) <= 1.01 * len(rooms)


def test_packing_odd_rows(odd_docs, no_docs):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    found = packing.pack(odd_docs, vocabulary).collect()
    by_sequence = collections.defaultdict(list)
    for r in found:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(r.piece == 0 for r in found) == odd_docs.count()
    assert packing.pack(no_docs, vocabulary).count() == 0


# ---- language ----

def test_forward_sums_all_segmentations():
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pieces = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    counts = np.random.default_rng(0).integers(0, 50, (len(pieces), 2)) + language.SMOOTHING
    model = language.PieceModel(ranks, ["a", "b"], counts - language.SMOOTHING)
    share = counts / counts.sum(axis=0)

    def total(text):
        sums = [np.ones(2)]
        for end in range(1, len(text) + 1):
            sums.append(sum((sums[i] * share[pieces[text[i:end]]]
                             for i in range(end) if text[i:end] in pieces), np.zeros(2)))
        return np.log(sums[-1])

    words = [b" the", b" x", " naïve".encode(), b" international", " представительства".encode(), b" ----------------x"]
    assert np.allclose(model.forward(words), [total(w) for w in words])


def test_unseen_script_in_a_quote_keeps_the_language():
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encode = tokens.encoder(ranks).encode_ordinary
    counts = np.zeros((len(ranks.splitlines()), 2))
    for column, (text, times) in enumerate([(PLAIN, 10**10), ("Der schnelle Fuchs sieht den faulen Hund. ", 10**3)]):
        np.add.at(counts[:, column], encode(text), times)
    model = language.PieceModel(ranks, ["en", "de"], counts)
    quote = "မြန်မာဘာသာစကား" * 3
    assert np.isfinite(model.forward([quote.encode()])).all()
    (lang, score), (_, alone) = model.predict([PLAIN * 20 + quote, quote])
    assert lang == "en" and score > 0.99 and alone > 0.5


def test_language_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    held = language.document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    right, total = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right / total > 0.97


def test_language_of_odd_rows(odd_docs, no_docs):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = language.detect(odd_docs, language.fit(odd_docs, ranks)).collect()
    assert len(found) == odd_docs.count()
    assert collections.Counter(r.lang_pred for r in found) == {"und": 4, "en": 9}
    assert {r.lang_pred for r in language.detect(odd_docs, language.fit(no_docs, ranks)).collect()} == {"und"}


# ---- toxicity ----

def test_toxicity_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("toxic is not null")
    held = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = held[held.toxic == 1], held[held.toxic == 0]
    gap = np.sign(toxic.score.values[:, None] - clean.score.values[None, :])
    assert (1 + gap.mean()) / 2 > 0.8  # area under the curve, ties counted half
    assert clean.predicted.mean() < 0.06 and toxic.predicted.mean() > 0.5


def test_threshold_counts_every_label(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TOXIC_SAMPLE", 1)
    monkeypatch.setattr(toxicity, "OTHER_SAMPLE", 1)
    model = toxicity.ToxicityModel({int(toxicity.features("badword")[0]): 10.0}, -5.0)
    docs = spark.createDataFrame([(i, "badword" if i % 4 == 0 else "fine") for i in range(200)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("text") == "badword").cast("int").alias("toxic"))
    assert toxicity.best_threshold(docs, labels, model) == 0.99
    assert toxicity.best_threshold(docs, labels.where("toxic = 1"), model) == toxicity.THRESHOLD


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    labels = spark.createDataFrame([(4, 1), (4, 1), (None, 1), (6, None), (5, 0)], "doc_id bigint, toxic int")
    for known in (none, labels):
        scored = toxicity.score(odd_docs, toxicity.fit(odd_docs, known))
        assert scored.columns == [*odd_docs.columns, "toxicity"]
        assert scored.where("toxicity between 0 and 1").count() == odd_docs.count()
    assert toxicity.score(no_docs, toxicity.fit(no_docs, labels)).count() == 0


# ---- Jaccard classes ----

def plain_classes(docs, n, percent):
    sets = {}
    for i, text in docs:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_classes_equal_brute_force(spark, n, percent, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 40)  # several blocks even here
    draw, texts = random.Random(n), []
    for _ in range(12):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(1, 120))]
        for _ in range(draw.choice([1, 3, 25])):
            changed = [w if draw.random() > 0.02 else "other" for w in words]
            texts.append(" ".join(changed))
    docs = rows(*texts, None, "", "one", "ONE")
    found = jaccard.similar_classes(spark.createDataFrame(docs, ODD), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_classes([d[:2] for d in docs], n, percent)


def test_similar_sets_share_a_key_whatever_counts_as_common():
    draw = np.random.default_rng(3)
    for size in (1, 7, 60, 900):
        one = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.sort(one[:max(1, len(one) - len(one) // 10)])
        for common in (one[:0], one[::3], one[1:], one):
            keys = [shingles.block_keys(x, 90, np.sort(common)) for x in (one, other)]
            assert len(np.intersect1d(*keys))


def test_a_group_of_near_copies_sends_one_edge_for_each_copy(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(w if draw.random() > 0.01 else f"x{draw.randint(0, 10**6)}" for w in words) for _ in range(60)]
    docs = spark.createDataFrame(rows(*texts), ODD)
    edges = jaccard._neighbours(docs, 3, 90, np.empty(0, np.uint64), 1).collect()
    assert 0 < len(edges) < 60


def test_stored_parts_of_the_join_stay_far_below_the_texts(spark, monkeypatch):
    write, sizes = jaccard.stored, []

    def measured(df, label):
        table = write(df, label)
        sizes.extend(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
        return table

    monkeypatch.setattr(jaccard, "stored", measured)
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randint(0, 10**6)}" for _ in range(2_000)) for _ in range(300)]
    found = jaccard.similar_classes(spark.createDataFrame(rows(*texts), ODD).coalesce(2))
    assert found.where("doc_id = component_id").count() == 300
    assert sum(sizes) < sum(map(len, texts)) / 20


def test_one_document_of_each_class_stays(odd_docs, no_docs):
    kept = jaccard.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    found = kept.collect()
    assert sum((r.text or "").lower() == PLAIN.lower() for r in found) == 1
    assert {r.doc_id for r in found} == {None, 0, 1, 2, 3, 4, 7, 8, 9}
    assert jaccard.keep_one(no_docs).count() == 0


def test_different_texts_of_one_id_keep_their_own_class(spark):
    other = " ".join(f"other{i}" for i in range(40))
    third = " ".join(f"third{i}" for i in range(40))
    made = [(3, PLAIN * 3), (7, PLAIN * 3 + "end"), (7, other), (7, third), (7, third), (8, other + " end")]
    kept = jaccard.keep_one(spark.createDataFrame(made, "doc_id bigint, text string")).collect()
    assert len(kept) == 3
    assert {r.text.split()[0] for r in kept} == {"The", "other0", "third0"}


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7)]
    found = components.components(spark.createDataFrame(path, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}


# ---- fingerprints ----

def test_fingerprints_follow_edits():
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdefgh ") for _ in range(2000)) for _ in range(60)]
    edited = [t[:700] + "zz" + t[701:] for t in texts]
    own, other = fingerprints.fingerprints(texts), fingerprints.fingerprints(edited)
    assert fingerprints.likeness(own, other).mean() > 0.9
    assert fingerprints.likeness(own[1:], own[:-1]).mean() < 0.1
    assert (own[:3] == np.vstack([fingerprints.fingerprints([t]) for t in texts[:3]])).all()


def test_next_document_is_found_across_partitions(spark, odd_docs, no_docs):
    docs = rows(*[f"text {i} " * (i % 7) for i in range(200)])
    draw = random.Random(1)
    draw.shuffle(docs)
    found = {r.doc_id: r for r in fingerprints.edited_likeness(spark.createDataFrame(docs, ODD).repartition(5)).collect()}
    ordered = sorted(docs)
    for own, follower in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        half = len(own[1]) // 2
        edited = own[1][:len(own[1]) - half] + follower[1][:half]
        assert found[own[0]].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.edited_likeness(odd_docs).count() == odd_docs.count()
    assert fingerprints.edited_likeness(no_docs).count() == 0


def test_bands_find_similar_texts(spark):
    draw, texts = random.Random(6), []
    for _ in range(30):
        text = "".join(draw.choice("abcdefgh ") for _ in range(1500))
        texts += [text, text, text[:900] + "!" + text[900:]]
    prints = [(i, p.tobytes().hex()) for i, p in enumerate(fingerprints.fingerprints(texts))]
    found = fingerprints.similar_texts(spark.createDataFrame(prints, "doc_id bigint, fingerprint string")).collect()
    assert sum(r.group_id == r.doc_id - r.doc_id % 3 for r in found) >= 0.9 * len(texts)


def test_groups_equal_brute_force_in_shared_bands(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 4)
    draw = np.random.default_rng(7)
    passage = draw.integers(0, 256, 16)  # four bands that all share
    prints = draw.integers(0, 256, (40, fingerprints.SLOTS))
    prints[:, :16] = passage
    for row in range(10, 40, 3):  # each like the one before it in 52 of 64 places, 12 bands differ
        prints[row + 1:row + 3] = prints[row]
        prints[row + 1, 16::4] += 1
        prints[row + 2, 16::4] += 1
        prints[row + 2, 17::4] += 1
    prints = prints[:40].astype(np.uint8)
    group = np.arange(40)
    for a in range(40):
        for b in range(a):
            if (prints[a] == prints[b]).sum() >= 52:
                group[group == group[a]] = group[b]
    smallest = {g: int(np.flatnonzero(group == g)[0]) for g in set(group.tolist())}
    assert len(smallest) == 20
    made = spark.createDataFrame([(i, p.tobytes().hex()) for i, p in enumerate(prints)], "doc_id bigint, fingerprint string")
    found = {r.doc_id: r.group_id for r in fingerprints.similar_texts(made).collect()}
    assert found == {i: smallest[int(g)] for i, g in enumerate(group)}


# ---- pages ----

def test_main_text_of_unseen_layouts():
    model = html.fit_default()
    pages = [html.Page(p) for p in html.labelled_pages(80, seed=99)]
    judged = [(p > 0.5) == wanted for page in pages
              for p, wanted, text in zip(model.marginals(page)[0], page.wanted, page.texts, strict=True) if text]
    assert np.mean(judged) > 0.97
    page = ('<!DOCTYPE html><html><head><title>no</title><script>var t="</p>";</script></head><body><nav><ul><li>'
            '<a href="/">Home</a></li></ul></nav><article><h1>A &amp; B</h1><p><b>One\n  two.<br><p>Three.</article>'
            '<div class="comments"><p>I liked this text very much.</p></div><footer>&copy; me</footer>')
    assert model.text(page) == "A & B\nOne two.\nThree."


def test_marginals_equal_enumeration():
    model, page = html.TreeModel(), html.Page("<div class=a><p>x</p><nav>y</nav></div><p>z</p>")
    model.weights.update({"tag=p": 0.7, "tag=nav": -1.1, "name=a": 0.4, "run": 0.2})
    count, sums = len(page.parents), None
    for bits in range(1 << count):
        state = [bits >> i & 1 for i in range(count)]
        weight = np.exp(sum(s * sum(model.weights.get(f, 0) for f in fs) for s, fs in zip(state, page.features, strict=True))
                        + sum(model.edges[state[page.parents[i]]][state[i]] for i in range(1, count)))
        part = weight * np.array([1, *state])
        sums = part if sums is None else sums + part
    assert np.allclose(model.marginals(page)[0], sums[1:] / sums[0])


def test_odd_pages(spark):
    made = [(1, "u", None), (2, None, ""), (3, "u", "no markup at all, only text."), (None, "u", "<p>" * 3000 + "x")]
    pages = spark.createDataFrame(made, "page_id bigint, url string, html string").withColumn("text", F.lit("clash"))
    found = html.extract(pages, html.fit_default()).collect()
    assert len(found) == 4 and {r.page_id: r.text for r in found}[1] == ""
    assert all(r.n_chars == len(r.text) for r in found)


# ---- sharding ----

@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_minimax(seed):
    draw = random.Random(seed)
    sizes, shards = [draw.randint(1, 30) for _ in range(draw.randint(0, 11))], draw.randint(1, 4)

    def best(at, parts):
        if parts == 1 or at == len(sizes):
            return sum(sizes[at:])
        return min(max(sum(sizes[at:i]), best(i, parts - 1)) for i in range(at, len(sizes) + 1))

    cuts = [0, *sharding.minimax_cuts(sizes, shards), len(sizes)]
    assert len(cuts) == shards + 1 and cuts == sorted(cuts)
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) == best(0, shards)


def test_shards_keep_equal_texts_together(odd_docs, no_docs):
    found = sharding.shard_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    by_shard, by_text = collections.defaultdict(list), collections.defaultdict(set)
    for r in found:
        by_shard[r.shard].append(r.slot)
        by_text[r.text_crc32, r.size].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.shard_documents(no_docs).count() == 0
