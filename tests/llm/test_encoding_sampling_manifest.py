"""Byte-pair ids, importance resampling and the hash tree against plain versions, on small invented rows with odd ones among them."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from orderlens.llm import byte_pairs, manifest
from orderlens.llm.byte_pairs import BytePairs, byte_pair_round_trip, decode_ids, encode_texts
from orderlens.llm.encoding import SPLIT_PATTERN, tokenizer_text
from orderlens.llm.manifest import build_manifest, document_proofs, folded_root, place_in_log, prove
from orderlens.llm.resampling import resample

RANKS = tokenizer_text("byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, rank string, part string"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def table():
    return BytePairs(RANKS)


@pytest.fixture(scope="module")
def plain():
    ranks = {byte_pairs.base64.b64decode(a): int(b) for a, b in map(str.split, RANKS.splitlines())}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    return [None, "", " \n\t ", "It's  the dog's 12 bones!", "漢字と😀 emoji 🏳️‍🌈 <|endoftext|>", "a՘b ₝", "=" * 3000, "word " * 2000, "same", "same"]


def test_ids_equal_the_rank_rule(table, plain, texts, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SPAN", 100)  # cut even short texts into sections
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 5)
    for text in texts:
        assert table.encode(text).tolist() == plain.encode_ordinary(text or "")


def test_round_trip_starts_and_split_characters(spark, table, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    rows = decode_ids(encode_texts(docs, RANKS, with_starts=True), RANKS, with_text=True).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, ids = texts[row.doc_id] or "", np.frombuffer(row.ids, "<u4")
        assert (row.text, row.decoded) == (text, text.encode())
        before = [len(table.decode(ids[:i])) for i in range(len(ids))]
        assert row.starts == [len(text.encode()[:b + 1].decode(errors="ignore")) - (text.encode()[b] < 128 or b + 1 == len(text.encode()))
                              if text.encode()[b] < 128 else len(text.encode()[:b].decode(errors="ignore")) for b in before]
    emoji = table.encode("😀")
    assert len(emoji) > 1 and table.decode(emoji[:1]).decode(errors="replace") == "�"
    assert decode_ids(spark.createDataFrame([(None,)], "ids binary"), RANKS).first().decoded is None
    assert encode_texts(docs.limit(0), RANKS).count() == 0


def test_stored_documents_come_back_whole(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("expected"))
    back = byte_pair_round_trip(spark, sf_small)
    assert back.join(docs, "doc_id").where("expected = decoded_sha256").count() == docs.count() == back.count()


def runs_of(text, longest):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, texts, longest):
    made_up = [*texts, "Alpha beta\0gamma", "é Ünï-cödé", *(f"alpha beta {'gamma ' * (i % 7)}{i}" for i in range(60))]
    rows = [(i, t, "x", "y") for i, t in enumerate(made_up)] + [(None, "alpha beta gamma delta", "x", "y")]
    target, size = ["alpha beta gamma", None, "beta gamma delta delta"], 50
    bucket = lambda run: zlib.crc32(run.encode()) % size
    s = Counter(bucket(r) for row in rows for r in runs_of(row[1], longest)[1])
    t = Counter(bucket(r) for text in target for r in runs_of(text, longest)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in range(size)}
    expected = {}
    for doc_id, text, *_ in rows:
        n_words, runs = runs_of(text, longest)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(r)] for r in runs) // len(runs) if runs else 0
        expected[doc_id] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words]
    able = sorted((i for i in expected if expected[i][3] >= 3), key=lambda i: (-expected[i][2], -1 if i is None else i))
    drawn = {i: r for r, i in enumerate(able[:len(able) * 30 // 100], 1)}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), 30, 7, 3, longest, size).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == {i: [*e[:3], drawn.get(i)] for i, e in expected.items()}
    assert len(found) == len(rows)


def test_resampling_of_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resample(nothing, nothing).count() == 0


def test_places_in_a_postorder_log():
    for leaves in (1, 2, 16, 17, 255, 256, 257, 300):
        builder = manifest.LogBuilder(manifest.levels_above(leaves, 3))
        order, add = [], builder.add
        builder.add = lambda node, level=0: (order.append(level), add(node, level))
        for i in range(leaves):
            builder.add(str(i))
        builder.finish()
        counts = [order.count(level) for level in range(max(order) + 1)]
        seen = Counter()
        for place, level in enumerate(order):
            assert place_in_log(level, seen[level], counts) == place
            seen[level] += 1


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root, and for each leaf the other digests of its runs."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k, members in enumerate(groups[at:at + 16]):
                for leaf in members:
                    proofs[leaf] += run[:k] + run[k + 1:]
            above.append(sha("".join(run)))
            joined.append([leaf for members in groups[at:at + 16] for leaf in members])
        nodes, groups = above, joined
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_hash_tree_equals_brute_force(spark, levels):  # low builders need several layers even for few rows
    sizes = {"large": 700, None: 1, "": 16, "é": 17, "z": 2} | {f"s{i}": 1 for i in range(15)}
    rows = [(i * 7 % 1000, source, sha(f"{source}{i}")) for source, n in sizes.items() for i in range(n)]
    rows += [rows[0], (None, "z", sha("no id"))]
    trees = defaultdict(list)
    for doc_id, source, digest in rows:
        trees[source].append((-1 if doc_id is None else doc_id, digest))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([d for _, d in sorted(trees[s])]) for s in order}
    root, above = plain_tree([built[s][0] for s in order])
    expected = Counter((i, d, built[s][0], sha("".join(built[s][1][k] + above[order.index(s)])))
                       for s in order for k, (i, d) in enumerate(sorted(trees[s])))
    made = build_manifest(spark.createDataFrame(rows, "doc_id long, source string, digest string").repartition(5), levels)
    assert made.root == root
    found = prove(made).select("doc_id", "digest", "subroot", F.sha2(F.array_join("siblings", ""), 256).alias("proof"), folded_root("digest").alias("folded")).collect()
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.digest, r.subroot, r.proof) for r in found) == expected
    assert {r.folded for r in found} == {root}


def test_changed_texts_fail_their_proofs(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = document_proofs(spark, sf_small).join(docs, "doc_id").collect()
    assert len(found) == docs.count()
    for row in found:
        fields = [row.doc_id, row.source, row["lang"], row.n_chars, row.text]
        assert row.leaf == sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))
        capitals = re.search("[A-Z]", row.text or "") and zlib.crc32(str(row.doc_id).encode()) % 5 == 0
        assert row.verified == (not capitals)
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_proofs(spark, str(tmp_path)).count() == 0
