"""Corpus operators against plain Python versions, on small invented texts with odd rows among them."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm.chats import format_preferences
from orderlens.llm.decontamination import benchmark_hits, without_contaminated
from orderlens.llm.encoding import encoder, tokenizer_text
from orderlens.llm.languages import identify_languages, keep_identified, language_dictionaries
from orderlens.llm.near_duplicates import keep_one_of_each_group, near_duplicates
from orderlens.llm.packing import fix_dominating_sets, pack_documents, plan_sequences
from orderlens.llm.quality import keep_good, learn_quality, score_quality
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.token_files import read_token_file, read_token_files, write_token_files
from orderlens.llm.urls import filter_urls
from orderlens.llm.vectors import link_vectors
from orderlens.llm.words import column_words

SCHEMA = "doc_id long, text string, family string, score string"  # the last two clash with names used inside
NAMES = "ardent basil copper dune ember fjord garnet hazel iris jade kelp lotus maple nectar onyx pearl quartz reed sage teal".split()


def invented_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(NAMES) + rng.choice(["", "s", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    base = [invented_text(rng, n) for n in (3, 40, 60, 90, 120, 400, 3000)]
    texts = [None, "", " \n", "?!", "Ünïcode 漢字 текст<|endoftext|>", *base, base[2], base[2]]
    for text in base[1:5]:
        words = text.split()
        for _ in range(6):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, base[0], "x", "y"), (6, base[1], "x", "y"), (6, base[1], "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def library_ids(text):
    return encoder(tokenizer_text()).library.encode(text or "", add_special_tokens=False).ids


def test_word_hashes_stand_for_words(rows):
    texts = [r[1] for r in rows] + ["a b" * 200_000]
    seen = {}
    for row, _, hashes, _, _ in column_words(pa.array(texts)):
        expected = words(texts[row])
        assert len(hashes) == len(expected)
        assert all(seen.setdefault(h, w) == w for h, w in zip(hashes.tolist(), expected))
    assert len(set(seen.values())) == len(seen)


def test_near_duplicates_equal_brute_force(spark, docs, rows, nothing):
    unique = [r for r in rows if r[0] is not None and r[0] != 6]
    sets = {r[0]: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for r in unique if (w := words(r[1]))}
    links = {a: [b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(unique, SCHEMA)).collect()}
    assert len(found) == len(unique)
    for doc_id, row in found.items():
        reached, todo = set(), [doc_id]
        while todo:
            if (at := todo.pop()) not in reached:
                reached.add(at)
                todo += links.get(at, [])
        assert (row.n_links, row.group_id) == (len(links.get(doc_id, [])), min(reached))
    assert near_duplicates(docs).count() == len(rows)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    assert near_duplicates(nothing).count() == 0


def test_token_counts_files_and_packing_agree_with_the_library(docs, rows, nothing, tmp_path):
    expected = Counter((r[0], len(library_ids(r[1]))) for r in rows)
    counts = count_tokens(docs, tokenizer_text(), frequent=20).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in counts) == expected
    assert Counter((r.doc_id, r.n_bytes) for r in counts) == Counter((r[0], len((r[1] or "").encode())) for r in rows)

    files = write_token_files(docs, tokenizer_text(), str(tmp_path / "tokens"))
    back = read_token_files(files).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens - 1) for r in back) == expected
    assert [r.start for r in back] == np.cumsum([0, *(r.n_tokens for r in back)])[:-1].tolist()
    checks = {(r[0], zlib.crc32(np.array([*library_ids(r[1]), 0], "<u4").tobytes())) for r in rows}
    assert {(r.doc_id, r.ids_crc32) for r in back} == checks
    wanted = [x for f in files.collect() for x in read_token_file(f.file, [9])]
    assert [(i, ids.tolist()) for i, _, ids in wanted] == [(9, [*library_ids(rows[9][1]), 0])]

    packed = pack_documents(docs, tokenizer_text(), capacity=256).orderBy("sequence_id", "offset").collect()
    position = Counter()
    for piece in packed:
        assert piece.offset == position[piece.sequence_id]
        position[piece.sequence_id] += piece.length
    assert max(position.values()) <= 256
    assert sum(p.length for p in packed) == sum((n + 1) * k for (_, n), k in expected.items())
    assert all(p.length == 256 for p in packed if p.piece > 0)
    assert count_tokens(nothing, tokenizer_text()).count() == pack_documents(nothing, tokenizer_text()).count() == 0
    assert read_token_files(write_token_files(nothing, tokenizer_text(), str(tmp_path / "none"))).count() == 0


def fewest(items, capacity):
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if room >= items[i]:
                place(i + 1, [*rooms[:k], room - items[i], *rooms[k + 1:]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(5)
    for _ in range(200):
        capacity = rng.randint(5, 30)
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 7))), reverse=True)
        fixed, rest = fix_dominating_sets(Counter(items), capacity)
        left = sorted(Counter(rest).elements(), reverse=True)
        assert sum(times for _, times in fixed) + fewest(left, capacity) == fewest(items, capacity)
        total = Counter()
        for filling, times in plan_sequences(Counter(items), capacity):
            assert sum(length * n for length, n in filling) <= capacity
            total.update({length: n * times for length, n in filling})
        assert total == Counter(items)


@pytest.mark.parametrize("pass_bytes", [4_000_000, 300])
def test_benchmark_hits_equal_brute_force(spark, docs, rows, nothing, pass_bytes):
    source = rows[9][1].split()
    items = [(1, " ".join(source[5:30]), 0), (2, "jade  KELP", 0), (3, None, 0), (4, "...", 0), (None, " ".join(source[50:70]), 0), (2, "jade  KELP", 0)]
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id long")
    windows = {}
    for item, text, _ in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    expected = Counter()
    for doc_id, text, *_ in rows:
        w, hit, names = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= owners
        expected[doc_id, len(w), len(hit), ",".join(sorted(str(n) for n in names if n is not None))] += 1
    found = benchmark_hits(docs, benchmark, pass_bytes=pass_bytes)
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in found.collect()) == expected
    assert without_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert benchmark_hits(nothing, benchmark).count() == 0


def test_contaminated_rows_go_whatever_their_id(spark):
    benchmark = spark.createDataFrame([("a", "jade kelp lotus")], "item_id string, text string")
    rows = [(None, "jade kelp lotus"), (None, "reed sage"), (1, "Jade kelp lotus"), (1, "teal onyx"), (2, None)]
    kept = without_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, "reed sage"), (1, "teal onyx"), (2, None)])


def test_languages_on_invented_ones(spark, docs, nothing):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ern", "ung", "gel"]}
    texts = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(60)), lang) for i in range(60) for lang, s in sounds.items()]
    labelled = spark.createDataFrame([*texts, (None, None, "aa"), (1, "no language", None)], "doc_id long, text string, lang string")
    dictionaries = language_dictionaries(labelled.where("doc_id < 40"))
    found = identify_languages(labelled.where("doc_id >= 40"), dictionaries).join(labelled, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.45 * found.count()  # each id has both languages
    plain = identify_languages(docs.where("doc_id < 4"), dictionaries).collect()
    assert {(r.lang_pred, r.score, r.rejected) for r in plain} == {("und", 0.0, True)}
    assert keep_identified(labelled, labelled).columns == labelled.columns
    short = spark.createDataFrame([(1, "Q"), (2, "zz"), (3, "?!"), (4, "zz " + "qxj" * 2)], "doc_id long, text string")
    assert {r.doc_id for r in identify_languages(short, dictionaries).where("not rejected").collect()} == {1, 2, 4}
    assert identify_languages(nothing, {}).count() == 0 and language_dictionaries(labelled.limit(0)) == {}


def test_quality_scorer_finds_junk_without_labels(spark, docs, nothing):
    rng = random.Random(3)
    good = [invented_text(rng, rng.randint(30, 90)).capitalize() + "." for _ in range(300)]
    junk = [f"{rng.choice(['***', '$$$', '%%%'])} ".join(invented_text(rng, 40).split()) for _ in range(30)]  # deliberately spoilt text
    shouts = [invented_text(rng, 40).upper().replace(" ", "!! ") for _ in range(30)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(good + junk + shouts)], "doc_id long, text string")
    lost = {r.doc_id for r in score_quality(table, learn_quality(table)).where("rejected").collect()}
    assert len(lost & set(range(300))) <= 3 and len(lost - set(range(300))) >= 57
    assert keep_good(docs).columns == docs.columns
    assert keep_good(nothing).count() == 0


def test_url_rules_and_aliases(spark):
    canonical = '<link href="https://a.example.net/de/1?ref=x" rel="canonical">'
    pages = [
        (1, "https://a.example.net/de/1", None), (2, "http://copy.test/1", canonical), (3, "HTTP://A.EXAMPLE.NET/en/2#x", ""),
        (4, "http://copy.test/2?utm_source=f", '<meta http-equiv="refresh" content="0; url=/1">'), (5, None, None), (6, "no-scheme.net/", None),
        (7, "http://both.test/", canonical), (8, "http://b.org/fr/1", '<link rel=canonical href=http://both2.test/a>'),
        (9, "http://both2.test/a", '<link rel=canonical href=http://c.net/>'), (10, "https://x.net", None), (10, "https://x.net", None),
    ]
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(pages)
    assert verdicts[1] == ("a.example.net", "/de/1", "net/", "block")
    assert verdicts[2][2:] == verdicts[4][2:] == verdicts[7][2:] == (None, "block")
    assert verdicts[3] == ("a.example.net", "/en/2", "example.net/en/", "allow")
    assert verdicts[5] == verdicts[6] == ("", "", None, "allow")
    assert verdicts[9][2:] == (None, "allow")  # one alias is explicitly allowed, another blocked
    assert verdicts[10] == ("x.net", "", None, "allow")


def test_home_and_folder_pages_share_their_verdict(spark):
    pages = [
        (1, "http://copy.test/1", "<link rel=canonical href=http://c.net/>"), (2, "http://copy.test/2", "<link rel=canonical href=http://example.com/de/>"),
        (3, "http://copy.test/3", "<link rel=canonical href=http://example.net/en/>"), (4, "http://d.net", None), (5, "https://d.net/", None),
    ]
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.verdict, r.decided_by) for r in found} == {
        1: ("block", "alias"), 2: ("block", "alias"), 3: ("allow", "alias"), 4: ("block", "alias"), 5: ("block", "rule")}


def test_only_links_that_lead_on_at_once_join_pages(spark):
    blocked = "http://c.net/a/b"
    pages = [  # made-up pages
        (1, "http://p.test/1", f"<!-- <link rel=canonical href={blocked}> -->"), (2, "http://p.test/2", f'<meta http-equiv=refresh content="600; url={blocked}">'),
        (3, "http://p.test/3", f'<meta http-equiv=refresh content="0;URL={blocked}">'), (4, "http://q.test/x/y/z", "<link rel=canonical href=../../1>"),
        (5, "http://q.test/1", f"<link rel=canonical href={blocked}>"), (6, "http://r.test/", "<link rel=canonical href=http://c.net/../../a/./c/../b?ref=1>"),
    ]
    found = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "block", 6: "block"}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 32))
    vectors = np.concatenate([c + 0.02 * rng.standard_normal((8, 32)) for c in centres])
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [1.0, 2.0]), (905, [None] * 32), (None, vectors[0].tolist()), (906, vectors[0].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    full = np.vstack([vectors, vectors[:1]])
    unit = full / np.linalg.norm(full, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in link_vectors(table).collect()}
    assert len(found) == len(vectors) + len(odd)
    got = np.array([found[i].n_links for i in [*range(len(vectors)), 906]])
    assert (got <= near.sum(axis=1) - 1).all() and got.sum() >= 0.9 * (near.sum() - len(full))
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    lowest = reach.argmax(axis=1)
    assert [found[i].component_id for i in range(len(vectors))] == lowest[:-1].tolist() and found[906].component_id == lowest[-1]
    assert all(found[i].kept == (found[i].component_id == i) for i in [*range(len(vectors)), 906])
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 904, 905))
    assert link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("size", [64, 5])
def test_vector_links_close_to_the_limit_are_found(spark, size):
    rng = np.random.default_rng(8)
    first, aside = rng.standard_normal((2, 1500, size)) * np.linspace(1, 0.3, size)
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    cosine = rng.uniform(0.9501, 0.96, (1500, 1))
    second = cosine * first + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    unit = np.concatenate([first, second])
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in link_vectors(table, sample=600).collect()}  # most pairs are outside the sample
    got = np.array([found[i] for i in range(len(unit))])
    assert (got <= near).all() and got.sum() >= 0.99 * near.sum()


def test_vector_links_of_small_and_large_groups(spark):
    rng = np.random.default_rng(9)
    centres = np.repeat(rng.standard_normal((60, 16)), [300, 40, 40] + [3] * 57, axis=0)
    vectors = centres + 0.1 * rng.standard_normal(centres.shape)  # copies that now and then fall into different groups
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in link_vectors(table).collect()}
    got = np.array([found[i] for i in range(len(vectors))])
    assert (got <= near).all() and got.sum() >= 0.999 * near.sum()


def test_preference_pairs_share_a_prompt(spark):
    turns = [  # made-up conversations
        (1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Hello <|im_end|>"), (1, False, 0, "user", "Hi"), (1, False, 1, "assistant", None),
        (2, True, 0, "user", "Same"), (2, False, 0, "user", "Same"), (3, True, 0, None, "Alone"), (None, True, 0, "user", "x"), (4, None, 0, "user", "x"),
    ]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(turns, "pair_id long, preferred boolean, turn long, role string, text string")).collect()}
    assert found[1].prompt == "<|im_start|>user\nHi<|im_end|>\n" and found[1].prompt_turns == 1
    assert [tuple(s) for s in found[1].chosen] == [("<|im_start|>assistant\n", False), ("Hello < |im_end|><|im_end|>\n", True)]
    assert [tuple(s) for s in found[1].rejected] == [("<|im_start|>assistant\n", False), ("<|im_end|>\n", True)]
    assert found[2].chosen == found[2].rejected == [] and found[2].prompt_turns == 1
    assert found[3].prompt == "" and len(found[3].chosen) == 2 and found[3].rejected == []
    assert found[4].prompt == "" and found[4].chosen == []
    alike = [(1, kind, turn, "user", text) for kind, first in ((True, None), (False, "")) for turn, text in ((0, first), (1, str(kind)))]  # made up
    assert format_preferences(spark.createDataFrame(alike, "pair_id long, preferred boolean, turn long, role string, text string")).first().prompt_turns == 1
