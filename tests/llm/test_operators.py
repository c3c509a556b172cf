"""Training-data operators against brute force and round trips, on small made-up documents."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from keyedstreams.llm import (bpe, components, exact_dedup, mixing, pseudo_likelihood, quality_classifier,
                              quality_rules, repeats, set_join, url_filter, warc_fixity)

SCHEMA = "doc_id long, text string, source string, size int, score double"


def make_texts() -> list:
    """Invented words, with copies, near copies, shared passages, and odd texts."""
    rnd = random.Random(3)
    words = ["".join(rnd.choices("aeioustrn", k=rnd.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choices(words, k=n))
    passage = prose(40)
    texts = [prose(rnd.randint(5, 300)) for _ in range(30)]
    texts += [texts[0], texts[1].replace(" ", "\n"), texts[2] + " end", "new " + texts[3]]
    texts += [f"{prose(30)} {passage} {prose(30)}" for _ in range(6)]
    return texts + [None, "", " \n\t", "one", "One", "two words", "a" * 5000, "wher. " * 300,
                    "é" * 150, "<|endoftext|> x", "\x1c \x85 odd", prose(20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["b", "a", None][i % 3], 1, 0.5) for i, t in enumerate(make_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in enumerate(make_texts())}


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


@pytest.mark.parametrize("digest", [None, lambda text: text.substr(1, 1)])
def test_exact_copies(docs, texts, digest):
    # The second digest makes different texts collide.
    got = by_id(exact_dedup.group_copies(docs, digest) if digest else exact_dedup.group_copies(docs))
    bare = {i: "".join(c for c in t if c not in " \t\n\x0b\x0c\r") for i, t in texts.items()}
    for i, text in bare.items():
        same = [j for j in bare if bare[j] == text]
        keep = min(same, key=lambda j: (-len(texts[j]), j))
        want = (keep, len(same), i == keep, hashlib.sha256(text.encode()).hexdigest())
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"], got[i]["text_sha256"]) == want


def test_exact_copies_of_a_large_group_with_repeated_rows(spark):
    copies = [(i, "the same" + " " * (i == 700)) for i in range(2000)]
    rows = copies + copies[:5] + [(5000, "alone"), (5001, "twice"), (5001, "twice")]
    got = exact_dedup.group_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {(r["keep_id"], r["group_size"]) for r in got} == {(700, 2005), (5000, 1), (5001, 2)}
    assert sorted(r["doc_id"] for r in got if r["kept"]) == [700, 5000, 5001, 5001]


def test_repeats(docs, texts):
    got = by_id(repeats.remove_repeats(docs))
    seen = set()
    for i, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        assert (got[i]["n_removed"], got[i]["n_spans"], got[i]["kept"]) == (sum(gone), spans, kept)


@pytest.mark.parametrize("partitions", [1, 4])
def test_a_repeated_row_does_not_repeat_itself(spark, partitions):
    text = " ".join(map(str, range(200)))
    rows = [(1, text), (1, text), (2, "short"), (3, f"new {text}"), (3, f"new {text}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    got = [(r["doc_id"], bytes(r["kept"]).decode()) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == [(1, text), (1, text), (2, "short"), (3, "new "), (3, "new ")]


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_similar_sets(docs, texts, k, percent):
    got = by_id(set_join.join_similar(docs, k, percent))
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    words = {i: t.translate(lower).encode().split() for i, t in texts.items()}
    sets = {i: {tuple(w[j:j + k]) for j in range(max(len(w) - k + 1, 1))} if w else set() for i, w in words.items()}
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {x: new if c == old else c for x, c in component.items()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(s), component[i]) for i, s in sets.items()}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80)], "a long, b long")
    assert {tuple(r) for r in components.connect(links).collect()} == {
        *((i, 1) for i in range(1, 41)), (80, 80), (90, 80)}


def test_tokens_equal_the_tokenizers_library(docs, texts):
    path = bpe.vocabulary()
    library = Tokenizer.from_file(path)
    got = by_id(bpe.encode_documents(docs, path))
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i]["ids"] == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    assert sum(r["target"] for r in rows) > 0 and all(r["taken"] <= 2 * r["size"] for r in rows)
    for target in {r["target"] for r in rows}:
        own = [r for r in rows if r["target"] == target]
        assert 0 <= target - sum(r["taken"] for r in own) + 1e-6 <= max(r["size"] for r in own) + 1


def test_a_source_of_blank_texts_costs_nothing(spark):
    rows = [(1, None, "blank"), (2, " \n", "blank"), (3, "three words here", "full"), (4, "two words", "full")]
    got = by_id(mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["target"] == got[1]["taken"] == got[2]["taken"] == 0 < got[3]["taken"] + got[4]["taken"]


def test_rule_statistics(docs, texts):
    got = by_id(quality_rules.judge(docs))
    for i, text in texts.items():
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 3000 else None
        assert got[i]["n_words"] == len(words) and got[i]["word_chars"] == sum(map(len, words))
        if twice is not None:
            covered = {j + x for j, w in enumerate(windows) if w in twice for x in range(3)}
            assert got[i]["n_repeat_words"] == len(covered)


def test_urls(spark):
    # Made-up addresses.
    cases = {"http://a.net/x": "net/", "HTTP://B.Example.NET/en/1?q": "example.net/en/", "http://net": None,
             "http://example.com/de/": "example.com/de/", "http://notexample.com/de/": None, "no scheme": None,
             None: None, "x://ORG/fr/#": "org/fr/", "": None}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    entries = spark.createDataFrame(url_filter.ENTRIES, "host string, path string, verdict string")
    got = {r["page_id"]: r["rule"] for r in url_filter.filter_pages(pages, entries).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.filter_pages(pages, entries.limit(0)).where("verdict = 'allow'").count() == len(cases)


def test_fixity_finds_made_up_damage(spark, tmp_path):
    pages = spark.range(100).selectExpr("id as page_id", "concat('http://x/', id) as url", "repeat('text ', 9) as html")
    warc_fixity.write_archive(pages, f"{tmp_path}/a", 3)
    damaged = pages.where("page_id <> 7").selectExpr("page_id", "url", "if(page_id = 50, 'other', html) as html")
    warc_fixity.write_archive(damaged, f"{tmp_path}/b", 3)
    found = warc_fixity.audit(spark, f"{tmp_path}/a", f"{tmp_path}/b", r"part-(\d+)[^/]*$")
    assert {(r["record_id"], r["status"]) for r in found.collect()} == {
        ("urn:page:7", "missing"), ("urn:page:50", "damaged")}


def test_fixity_locates_a_flipped_byte_in_a_stored_file(spark, tmp_path):
    pages = spark.range(60).selectExpr("id as page_id", "concat('http://x/', id) as url", "repeat('text ', 9) as html")
    warc_fixity.write_archive(pages, f"{tmp_path}/a", 2)
    (tmp_path / "b").mkdir()
    for path in (tmp_path / "a").glob("part-*"):
        data = bytearray(path.read_bytes())
        if path.name.startswith("part-00001"):
            # Damage made up for the test, in the middle of the file; the byte is no valid UTF-8.
            at = data.index(b"text ", len(data) // 2)
            data[at] ^= 0x80
            flipped = at
        (tmp_path / "b" / path.name).write_bytes(data)
    found = warc_fixity.audit(spark, f"{tmp_path}/a", f"{tmp_path}/b", r"part-(\d+)[^/]*$").collect()
    assert [(r["file"], r["status"]) for r in found] == [("00001", "damaged")]
    assert found[0]["offset"] <= flipped < found[0]["offset"] + found[0]["length"] + len(warc_fixity.START)


def test_models_on_documents_they_have_not_seen(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    unseen = quality_classifier.classify(docs, labels).where("held_out").join(labels, "doc_id")
    right, total = unseen.selectExpr("sum(int(predicted = quality))", "count(*)").first()
    assert right >= 0.95 * total > 0
    # Shuffled words are harder to predict from their neighbours than running text.
    train = pseudo_likelihood.score(docs).selectExpr("sum(log_likelihood)").first()[0]
    mixed = docs.selectExpr("doc_id", "array_join(shuffle(split(text, ' ')), ' ') as text")
    assert pseudo_likelihood.score(mixed).selectExpr("sum(log_likelihood)").first()[0] < train


@pytest.mark.parametrize("n_rare", [0, 5000])
def test_a_word_in_the_place_of_an_equally_frequent_one_scores_lower(spark, n_rare):
    # Invented words: "xat" stands only among p-words and "yat" among q-words, but for the last two texts.
    # With many fillers before them in frequency, both, but not the words beside them, are too rare for the network's vocabulary.
    rnd = random.Random(5)
    side = lambda letter: " ".join(f"{letter}{rnd.randrange(5)}en" for _ in range(4))
    rows = [f"{side(a)} {w} {side(a)}" for _ in range(300) for a, w in (("p", "xat"), ("q", "yat"))]
    rows += [f"{side('p')} yat {side('p')}", f"{side('q')} xat {side('q')}"]
    fillers = [f"f{i}il" for i in range(n_rare)]
    rows += [" ".join(fillers)] * 305 if n_rare else []
    numbered = list(enumerate(rows))
    rnd.shuffle(numbered)
    docs = spark.createDataFrame(numbered, "doc_id long, text string").repartition(2)
    got = {i: r["log_likelihood"] for i, r in by_id(pseudo_likelihood.score(docs, groups=4)).items()}
    usual = sum(got[i] for i in range(600)) / 600
    assert max(got[600], got[601]) < usual - 1


@pytest.mark.parametrize("operator", [
    exact_dedup.group_copies, repeats.remove_repeats, set_join.join_similar, mixing.mix, quality_rules.judge,
    pseudo_likelihood.score])
def test_no_documents(docs, operator):
    assert operator(docs.limit(0)).count() == 0
