"""The text jobs against plain one-document-at-a-time versions, on small rows with odd ones among them.

All texts, addresses and credentials here are made up for the tests.
"""

import re
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import repeats, simhash, vector_search
from marquee.llm.bpe import decode_bpe, default_ranks_path, encode_bpe, read_ranks, word_encoder
from marquee.llm.decontaminate import find_benchmark
from marquee.llm.pretokens import SPLIT_PATTERN, WordEncoder, pretokens_of, split_pretokens
from marquee.llm.quality import classify_quality, held_out
from marquee.llm.secrets import ACCESS_ID, ASSIGNMENT, HEX_RUN, KINDS, find_secrets, mask_secrets
from marquee.llm.token_edits import Edit, TokenTree
from marquee.llm.token_files import FrequencyTable, decode_block, encode_block, read_token_files, write_token_files
from marquee.llm.url_rules import SiteRule, judge_urls
from marquee.llm.vector_search import top_inner_products

WORDS = "the quick brown fox jumps over a lazy dog while été 漢字 rains 12 Times".split()
DOCS = "doc_id bigint, text string"


def prose(seed: int, size: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 30_000)
    texts = [prose(i, 80) for i in range(2, 20)] + [prose(2, 80), prose(3, 80) + " end", None, "", " \n\t ", "one",
             "ONE", long, "x" + prose(4, 60), "it's  12²\x1c　b 🙂", prose(5, 50) + "\n" + prose(5, 50)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(docs, rows, empty):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], component[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_rows_without_an_id_join_others(spark):
    prints = [(5, 0), (None, 0b11), (3, 0b1111), (4, 0b1111), (None, -1), (9, 255 << 30)]
    groups = simhash.group_fingerprints(spark.createDataFrame(prints, "doc_id bigint, fingerprint bigint"))
    assert dict(groups.collect()) == {0: 3, 0b11: 3, 0b1111: 3, -1: None, 255 << 30: 9}


@pytest.mark.parametrize("wide", [8192, 10])
def test_links_of_crowded_fingerprints(spark, monkeypatch, wide):
    monkeypatch.setattr(simhash, "WIDE_BUCKET", wide)
    random = np.random.default_rng(5)
    prints = {0, 2**63 - 1}
    for centre in random.integers(-2**63, 2**63 - 1, 5):
        prints |= {int(centre) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in random.integers(0, 62, (250, 2))}
    prints = sorted(prints)
    least = list(range(len(prints)))
    near = [(a, b) for a in least for b in range(a) if ((prints[a] ^ prints[b]) % 2**64).bit_count() <= 2]
    for _ in range(6):
        for a, b in near:
            least[a] = least[b] = min(least[a], least[b])
    links = simhash.link_fingerprints(spark.createDataFrame(list(zip(prints, range(len(prints)))), "fingerprint bigint, id bigint"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == least


def test_tokens_equal_the_tokenizer_library(docs, rows, empty):
    library = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(default_ranks_path()),
                                special_tokens={})
    both = docs.union(docs.where("doc_id = 3"))
    found = decode_bpe(encode_bpe(both)).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert r.token_ids == library.encode_ordinary(r.text or "") and bytes(r.decoded).decode() == (r.text or "")
    assert encode_bpe(empty).count() == 0


def test_latin_texts_split_as_by_the_exact_pattern():
    random, letters = np.random.default_rng(12), list("ab'stmdrevl  \n\t12_-×÷éſÀ.!\x0b\x1b~`")
    for size in random.integers(0, 15, 20_000):
        text = "".join(random.choice(letters, size))
        assert split_pretokens(text) == regex.findall(SPLIT_PATTERN, text)


def test_texts_split_together_as_one_by_one():
    random, letters = np.random.default_rng(13), list("ab'''stmdrevl   \n\t12_-×é.\x1c\x85\u3000²漢١😀\u0301")
    encoder = WordEncoder(lambda words: (list(w.encode()) for w in words), limit=40)
    for size in [0, 1, *[30] * 500]:
        texts = ["".join(random.choice(letters, n)) for n in random.integers(0, 15, size)]
        words, counts = pretokens_of(texts)
        exact = [regex.findall(SPLIT_PATTERN, text) for text in texts]
        assert words.to_pylist() == [w for text in exact for w in text] and counts.tolist() == [*map(len, exact)]
        ids, counts = encoder.encode(texts)
        assert bytes(ids.tolist()) == "".join(texts).encode() and counts.tolist() == [len(t.encode()) for t in texts]


def test_token_counts_follow_edits():
    encoder, random = word_encoder(default_ranks_path()), np.random.default_rng(6)
    letters = list("ab'sl  \n\té12²_-")

    def text(size):
        return "".join(random.choice(letters, size))

    for size in [0, 1, 5, 40, 400] * 60:
        old = text(size)
        cuts = sorted(random.integers(0, size + 1, 6).tolist())
        edits = [Edit(a, b, text(4)) for a, b in zip(cuts[::2], cuts[1::2])]
        words = split_pretokens(old)
        tree = TokenTree.of(words, encoder.count(words))
        tree.apply(old, edits, encoder)
        for e in reversed(edits):
            old = old[:e.start] + e.text + old[e.end:]
        assert tree.total == encoder.count(split_pretokens(old)).sum()


@pytest.mark.parametrize("size", [1, 63, 130, 5000, 200_001])
def test_token_blocks_round_trip(size):
    random = np.random.default_rng(size)
    table = FrequencyTable.of_counts(random.integers(0, 1000, 500) ** 2)
    ids = random.zipf(1.4, size) % 500
    block = encode_block(ids, table)
    assert (decode_block(block, table) == ids).all()
    broken = bytearray(block)
    broken[20] ^= 255  # in the checksum
    with pytest.raises(ValueError):
        decode_block(bytes(broken), table)


def test_token_files_keep_order_and_starts(spark, docs, rows, empty, tmp_path):
    write_token_files(docs.repartition(5), str(tmp_path / "some"))
    found = sorted(read_token_files(spark, str(tmp_path / "some")).collect())
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    assert [r.start for r in found] == np.cumsum([0, *(len(r.token_ids) for r in found)])[:-1].tolist()
    assert all(r.token_ids[-1] == 2 for r in found) and found[20].token_ids == [2]
    plain = spark.read.parquet(str(tmp_path / "some" / "plain")).selectExpr("sum(length(payload))").first()[0]
    assert plain == 2 * sum(len(row.token_ids) for row in found)  # two bytes hold any id of this vocabulary
    write_token_files(empty, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("shard", [256, 2])
def test_repeats_equal_counting_every_window(spark, rows, empty, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    passage = prose(21, 50)
    rows = rows + [(100 + i, f"{prose(30 + i, 20)} {passage} {prose(60 + i, 20)}") for i in range(12)]
    docs = spark.createDataFrame(rows + rows[-1:], DOCS)  # the last row comes twice
    rows = rows + [(None, rows[-1][1])]
    words = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[s:s + 35]) for w in words.values() for s in range(len(w) - 34))
    for r in repeats.remove_repeats(docs).collect():
        w = words[r.doc_id]
        gone = {p for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for p in range(s, s + 35)}
        kept = b" ".join(x for p, x in enumerate(w) if p not in gone).decode()
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), kept)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_keep_columns_of_any_name(spark):
    twice = prose(11, 40)
    docs = spark.createDataFrame([(1, twice, "a", "b"), (2, twice, "c", "d")], "doc_id bigint, text string, key string, Spans string")
    found = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r.key, r.Spans, r.n_removed, r.kept) for r in found] == [("a", "b", 40, ""), ("c", "d", 40, "")]


def test_benchmark_hits_equal_looking_everywhere(spark, docs, rows):
    items = [(1, prose(7, 80).split("fox")[0] + prose(4, 25)), (2, "ONE"), (3, None), (4, "..."), (None, prose(8, 12)),
             (2, "one"), (10, prose(9, 15))]
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(i, tuple(w[s:s + 10])) for i, t in items if (w := split(t)) for s in range(max(1, len(w) - 9))}
    for r in find_benchmark(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect():
        w, hit, ids = split(r.text), set(), set()
        for item, window in windows if len(w) < 1000 else ():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s:s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    ids.add(item)
        if len(w) < 1000:
            assert {p for a, b in r.hit_spans for p in range(a, b)} == hit
            assert r.item_ids == sorted(str(i) for i in ids if i is not None)


def test_secrets_and_their_masks(spark):
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    texts = ["secret=password: abcdefghijkl and token = '0123456789abcdef'", f"é {access} x\n{key} at https://a.b/c",
             f"{access}\n \n{key}", key, None, "", "AKIA12 deadbeef password=short"]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS))
    spans = [[(s.kind, s.start, s.end) for s in r.secrets] for r in found.orderBy("doc_id").collect()]
    assert spans[0] == [("assign", 34, 59), ("hex", 43, 59)]
    assert spans[1] == [("access", 2, 22), ("key", 25, 65), ("endpoint", 69, 82)]
    assert [[k for k, *_ in s] for s in spans[2:]] == [["access"], [], [], [], []]
    masked = [r.text for r in mask_secrets(found).orderBy("doc_id").collect()]
    assert masked[0] == "secret=password: abcdefghijkl and [SECRET]'" and masked[1] == "é [SECRET] x\n[SECRET] at [SECRET]"
    assert masked[3:] == texts[3:]


def test_long_texts_with_many_secrets_equal_plain_patterns(spark):
    random = np.random.default_rng(8)
    parts = ["password=abcdefghij12", "x", "été", "token: 0123456789abcdef01", "0123456789abcdef" * 2, "AKIA" + "Z9" * 8,
             "secret=short", "\n\n"]  # made up for this test
    texts = [" ".join(random.choice(parts, size)) for size in (1, 7, 255, 256, 257, 3000)]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS))
    masked = dict(mask_secrets(found).select("doc_id", "text").collect())
    for r in found.collect():
        text = texts[r.doc_id]
        want = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGNMENT, text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer(ACCESS_ID, text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer(HEX_RUN, text)]
        assert [(s.start, KINDS.index(s.kind), s.end) for s in r.secrets] == sorted(want)
        out, at = "", 0
        for start, _, end in sorted(want):
            if start >= at:
                out += text[at:start] + "[SECRET]"
            at = max(at, end)
        assert masked[r.doc_id] == out + text[at:]


def test_keys_in_settings_and_beside_addresses_with_an_access_id(spark):
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10  # made up for this test
    texts = [f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}", f"https://a.b/c?AWSAccessKeyId={access} takes {key}.",
             f"https://a.b/?id={access}&key={key}=", f"{access}\n\nKEY={key}", f"{access} {key}x {key}_ -{key}"]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    assert [[(s.kind, r.text[s.start:s.end]) for s in r.secrets] for r in found] == [
        [("access", access), ("key", key)],
        [("endpoint", texts[1].split()[0]), ("access", access), ("key", key)],
        [("endpoint", texts[2]), ("access", access), ("key", key)],
        [("access", access)], [("access", access)]]


def test_url_rules(spark):
    urls = ["http://Example.COM/en/1", "http://www.example.com/en/", "http://a.com", "ftp://notexample.net/fr/x?y#z",
            "http://ads-x.org/1", "http://good.org/login?next=1", "http://good.org/loginpage", "no address", None, ""]
    rules = [SiteRule("com", "/", "allow"), SiteRule("example.com", "/en/", "block"),
             SiteRule("www.example.com", "/en/", "allow"), SiteRule("net", "/fr/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("example.com/en/", "block"), ("www.example.com/en/", "allow"), (None, "allow"), ("net/fr/", "block"),
                     (None, "block"), (None, "block"), *[(None, "allow")] * 4]


@pytest.mark.parametrize("group", [vector_search.GROUP, 90])
def test_nearest_vectors_are_exact(spark, monkeypatch, group):
    monkeypatch.setattr(vector_search, "GROUP", group)
    monkeypatch.setattr(vector_search, "SAMPLE", group)
    random = np.random.default_rng(8)
    vectors = [(i, v.tolist()) for i, v in enumerate(np.round(random.normal(size=(600, 4)), 1))]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("nan")] * 4), (1003, []), (1050, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    found = top_inner_products(table, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * np.array([np.float32(v) for _, v in vectors], np.float64)).astype(int)
    for q in range(0, 600, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [
            (n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert {r.query_id for r in found} == set(range(0, 600, 50))
    assert top_inner_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_repeated_vectors_and_queries(spark):
    rows = [(0, [1.0, 0.0]), (0, [2.0, 0.0]), (7, [1.0, 1.0]), (7, [1.0, 1.0]), (3, [1.0, 5.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = top_inner_products(table, F.col("vec_id") == 0, k=2, scale=1).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 3, 1), (0, 2, 7, 1)]


def test_quality_on_held_out_documents(spark, empty):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(w + "%%%" for w in prose(i, 60).split())) for i in range(900)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(901, None)], "doc_id bigint, quality int")
    found = classify_quality(docs, labels).where(held_out(F.col("doc_id"))).where("doc_id < 900").collect()
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in found]) > 0.95
    assert classify_quality(docs, labels.limit(0)).where("score = 0.5").count() == 902
    assert classify_quality(empty, labels).count() == 0


def test_quality_learns_from_the_order_of_words(spark):
    orders = WORDS[::-1], WORDS
    rows = [(i, " ".join((orders[i % 2] * 9)[i % 11:i % 11 + 4 * len(WORDS)])) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id bigint, quality int")
    found = classify_quality(spark.createDataFrame(rows, DOCS), labels).where(held_out(F.col("doc_id"))).collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in found]) > 0.95


def test_pipeline_stages_keep_columns_and_cope_with_odd_rows(spark, docs, empty, tmp_path):
    clashing = docs.select("*", *(F.lit(i).alias(c) for i, c in enumerate(["score", "secrets", "n_words", "token_ids"])))
    clashing = clashing.union(clashing.where("doc_id in (2, 20)")).union(
        clashing.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("bigint")))
    spark.createDataFrame([(i, 1) for i in range(30)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(9, 30))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
        before, clashing = clashing, stage(spark, clashing, str(tmp_path))
        if name != "tokens":
            assert clashing.columns == before.columns
            assert {r.n_words for r in clashing.select("n_words").collect()} == {2}
    kept = {r.doc_id for r in clashing.collect()}
    assert 2 in kept and 7 not in kept and None in kept and clashing.where("not intact").count() == 0


def test_near_duplicates_go_whatever_their_ids(spark, tmp_path):
    a, b, c, d = (prose(i, 80) for i in range(40, 44))
    rows = [(1, a), (1, b), (1, b), (2, a), (3, c), (None, d), (None, d), (None, c)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (None, c), (None, d)])
