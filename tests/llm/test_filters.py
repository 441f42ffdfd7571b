"""Quality rules, near duplicates, benchmark passages and URL rules against plain Python."""

import itertools
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from faresight.llm import benchmark_overlap, golay, host_rules, simhash, url_cascade
from tests.llm.conftest import prose


def test_measures_of_a_small_text():
    text = "a b c\na b c\n\nx # y"
    n, chars, symbols, dups, repeated, _ = host_rules.measure(text)
    assert (n, chars, symbols, dups, repeated) == (9, 9, 1, 1, 6)
    assert host_rules.measure(None)[:5] == host_rules.measure("")[:5] == (0, 0, 0, 0, 0)


def test_hosts_full_of_junk_are_judged_strictly(spark):
    rows = ([(i, prose(i, 100), "good") for i in range(40)]
            + [(100 + i, prose(i, 100).replace(" ", "## "), "bad") for i in range(99)]
            + [(200, prose(99, 100), "bad")])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in host_rules.passing_documents(docs).collect()}
    assert kept == {*range(40), 200}  # the one plain text of the blocked host stays


def test_quality_keeps_columns_and_odd_rows_do_no_harm(odd_docs, no_docs):
    kept = host_rules.passing_documents(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 7, 7, 7, 8]
    assert host_rules.passing_documents(no_docs).count() == 0


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(5)
    own = rng.integers(0, 2**63, 1, dtype=np.uint64)
    keys = golay.fingerprint_keys(own)[1]
    flips = np.array([sum(1 << b for b in bits) for n in range(1, 5)
                      for bits in itertools.combinations(range(0, 64, 2 if n == 4 else 1), n)], dtype=np.uint64)
    for some in np.array_split(flips, 20):
        rows, other = golay.fingerprint_keys(own ^ some)
        assert len(np.unique(rows[np.isin(other, keys)])) == len(some)


def test_fingerprint_by_its_definition():
    text = "One two THREE four five\tsix two three four five"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


def _components(prints):
    """Smallest key reachable over links of at most four bits, by comparing all pairs."""
    group = list(range(len(prints)))
    for (i, (_, a)), (j, (_, b)) in itertools.combinations(enumerate(prints), 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    return [min((k for g2, (k, _) in zip(group, prints) if g2 == g and k is not None), default=None)
            for g in group]


def test_groups_equal_those_of_all_pairs(spark, odd_rows, odd_docs, no_docs):
    copies = [(100 + i, prose(1, 300).replace("garden", f"park{i}", 1), "a", "") for i in range(40)]
    docs = odd_docs.unionByName(spark.createDataFrame(copies, odd_docs.schema))
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(odd_rows) + 40
    assert [r["component_id"] for r in rows] == _components([(r["doc_id"], r["print"]) for r in rows])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["group_print"] for r in rows})
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_spanning_links_connect_a_large_bucket():
    rng = np.random.default_rng(2)
    chain = np.cumsum(np.ones(300, dtype=np.int64))  # counting up changes few bits at a time
    far = rng.integers(-2**62, 2**62, 5)
    links = dict(simhash.spanning_links(np.concatenate([far, chain]), 4))
    assert sorted(len(v) for v in links.values()) == [299]


def test_benchmark_hits_equal_a_search_for_every_window(spark, odd_rows, odd_docs, no_docs):
    long_item, short_item = prose(1, 300).split()[40:70], "One, WORD!"
    items = spark.createDataFrame([(10, " ".join(long_item)), (2, short_item), (3, None), (4, "..."),
                                   (5, " ".join(long_item[5:25])), (6, prose(77, 30))], "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict = {}
    for item in items.collect():
        words = pattern.findall((item["text"] or "").lower())
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(str(item["item_id"]))
    want = []
    for _, text, _ in odd_rows:
        words, hit, found = pattern.findall((text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= ids
        want.append((len(words), len(hit), sorted(found)))
    got = [(r["n_words"], r["n_hit"], r["items"]) for r in benchmark_overlap.benchmark_hits(odd_docs, items).collect()]
    assert sorted(got) == sorted(want)
    clean = benchmark_overlap.clean_documents(odd_docs, items)
    assert clean.columns == odd_docs.columns
    assert clean.count() == sum(not h or 20 * h < n for n, h, _ in want)
    assert benchmark_overlap.benchmark_hits(no_docs, items).count() == 0
    assert benchmark_overlap.clean_documents(odd_docs, items.limit(0)).count() == len(odd_rows)


def test_cascade_is_exact_for_the_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.filter("xxhash64(key) % 3 = 0")
    levels = url_cascade.cascade(listed, universe)
    found = universe.filter(url_cascade.is_listed(levels, F.col("key")))
    assert len(levels) > 1
    assert found.count() == listed.count() == found.join(listed, "key").count()


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame([("net/", "block"), ("a.net/en/", "allow")], "rule string, verdict string")
    cases = {"https://A.net/en/x?y": ("a.net", "/en/x", "a.net/en/", "allow"),
             "http://b.a.net/en": ("b.a.net", "/en", "net/", "block"),
             "http://xnet/en/": ("xnet", "/en/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"),
             "a.net/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
             "x\n://net/a\nb#c": ("net", "/a\nb", "net/", "block")}
    pages = spark.createDataFrame([(u, "x") for u in cases], "url string, verdict string")
    got = url_cascade.judge_urls(pages, rules).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == cases
    assert url_cascade.judge_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(cases)
    assert url_cascade.judge_urls(pages.limit(0), rules).count() == 0


def test_long_url_lists_are_split(spark, monkeypatch):
    monkeypatch.setattr(url_cascade, "MOST_KEYS", 40)  # so that 300 rules take several filters
    rules = [(f"h{i}.example/{'en/' if i % 2 else ''}", "block" if i % 3 else "allow") for i in range(300)]
    urls = [f"http://www.h{i}.example/{'en' if i % 4 else 'de'}/{i}" for i in range(500)]
    got = url_cascade.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"),
                                 spark.createDataFrame(rules, "rule string, verdict string")).collect()
    verdicts = dict(rules)
    for r in got:
        host, path = r["url"].split("www.")[1].split("/", 1)
        fits = [k for k in (f"{host}/en/", f"{host}/") if k in verdicts and f"{host}/{path}".startswith(k)]
        assert (r["rule"], r["verdict"]) == ((fits[0], verdicts[fits[0]]) if fits else (None, "allow"))
    assert len(got) == len(urls)
