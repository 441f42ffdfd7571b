"""Every query over whole tables against plain Python, and the pipeline stage by stage.

All texts, credentials and personal data here are made up.
"""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from faresight.llm import queries, storage
from tests.llm.conftest import prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = prose(77, 40)
TEXTS = {
    1: prose(1, 300), 2: prose(1, 300), 3: prose(3, 200) + " " + PASSAGE, 4: None, 5: "", 6: " \n\t ",
    7: "one two three " * 30, 8: "# a\n# a\n\n\nb | c\n# a", 9: prose(9, 60) + "\nmail jo@x.org or +1 (555) 010-9999",
    10: "10.0.0.7 4111 1111 1111 1111 9.9.9.999 +12 a@b 4111111111111112", 11: "Password = 'hunter22' api-key: abcdefg",
    12: "AKIA" + "Z9" * 9 + " " + "0af" * 9 + " token:abc secret=abcdef é", 13: prose(13, 900), 14: "日本 é ½ don't",
}
SOURCES = ["web", "books", None, "web"]


def _source(doc_id):
    return SOURCES[doc_id % 4]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", _source(i), len(t or "")) for i, t in TEXTS.items()]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("benchmark", [("q1", PASSAGE), ("q2", prose(78, 30)), ("q3", None)], "item_id string, text string"),
            ("labels", [(i, 1, 0) for i in TEXTS], "doc_id long, quality int, toxic int"),
            ("pages", [(1, "http://A.example.net/en/x?y", None), (2, None, ""), (3, "no-scheme/de/", "<p>x</p>"),
                       (4, "https://www.example.com/de/a#b", ""), (5, "ftp://b.org", "")],
             "page_id long, url string, html string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def _rows(df, columns):
    """Rows by id, after a check of the leading columns' names and types."""
    assert df.dtypes[:len(columns.split(", "))] == [tuple(c.split()) for c in columns.split(", ")]
    found = df.collect()
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r for r in found}


def _quality(text):
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_host_quality(spark, folder):
    rows = _rows(queries.host_quality(spark, folder),
                 "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                 "n_repeat_words bigint, base_failed boolean, kept boolean")
    assert {i: tuple(r[1:7]) for i, r in rows.items()} == {i: _quality(t or "") for i, t in TEXTS.items()}
    assert not any(r["kept"] and r["base_failed"] for r in rows.values())


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(span):
    return re.sub("[^0-9]", "", span)


PERSONAL = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
    ("card", r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m[0])) <= 15),
)
SECRET = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\ *[:=]\ *["']?([A-Za-z0-9+/_.=-]+)""",
     lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
)


@pytest.mark.parametrize("query,patterns", [(queries.personal_data_spans, PERSONAL), (queries.secrets, SECRET)])
def test_spans(spark, folder, query, patterns):
    kinds = [kind for kind, _, _ in patterns]
    rows = _rows(query(spark, folder), "doc_id bigint, " + "".join(f"n_{k} bigint, " for k in kinds)
                 + "base_sha256 string, spans string")
    assert rows.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        base = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, good) in
                      enumerate(patterns) for m in re.finditer(pattern, text or "") if good(m))
        written = [span for _, _, span in base]
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest(), i
        spans = rows[i]["spans"].split(",") if rows[i]["spans"] else []
        assert set(written) <= set(spans)
        assert [rows[i][f"n_{k}"] for k in kinds] == [sum(s.startswith(f"{k}:") for s in spans) for k in kinds]


def test_token_counts_and_files(spark, folder):
    library = Tokenizer.from_str(queries.tokenizer("byte_bpe_50k.json"))
    rows = _rows(queries.document_tokens(spark, folder), "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
    for i, text in TEXTS.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(rows[i][1:4]) == (len((text or "").encode()), n, n > 512)
    library = Tokenizer.from_str(queries.tokenizer("word_bpe_49k.json"))
    rows = _rows(queries.token_files(spark, folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    start = 0
    for i, text in sorted(TEXTS.items()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        crc = zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))
        assert tuple(rows[i][1:4]) == (start, len(ids), crc)
        start += len(ids)


def test_url_verdicts(spark, folder):
    rows = _rows(queries.url_verdicts(spark, folder), "page_id bigint, host string, path string, rule string, verdict string")
    assert {i: tuple(r[1:4]) for i, r in rows.items()} == {
        1: ("a.example.net", "/en/x", "example.net/en/"), 2: ("", "", None), 3: ("", "", None),
        4: ("www.example.com", "/de/a", "example.com/de/"), 5: ("b.org", "", None)}
    assert rows[1]["verdict"] == "allow" and rows[4]["verdict"] == "block"


def test_contamination_and_groups(spark, folder):
    rows = _rows(queries.benchmark_contamination(spark, folder),
                 "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean")
    assert rows.keys() == TEXTS.keys()
    assert {i for i, r in rows.items() if r["contaminated"]} == {3}
    assert rows[3]["n_items"] == 1 and rows[3]["items_sha256"] == hashlib.sha256(b"q1").hexdigest()
    assert rows[1]["items_sha256"] == hashlib.sha256(b"").hexdigest()
    rows = _rows(queries.near_duplicates(spark, folder), "doc_id bigint, fingerprint string, component_id bigint")
    assert rows[2]["component_id"] == 1 and rows[2]["fingerprint"] == rows[1]["fingerprint"]
    assert {rows[i]["component_id"] for i in (4, 5, 6)} == {4} and rows[4]["fingerprint"] == "0" * 16


def test_source_mixture(spark, folder):
    rows = _rows(queries.source_mixture(spark, folder),
                 "doc_id bigint, size bigint, source_size bigint, target double, taken bigint")
    sizes = {i: len(WORDS.findall(t or "")) for i, t in TEXTS.items()}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    for source in set(SOURCES):
        own = [i for i in TEXTS if _source(i) == source]
        total = sum(sizes[i] for i in own)
        assert {rows[i]["source_size"] for i in own} == {total}
        target, = {rows[i]["target"] for i in own}
        assert target <= 3 * total + 1e-6
        assert sum(rows[i]["taken"] for i in own) == pytest.approx(target, rel=0.02, abs=2)
    assert all(r["taken"] <= 3 * r["size"] for r in rows.values())


def test_toxicity_query(spark, folder):
    rows = _rows(queries.toxicity(spark, folder), "doc_id bigint, held_out boolean, score double, predicted int")
    for i, r in rows.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
    assert rows.keys() == TEXTS.keys()


def test_pipeline_stages(spark, folder):
    docs = queries.table(spark, folder, "documents")
    columns, kept = docs.columns, [set(TEXTS)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = storage.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert kept[-1] <= kept[-2], name
    _, quality, single, clean, mixed = kept
    assert {1, 2, 3, 9, 13} <= quality and 7 not in quality  # 7 says one thing over and over
    assert len(single & {1, 2}) == 1 and {3, 9, 13} <= single
    assert clean == single - {3} and mixed
    files = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert files.count() == docs.count()
