"""Spans, tokens, mixing and toxicity.  All credentials and personal data here are made up."""

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faresight.llm import credentials, personal_data, sequence_files, source_mix, token_transducer, toxicity
from faresight.llm.queries import tokenizer
from tests.llm.conftest import prose


def _texts(pieces, n=3000):
    rng = random.Random(4)
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_personal_data_patterns():
    text = "é me@x.org, @a.b me@x 10.0.0.256 10.0.0.1.7, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999."
    found = [(k, text[a:b]) for k, a, b in personal_data.certain_spans(text)]
    assert found == [("email", "me@x.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]


def test_personal_data_learns_from_votes(spark, odd_docs, no_docs):
    sure = [(i, f"mail: user{i}@example.org or call: +1 555 010 {1000 + i}") for i in range(60)]
    loose = [(900, "mail: someone (at) example (dot) org"),
             (901, "call: +1 (555) 010-9999 10.20.30.40")]  # the address's digits run on from the phone's
    docs = spark.createDataFrame(sure + loose, "doc_id long, text string")
    spans = {r["key"]: r["spans"] for r in personal_data.personal_spans(docs).collect()}
    assert all(len(spans[i]) == 2 for i in range(60))
    assert all(not s["base"] for s in spans[900])
    assert [(s["kind"], s["start"], s["end"]) for s in spans[901] if not s["base"]] == [("phone", 6, 23)]
    assert personal_data.personal_spans(odd_docs).count() == odd_docs.count()
    assert personal_data.personal_spans(no_docs).count() == 0


def test_secret_patterns():
    key = "AKIA" + "A1B2" * 4
    text = f"""Password = "hunter22" token: abc {key} {'0af' * 8} API_KEY='xyz123'"""
    found = [(k, text[a:b]) for k, a, b, _ in credentials.certain_spans(text)]
    assert found == [("assign", 'Password = "hunter22'), ("assign", "API_KEY='xyz123"), ("access", key),
                     ("hex", "0af" * 8)]


def test_automaton_tells_formats_apart():
    rng = random.Random(1)
    keys = ["ZZZZ" + "".join(rng.choice("0A") for _ in range(16)) for _ in range(300)]
    automaton = credentials.FormatAutomaton([(k, 1) for k in keys[:200]])
    likely = [automaton.log_likelihood(k) for k in keys[200:]]
    assert min(likely) > automaton.log_likelihood("zzzz0zz0zzzzzzzz0zzz")


def test_all_of_a_format_is_learned():
    rng = random.Random(2)
    start = ["".join(rng.choice("0123456789") for _ in range(30)) for _ in range(200)]
    automaton = credentials.FormatAutomaton([(credentials.as_format(k + "ABCDEFGH"), 1) for k in start])
    whole, longer, other = (automaton.log_likelihood(credentials.as_format("7" * 30 + end))
                            for end in ("ABCDEFGH", "7" * 8, "abcdefgh"))
    assert whole > longer and whole > other + 0.5


def test_without_certain_secrets_nothing_is_added(spark):
    docs = spark.createDataFrame([(1, "see /static/chunk-20240101-main for more"), (2, None)], "doc_id int, text string")
    assert [r["spans"] for r in credentials.secret_spans(docs).collect()] == [[], []]


def test_secrets_of_odd_documents(odd_docs, no_docs):
    found = credentials.secret_spans(odd_docs).collect()
    assert len(found) == odd_docs.count() and not any(r["spans"] for r in found)
    assert credentials.secret_spans(no_docs).count() == 0


def test_token_counts_equal_the_library():
    definition = tokenizer("byte_bpe_50k.json")
    texts = _texts(["a", "'s", "'re", "'", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "12", "é", "½", "!.",
                    "<|endoftext|>", "<|", "日本", "\u0301", "ll"]) + ["'s" * 700 + " " * 900, prose(1, 9000)]
    want = [len(e.ids) for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert token_transducer.TokenCounter(definition).counts(texts) == want


def _merged(text, merges):
    """Tokens of a text by the definition: the merge of lowest rank first, from the left."""
    parts = list(text)
    while pairs := [p for p in zip(parts, parts[1:]) if p in merges]:
        a, b = min(pairs, key=merges.get)
        at, joined = 0, []
        while at < len(parts):
            both = tuple(parts[at:at + 2]) == (a, b)
            joined.append(a + b if both else parts[at])
            at += 1 + both
        parts = joined
    return len(parts)


def test_transducer_equals_merging_step_by_step():
    rng = random.Random(8)
    for _ in range(30):
        known, merges = ["a", "b", "c"], {}
        while len(merges) < 14:
            pair = rng.choice(known), rng.choice(known)
            if "".join(pair) not in known:
                merges[pair] = len(merges)
                known.append("".join(pair))
        transducer = token_transducer.PieceTransducer([list(m) for m in merges])
        for _ in range(150):
            text = "".join(rng.choice("aabc") for _ in range(rng.randint(1, 16)))
            assert transducer.count(text) == _merged(text, merges), (text, merges)


def test_state_maps_compose_like_single_steps():
    rng = np.random.default_rng(3)
    maps = rng.integers(0, 8, (8, 37)).astype(np.uint8)
    state = np.arange(8)
    for i, through in enumerate(token_transducer.compose(maps).T):
        state = maps[state, i]
        assert (through == state).all()


def test_word_ids_equal_the_library():
    definition = tokenizer("word_bpe_49k.json")
    texts = _texts(["The", "river,", "a.", "É", "İ", "ß", " ", "\n", "\u00a0", "7", "..", "'s", "<|endoftext|>", "日"])
    want = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in sequence_files.WordEncoder(definition).encode(texts)] == want


def test_sequence_files_return_what_was_written(spark, odd_rows, odd_docs, no_docs):
    definition = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    index = sequence_files.write_sequences(odd_docs, definition)
    got = sequence_files.read_checksums(index).orderBy("start").collect()
    ordered = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for row, (key, text, _) in zip(got, ordered, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        crc = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert (row["key"], row["start"], row["n_tokens"], row["ids_crc32"]) == (key, start, len(ids), crc)
        start += len(ids)
    file = pa.ipc.open_file(pa.memory_map(got[0]["file"].removeprefix("file:")))
    assert {c.type.list_size for c in file.get_batch(0).columns} == {sequence_files.SEQUENCE_IDS}
    assert sequence_files.write_sequences(no_docs, definition).count() == 0


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 50 + i % 90), f"s{min(i % 17, 6)}") for i in range(700)] + [(900, "tiny text", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    settings = source_mix.MixSettings(block_words=64)
    by_document, by_slot = source_mix.mix(docs, settings=settings)
    mixed = by_document.toPandas()
    assert len(mixed) == len(rows) and (mixed["taken"] <= 3 * mixed["size"]).all()
    by_source = mixed.groupby("source_size").agg({"target": "first", "taken": "sum"})
    assert (by_source["target"] - by_source["taken"]).abs().max() <= 0.5
    assert abs(by_source["target"].sum() - mixed["size"].sum()) < 1e-6
    assert mixed.loc[mixed["key"] == 900, "target"].item() == 6  # three times its source's two words
    assert by_slot.groupBy("slot").agg(F.sum("words").alias("n")).filter("n > 64").count() == 0
    assert mixed.sort_values("key").equals(source_mix.mix(docs.repartition(5), settings=settings)[0]
                                           .toPandas().sort_values("key").set_index(mixed.sort_values("key").index))
    assert source_mix.mix(odd_docs)[0].count() == odd_docs.count()
    assert source_mix.mixed_documents(odd_docs).columns == odd_docs.columns
    assert source_mix.mix(no_docs)[0].count() == 0


def test_mix_without_words_takes_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, " ", None)], "doc_id long, text string, source string")
    by_document, by_slot = source_mix.mix(docs)
    assert [(r["size"], r["target"], r["taken"]) for r in by_document.collect()] == [(0, 0, 0)] * 3
    assert by_slot.count() == source_mix.mixed_documents(docs).count() == 0


def test_term_automaton_allows_one_edit():
    automaton = toxicity.TermAutomaton(["scoundrel$", "rotte", "vile$"])
    cases = {"scoundrel": 2, "scoundrels": 1, "scondrel": 1, "scoumdrel": 1, "scomdrel": 0, "rotten": 2,
             "rottteness": 1, "vile": 2, "vole": 0, "garden": 0, "": 0}
    assert {w: automaton.match(w) for w in cases} == cases


def test_copies_of_a_long_text_leave_room_for_terms(spark):
    rng = random.Random(8)
    long_text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(1200))
    rows = [(long_text, 1)] * 60  # invented texts; the marked word only stands for abuse here
    rows += [(f"{prose(i, 20)} scoundrel {prose(i + 500, 20)}", 1) for i in range(40)]
    rows += [(prose(i, 40), 0) for i in range(1000, 1200)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert terms == ["scoundrel$"]


def test_every_good_term_counts(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(6000)]  # stand for abuse
    rows = [(" ".join(rng.sample(words[t % 10::10], 600)), 1) for t in range(100)]
    rows += [(prose(i, 40), 0) for i in range(400)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(terms) == len({w[:4] for w in words}) > 5900


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    rows = []
    for i in range(400):  # invented texts; the marked words only stand for abuse here
        words = prose(i, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randint(0, 60), rng.choice(["scoundrel", "rottenface", "vilething"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.filter("doc_id % 5 != 0").select("doc_id", "toxic")
    score = toxicity.toxicity_scores(toxicity.labelled_texts(docs, labels), F.col("text"))
    held_out = docs.filter("doc_id % 5 = 0").select("toxic", score.alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["toxic"]) for r in held_out]) > 0.95
    assert odd_docs.select(score.alias("s")).filter("s >= 0 and s < 0.5").count() == odd_docs.count()
    none = toxicity.toxicity_scores(toxicity.labelled_texts(no_docs, labels), F.col("text"))
    assert odd_docs.select(none.alias("s")).filter("s = 0").count() == odd_docs.count()
