"""Each corpus operator on small rows: brute force, round trips, held-out accuracy and odd rows."""

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from follownet.llm import (decontamination, line_dedup, ngram_jaccard, personal_data, quality_rules, secret_scan,
                           source_mix, token_store, topk_search, toxicity)

SCHEMA = "doc_id long, text string, source string, score string, n string"
LONG = "word " * 30_000


def docs(spark, texts, sources=None):
    """Rows with extra columns whose names clash with those of results."""
    rows = [(i, t, (sources or ["a"] * len(texts))[i], "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def test_near_duplicates_match_brute_force(spark):
    texts, draw = [None, "", " ", "one two", "One two", LONG], random.Random(1)
    for seed in range(12):
        base = words(seed, draw.choice([8, 30, 120]))
        for edits in (0, 0, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = f"new{draw.random()}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(words(seed, 30)) for seed in range(20, 24))
    rows = [(None, a), (None, a), (1, b), (1, b), (2, b), (None, b), (3, c), (4, c), (4, d), (None, None), (5, ""), (5, "")]
    table = spark.createDataFrame([(*r, f"s{i}") for i, r in enumerate(rows)], "doc_id long, text string, source string")
    got = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    want = [(None, a, "s0"), (1, b, "s2"), (3, c, "s6"), (4, d, "s8"), (None, None, "s9"), (5, "", "s10"), (5, "", "s11")]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_a_shared_passage_does_not_make_a_crowd(spark, monkeypatch):
    passage, ties = words(40, 12), []
    texts = [" ".join(words(1000 + i, 14) + passage) for i in range(60)]
    near = words(41, 40)
    texts += [" ".join(near), " ".join([*near[:-1], "other"])]
    compared = ngram_jaccard._links_in_crowds

    def watched(candidates, sets):
        ties.append(candidates.count())
        return compared(candidates, sets)

    monkeypatch.setattr(ngram_jaccard, "_links_in_crowds", watched)
    got = {r.doc_id: r.component_id for r in ngram_jaccard.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: min(i, 60) for i in range(62)}
    assert ties == [0]


def test_long_texts_reach_workers_in_small_batches(spark, monkeypatch):
    size, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    before, write = spark.conf.get(size), ngram_jaccard.stored

    def watched(df, job):
        seen[job] = int(spark.conf.get(size))
        return write(df, job)

    monkeypatch.setattr(ngram_jaccard, "stored", watched)
    ngram_jaccard.near_duplicates(docs(spark, [" ".join(words(50, 20))] * 2))
    assert set(seen.values()) == {ngram_jaccard.SIGNED_TOGETHER}
    assert spark.conf.get(size) == before


def test_crowd_of_similar_sets_is_linked_as_pairs_are():
    import pandas as pd
    base = np.arange(100, dtype=np.uint64)
    found = [base, np.append(base[5:], np.uint64(500)), np.append(base[:40], base[:40] + np.uint64(1000))]
    frame = pd.DataFrame({"key": [7, 3, 5], "hashes": [np.sort(f).tobytes() for f in found]})
    assert ngram_jaccard._links_in_block(frame).values.tolist() == [[3, 7]]


def test_benchmark_passages(spark):
    passage = " ".join(words(5, 12))
    bench = spark.createDataFrame([(1, passage), (2, "tiny item"), (3, None), (None, "nameless item here")], "item_id long, text string")
    texts = [f"x y {passage.upper()}! z", "a TINY-item b tiny item", "nameless item here", None, "", LONG, passage[:-3]]
    got = [(r.leak.n_words, r.leak.n_hit, r.leak["items"]) for r in
           decontamination.find_benchmark_passages(docs(spark, texts), bench).orderBy("doc_id").collect()]
    assert got == [(15, 12, ["1"]), (6, 4, ["2"]), (3, 3, []), (0, 0, []), (0, 0, []), (30_000, 0, []), (12, 11, ["1"])]


def test_search_tables_find_every_occurrence():
    draw = random.Random(3)
    text = bytes(draw.choices(b"ab ", k=3000))
    patterns = list({text[i:i + draw.randint(4, 9)] for i in range(0, 2900, 97)})
    want = sorted((i, p) for p in patterns for i in range(len(text)) if text.startswith(p, i))
    assert sorted(decontamination.PatternTable(patterns).occurrences(text)) == want


def test_codes_give_random_access():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 50_256, 2**24, 2**32 - 1], 1000).astype(np.uint32)
    for part in (ids, ids[:1], ids[:0], ids[:64]):
        codes = token_store.DirectCodes(token_store.encode_ids(part))
        assert codes.all_ids().tolist() == part.tolist() == [codes[i] for i in range(len(codes))]


def test_words_are_encoded_once_whatever_marks_follow(monkeypatch):
    found = token_store.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    list(found.ids(["to the harbour and, (at last) home. Then\nThen"]))
    sent, encode = [], found._encode
    monkeypatch.setattr(found, "_encode", lambda texts: sent.extend(texts) or encode(texts))
    list(found.ids(["to harbour, home.\nThen the harbour."]))
    assert not any("harbour" in text or "home" in text for text in sent)


def test_token_ids_equal_those_of_whole_texts():
    found = token_store.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    draw = random.Random(3)
    parts = ["a", "The", "\u00e9", "'", "s", "ll", "\n", " ", "  ", ".", ",", "-", "_", "42", "\u00b2", "\u0301", "\u03b1", "\t",
             "\u00a0", "(", "\u4e2d", "[", "\\", "~", "\x00", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    want = [e.ids for e in found._tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in found.ids(texts)] == want


def test_token_store_keeps_ids_in_order(spark, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    texts = ["Hello  world", None, "", " a\n  b \n c", "tab\t x  ", "end \n ", "it's   10%  off", LONG,
             "a name <|endoftext|> in a text", " ".join(f"w{i}'s\u00a0x{i}" for i in range(5000)), "a \nb  \u3000c"]
    token_store.write_token_store(docs(spark, texts).repartition(3), f"{scratch}/store", path)
    at = 0
    for r in token_store.read_token_store(spark, f"{scratch}/store").orderBy("doc_id").collect():
        want = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert (r.start, token_store.DirectCodes(r.codes).all_ids().tolist()) == (at, want)
        at += len(want)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, 50 + i % 40) for i in range(3000)] + [(None, "a", 5), (7, "b", 0)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mix.mix_sources(sizes)
    per = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most"),
                                      F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert mixed.count() == len(rows)
    assert abs(sum(r.target for r in per) - sum(r["size"] for r in per)) < 1e-3
    assert all(abs(r.taken - r.target) < 0.01 * r.target and r.most <= 3 for r in per)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mix.mix_sources(sizes).collect()))
    assert source_mix.mix_sources(sizes.limit(0)).count() == 0


def test_few_long_documents_do_not_move_a_source_off_its_target(spark):
    rng = random.Random(5)
    sizes = [int(rng.paretovariate(0.8) * 40) % 20_000 for _ in range(60)]
    rows = [(100 * s + i, f"s{s:03}", n) for s in range(150) for i, n in enumerate(sizes)]
    got = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    taken = (got["copies"] * got["size"]).groupby(got["source"]).sum()
    target = got.groupby("source")["target"].first()
    assert ((taken - target).abs() / target).max() <= 0.03
    # Sources of one size with weights 1, 2, 3: each document is expected 0.5, 1 and 1.5 times.
    longest = got[got["size"] == max(sizes)].sort_values("source")["copies"].to_numpy()
    assert [abs(longest[i::3].mean() - want) < 0.2 for i, want in enumerate((0.5, 1, 1.5))] == [True] * 3


def test_shared_lines_stay_in_the_last_document_only(spark):
    line = "A line that many documents share"
    texts = [f"{line}\none", f" {line.upper()} \n\ntwo\n{line}", f"three\n{line}", None, "", "short\nshort", "short"]
    got = line_dedup.drop_shared_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["one", "\ntwo", texts[2], *texts[3:]]
    assert [(r.n_lines, r.n_dropped) for r in got][:4] == [(2, 1), (4, 2), (2, 0), (1, 0)]
    assert {r.score for r in got} == {"kept"}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_VECTORS", 60)
    vectors = np.random.default_rng(2).integers(-9, 9, (200, 6))
    vectors[10:20] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<long>")
    got = {}
    for r in topk_search.top_matches(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    for q in (0, 50, 100, 150):
        assert got[q] == sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]


def test_personal_data_patterns_and_field():
    # Made-up addresses and numbers.
    text = "a.b@x.example.com +1 (555) 010-2000, 10.0.0.300 10.0.0.3, 4111 1111 1111 1111 a@b"
    assert personal_data.describe(personal_data.pattern_spans(text)) == "email:0:17,ip:48:56,card:58:77,phone:18:35"
    draw = random.Random(4)
    training = [f"{'x' * draw.randint(1, 9)} call +1 555 {draw.randint(100, 999)} {draw.randint(1000, 9999)} and {draw.randint(10**9, 10**10)}"
                for _ in range(400)]
    weights = personal_data.train(training)
    unsigned = "call 1 555 234 5678 now"
    assert [s for x in personal_data.stretches(unsigned, []) for s in x.best(weights)] == [(3, 5, 19)]
    assert personal_data.stretches("", []) == [] == personal_data.pattern_spans("")


def test_numbers_are_found_beside_punctuation():
    # Made-up numbers.
    def tokens(text):
        return [text[slice(*x.spans[-1])] if x.size == 1 else text[x.spans[0][0]:x.spans[-1][1]] for x in personal_data.stretches(text, [])]

    number = "555-234-5678"
    for text in (f"{number},", f"Tel:{number}", f'"{number}"', f"({number})", f"a;{number}."):
        assert tokens(text) == [number]
    assert tokens("call 555 234 5678, or (555) 234 5679;") == ["555 234 5678", "(555) 234 5679"]


def test_long_number_list_leaves_room_for_other_examples():
    # Made-up numbers.
    numbers = "\n".join(f"1{i:09}" for i in range(5000))
    calls = [f"call +1 555 {200 + i} {4000 + i} now" for i in range(300)]
    weights = personal_data.train([numbers, *calls], steps=30)
    assert [s for x in personal_data.stretches("call 1 555 234 5678 now", []) for s in x.best(weights)] == [(3, 5, 19)]
    kinds = [kind for kind, *_ in personal_data.draw_examples([numbers, *calls], 1000)]
    assert len(kinds) == 1000 and kinds.count(3) >= 250


def test_number_in_a_long_list_is_found_at_every_place():
    # Made-up numbers; the weights like only what passes a card's check.
    weights = np.zeros((len(personal_data.SPLIT_KINDS), personal_data.segment_features("0", "").size))
    weights[2, [0, 7]] = -5, 9
    for ahead in (0, 61, 62, 63, 64, 200):
        text = "55555555 " * ahead + "4111 1111 1111 1111" + " 55555555" * 100
        assert personal_data.field_spans(text, [], weights) == [(2, 9 * ahead, 9 * ahead + 19)]


def test_respelled_addresses_are_found():
    # Made-up addresses.
    draw = random.Random(8)
    training = [f"{draw.choice(['mail', 'ask', 'reach', 'see'])} {a}{draw.choice(['', '.b', '7'])}@{b}.example.{draw.choice(['com', 'org'])} now"
                for a, b in zip(words(1, 300), words(2, 300), strict=True)]
    weights = personal_data.train(training, steps=40)
    for address in ("name at example dot com", "name @ example.com", "jo dot name [at] mail [dot] example [dot] com", "name(at)example.com"):
        assert personal_data.field_spans(f"please ask {address}, or wait", [], weights) == [(0, 11, 11 + len(address))]
    assert personal_data.field_spans("look at example.com or meet at noon. Then go", [], weights) == []


def test_toxicity_on_held_out_texts():
    # Made-up abuse words among made-up ordinary ones.
    draw, common = random.Random(6), words(9, 400)

    def text(toxic):
        return " ".join(draw.choices(common, k=40) + draw.choices(["zzyxqu", "wuzzok", "qixxyo"], k=3 * toxic))

    model = toxicity.train([(text(i % 2), i % 2) for i in range(600)])
    import pandas as pd
    scores = model.score(pd.Series([text(i % 2) for i in range(100)] + [None, "", LONG]))
    assert ((scores[:100] >= 0.3) == (np.arange(100) % 2 == 1)).mean() > 0.95
    assert (scores[100:] < 0.3).all()
    # Too little to learn from: the share of toxic examples.
    for sample, share in (([], 0), ([("fine", 0)] * 10, 0), ([("zzyxqu", 1), ("fine", 0)] * 5, 0.5)):
        assert toxicity.train(sample).score(pd.Series(["any", None])).tolist() == [share, share]


def test_quality_rules_on_held_out_texts(spark):
    good = [" ".join(words(i, 40)) for i in range(60)]
    bad = [" ".join(w + "###" for w in words(i, 40)) for i in range(60)]
    sample = spark.createDataFrame([(t, 1) for t in good[:40]] + [(t, 0) for t in bad[:40]], "text string, label int")
    statistics = quality_rules.text_statistics(F.col("text"))
    measured = sample.select("label", F.struct(*(c.cast("double").alias(n) for n, c in statistics.items())).alias("s"))
    model = quality_rules.fit_rules(measured, list(statistics))
    got = quality_rules.score_quality(docs(spark, good[40:] + bad[40:] + [None, ""]), model, output="quality").orderBy("doc_id").collect()
    assert all((r.quality >= 0.5) == (r.doc_id < 20) for r in got[:40]) and all(0 <= r.quality <= 1 for r in got)


def test_secret_scan_drops_false_positives(spark):
    # Made-up digests; those named as examples are no secrets.
    digest = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    found = [(i, "a", 1, d, "token =" if i % 2 else "example digest", i % 2) for i, d in enumerate(digest)]
    findings = spark.createDataFrame(found, "doc_id long, path string, at int, candidate string, before string, label int")
    texts = [f"my token = {digest[0]}", f"an example digest {digest[1]}", None, "", LONG]
    got = {r.doc_id: r.secret for r in secret_scan.scan_secrets(docs(spark, texts), findings).collect()}
    assert got == {0: True, 1: False}
    one_kind = secret_scan.scan_secrets(docs(spark, texts), findings.where("label = 0")).collect()
    no_findings = secret_scan.scan_secrets(docs(spark, texts), findings.limit(0)).collect()
    assert [r.secret for r in one_kind] == [False, False] and [r.secret for r in no_findings] == [True, True]


def test_every_key_like_run_of_a_word_is_a_candidate(spark):
    # Made-up keys.
    first, second = "a1" * 12, "b2" * 12
    path = "host/long/path/of/twenty/characters"
    texts = [f'see {{"id":"{first}","key":"{second}"}}', f"{path}?api_key={first} short {second}", None]
    got = sorted((r.doc_id, r["at"], r.run, r.candidate) for r in secret_scan.candidates(docs(spark, texts), "source").collect())
    assert got == [(0, 1, 0, first), (0, 1, 1, second), (1, 0, 0, path), (1, 0, 1, first), (1, 2, 0, second)]


def test_common_words_are_counted_over_all_documents(spark):
    rare = sorted(set(words(30, 140)))
    assert sorted(secret_scan.common_words(docs(spark, [None] * 2500 + rare))) == rare


def test_word_caches_of_one_job_are_emptied_when_the_next_begins():
    model = toxicity.ToxicityModel(b"one dictionary " * 20, b"another dictionary " * 20, (0.0,) * 6)
    texts = pd.Series(["some words of a text", "and of another text"])
    known = toxicity.meter(model.toxic, model.ordinary).known
    model.score(texts)
    assert known
    found = list(ngram_jaccard._hash_texts(iter([texts])))
    assert len(found[0]) == 2
    assert not known and not ngram_jaccard.WORDS


def test_secret_scan_runs_in_a_session_that_has_observed_a_query(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    # Made-up digests; those named as examples are no secrets.
    digest = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(60)]
    found = [(i, "a", 1, d, "token =" if i % 2 else "example digest", i % 2) for i, d in enumerate(digest)]
    findings = spark.createDataFrame(found, "doc_id long, path string, at int, candidate string, before string, label int")
    got = secret_scan.scan_secrets(docs(spark, [f"my token = {digest[0]}"]), findings).collect()
    assert [r.secret for r in got] == [True]
