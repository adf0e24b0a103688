"""Operators on texts against brute force, round trips and held-out rows, odd rows included."""

import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import boilerplate, byte_pairs, language, private_data, quality, repeats, similar
from tarmac.llm.columns import scratch_tables

ODD = [None, "", " ", "\n\n", "a", "é\U0001f600 ü", "a\x00b", "x" * 30_000]


def frame(spark, texts, **more):
    """Rows (doc_id, text) with one missing id, one row twice, and columns named like inner ones."""
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    out = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string")
    return out.withColumns({"stretch": F.lit(1), "n": F.lit("n"), "shared_lines": F.lit(None).cast("string"), **more})


def invented(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def test_token_ids_equal_a_public_tokenizer_and_decode(spark):
    ranks = byte_pairs.read_ranks(byte_pairs.ranks_path())
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, "It's  two  spaces \n and\ttabs ", "日本語のテキスト 12345", "<|endoftext|>", "a \x1c b"]
    ids = frame(spark, texts).select("text", byte_pairs.encode(spark, F.col("text"), ranks).alias("ids"))
    for text, packed, decoded in ids.withColumn("back", byte_pairs.decode(spark, F.col("ids"), ranks)).collect():
        assert np.frombuffer(packed, "<u4").tolist() == public.encode_ordinary(text or "")
        assert bytes(decoded) == (text or "").encode()


def repeated(texts, size):
    """Per text, which bytes lie in a string of ``size`` bytes that starts at two places."""
    data = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for i, d in enumerate(data):
        for at in range(len(d) - size + 1):
            places[d[at : at + size]].append((i, at))
    out = [np.zeros(len(d), bool) for d in data]
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            out[i][at : at + size] = True
    return out


@pytest.mark.parametrize("most", [repeats.MAX_STRETCHES, 2])
def test_repeated_spans_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MAX_STRETCHES", most)  # 2: nearly all anchors are counted by window
    rng = random.Random(1)
    shared = [invented(rng, 60) for _ in range(3)]
    texts = [*[t for t in ODD if len(t or "") < 100], "ab" * 90]
    texts += [invented(rng, 20) + s[rng.randrange(30) : rng.randrange(150, 300)] + invented(rng, 30) for s in shared * 8]
    rows = frame(spark, texts)
    found = repeats.repeated_spans(rows, 64).select("text", "repeats", repeats.without_spans("text", "repeats")).collect()
    given = [r.text for r in found]
    for (text, spans, kept), expected in zip(found, repeated(given, 64)):
        covered = np.zeros(len(expected), bool)
        for a, b in np.reshape(spans or [], (-1, 2)).astype(int):
            covered[a:b] = True
        assert (covered == expected).all()
        assert bytes(kept) == np.frombuffer((text or "").encode(), np.uint8)[~expected].tobytes()


def test_stretches_with_a_common_window_have_a_common_half():
    rng = np.random.default_rng(5)
    passage = rng.integers(97, 123, 300).astype(np.uint8).tobytes()
    texts = [rng.integers(97, 123, 90).astype(np.uint8).tobytes() + passage[k : k + 130 + k] + b"." * k for k in range(0, 160, 7)]
    rows = pd.concat(repeats.stretches(texts, 100), ignore_index=True)
    rows["windows"] = [{texts[r.text][r.start + k : r.start + k + 100] for k in range(r.length - 99)} for r in rows.itertuples()]
    pairs = [(a, b) for a in rows.itertuples() for b in rows.itertuples() if a.stretch != b.stretch]
    common = [bool({a.left, a.right} & {b.left, b.right}) for a, b in pairs if a.windows & b.windows]
    assert common and all(common)
    assert not any({a.left, a.right} & {b.left, b.right} for a, b in pairs if a.anchor != b.anchor)


def test_ranges_of_windows_are_few_and_tell_which_can_repeat():
    rng = np.random.default_rng(6)
    passage = rng.integers(97, 123, 160).astype(np.uint8).tobytes()
    texts = [passage[k:] + rng.integers(97, 123, 90).astype(np.uint8).tobytes() for k in range(0, 40, 4) for _ in range(3)]
    rows = pd.concat(repeats.stretches(texts, 100), ignore_index=True).drop_duplicates(["anchor", "stretch"])
    rows = rows[rows.anchor == rows.anchor.mode()[0]]
    rows = rows.assign(bytes=[texts[r.text][r.start : r.start + r.length] for r in rows.itertuples()], ranges=[[0, 64]] * len(rows))
    found = repeats.ranges_of(rows, 100, 8)
    assert len(found) < (rows.length - 99).sum() / 4  # a row for each window would be as many as that sum
    data = dict(zip(rows.stretch, rows.bytes))
    windows = [{data[r.stretch][k : k + 100] for k in range(r.start, r.end - 99)} for r in found.itertuples()]
    outcomes = set()
    for a, of_a in zip(found.itertuples(), windows):
        for b, of_b in zip(found.itertuples(), windows):
            if a.low == b.low and a.stretch != b.stretch:
                outcomes.add((a.core == b.core, a.hull == b.hull))
                assert a.core == b.core or not of_a & of_b
                assert a.hull != b.hull or of_a == of_b
    assert outcomes == {(False, False), (True, False), (True, True)}


def test_maximal_repeats_name_all_occurrences():
    texts = [b"xxabcabcdyy", b"zabcabcdw", b"qabcabct"]
    assert sorted((n, sorted(p)) for n, p in repeats.maximal_repeats(texts, 16)) == []
    long = [b"-" + b"0123456789abcdefghij" + b"+", b"=" + b"0123456789abcdefghij" + b"*", b"!" + b"0123456789abcdefgh" + b"?"]
    found = {n: sorted(p) for n, p in repeats.maximal_repeats(long, 16)}
    assert found == {20: [(0, 1), (1, 1)], 18: [(0, 1), (1, 1), (2, 1)]}


def test_part_counts_never_claim_more_than_the_real_difference():
    rng = np.random.default_rng(3)
    for size, kept in ((5, 4), (300, 280), (300, 0), (60_000, 59_000)):
        a = np.unique(rng.integers(-(2**63), 2**63, size))
        b = np.unique(np.append(rng.permutation(a)[:kept], rng.integers(-(2**63), 2**63, size - kept)))
        bound = similar.spread_difference.func(pd.Series([similar.spread(a)]), pd.Series([similar.spread(b)]))[0]
        assert bound <= len(np.setxor1d(a, b))
        assert kept or bound > 100


def test_words_hash_alike_wherever_they_stand():
    words = ["a", "B", "b", "é", "a\x00b", "ab", "ba", "x" * 65, "y" * 200_000, *(f"w{i}" for i in range(30_000))]
    rng, known = random.Random(5), {}
    for white in (" ", "\n\t ", " \x0b\f\r"):
        rng.shuffle(words)
        for text in (white.join(words), white + white.join(words[:100]) + white):
            found = similar.word_hashes(text).tolist()
            split = text.encode().lower().split()
            assert len(found) == len(split)
            assert all(known.setdefault(word, value) == value for word, value in zip(split, found))
    assert len(set(known.values())) == len(known) == len(words) - 1


def test_texts_that_rows_repeat_are_compared_once(spark):
    text = invented(random.Random(6), 200)
    rows = spark.createDataFrame([(1, text), (2, text + " more")] * 40, "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    with scratch_tables(spark, "pairs") as stored:
        assert similar._verified(pairs, rows, 3, 80, stored).collect() == [(1, 2)]


def test_similarity_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [*ODD[:-1], "A b", "a B", "two\x0bwords"]
    for _ in range(12):
        words = invented(rng, 80).split()
        for edits in (0, 0, 1, 2, 3, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = frame(spark, texts)
    sets = {}
    for i, text in rows.select("doc_id", "text").distinct().collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in sets:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) > 0:
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = similar.similarity_groups(rows, 3, 90).collect()
    assert len(found) == len(texts) + 1
    for i, n, component in found:
        assert (n, component) == (len(sets[i]), group.get(i))


def test_shared_lines_go_everywhere_and_others_stay(spark):
    texts = [f"own {i}\n  All rights reserved. \n\nshared by few {i % 3}" for i in range(30)] + [None, "", "All rights reserved."]
    rows = frame(spark, texts, source=F.when(F.col("doc_id") % 12 != 5, F.concat(F.lit("s"), F.col("doc_id") % 12)))
    found = boilerplate.remove_shared_lines(rows, 12).collect()
    assert found[0].asDict().keys() == {*rows.columns, "n_removed_lines"} and len(found) == len(texts) + 1
    for row in found:
        assert "reserved" not in (row.text or "")
    by_id = {r.doc_id: r for r in found}
    assert by_id[4].text == "own 4\n\nshared by few 1" and by_id[4].n_removed_lines == 1
    assert by_id[30].text is None and by_id[31].text == "" and by_id[32].text == ""


def test_a_document_copied_to_many_sites_keeps_its_lines(spark):
    # Invented documents: one copied as it is, one with a word changed in each copy, and a common footer.
    rng = random.Random(5)
    exact, near = ([invented(rng, 12, 10**6) for _ in range(20)] for _ in range(2))
    rows = []
    for i in range(20):
        changed = [f"{line} new{i}" if k == i else line for k, line in enumerate(near)]
        own = [invented(rng, 12, 10**6) for _ in range(3)]
        rows += [(3 * i + k, f"s{i}", "\n".join([*lines, "All rights reserved."])) for k, lines in enumerate((exact, changed, own))]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r for r in boilerplate.remove_shared_lines(documents, 10).collect()}
    assert len(found) == 60
    for i, _, text in rows:
        assert found[i].text == text.removesuffix("\nAll rights reserved.") and found[i].n_removed_lines == 1
    kept = corpus_pipeline.keep_one_of_each_group(spark, corpus_pipeline.drop_shared_lines(spark, documents, ""), "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, *range(2, 60, 3)]
    assert next(r.text for r in kept if r.doc_id == 0) == "\n".join(exact)


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "one text of its own"), (1, "one text of its own"), (None, "no id at all"), (None, "no id at all"), (None, "nor here"), (2, None), (2, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(list(dict.fromkeys(rows)), "doc_id long, text string").collect()))


def test_a_corpus_without_languages_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "123 !", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_token_table_can_be_sorted_into_the_mixture(spark):
    rows = spark.range(900).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") < 450, "a").otherwise("b").alias("source"))
    mixed = corpus_pipeline.mix_by_source(spark, rows, "")
    tokens = corpus_pipeline.to_token_ids(spark, mixed.repartition(5), "")
    assert {(r.doc_id, r.position) for r in tokens.collect()} == {(r.doc_id, r.position) for r in mixed.collect()}
    sources = [r.source for r in tokens.orderBy("position").collect()]
    assert len(sources) == 900 and all(abs(sources[:n].count("a") - n / 2) <= 16 for n in range(900))


def test_token_table_keeps_the_order_that_it_is_given(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.lit("a").alias("source"), (1000 - F.col("id")).alias("position"))
    assert all(r.position == 1000 - r.doc_id for r in corpus_pipeline.to_token_ids(spark, rows, "").collect())


def test_each_stage_hands_texts_to_workers_in_small_batches(spark):
    rows = spark.createDataFrame([(i, f"text {i}", "s", "en") for i in range(20)], "doc_id long, text string, source string, lang string")
    for name, stage in corpus_pipeline.STAGES:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        stage(spark, rows, "")
        assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000, name


def test_personal_data_equals_plain_patterns(spark):
    # Invented addresses and numbers.
    texts = [
        *ODD, "a@b.c_x@d.ee f@g.hh@i.jj", "1.2.3.4.5.6.7.8 300.1.1.1 0300.1.1.1", "9" * 20_000, "4111 1111 1111 1111, 4111-1111-1111-1112",
        "\U0001f600 call +1 (487) 555-7209 or x@y.zz", "+1 2 +3-4-5-6-7-8-9-1-2-3-4 +", "1.1.1.1 a@b.cc " * 700,
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in match.split(".")), "phone": 9 <= len(digits) <= 15}[kind]

    rows = frame(spark, texts)
    for row in private_data.personal_data(rows, private_data.learn_judge(rows)).collect():
        expected = sorted(
            (m.start(), i, m.end())
            for i, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, row.text or "") if right(kind, m[0])
        )
        assert [tuple(s) for s in row.strict] == expected
        assert {tuple(s) for s in row.spans} >= set(expected)


def test_judge_finds_the_same_format_without_its_mark(spark):
    # Invented telephone numbers.
    texts = [f"call +1 ({200 + i}) 555-{1000 + i} now" for i in range(300)] + [f"part {i}{i + 1000}77 in stock" for i in range(300)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    judge = private_data.learn_judge(rows)
    new = spark.createDataFrame([(1, "call 1 (487) 555-7209 now"), (2, "part 12101277 in stock")], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in private_data.personal_data(new, judge).collect()}
    assert found == {1: [(5, 4, 21)], 2: []}


def test_language_is_right_on_new_texts(spark):
    endings = {"aa": "ation ment ous", "bb": "keit ung lich", "cc": "ción dad mente"}
    rng = random.Random(3)
    write = lambda lang: " ".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") + rng.choice(endings[lang].split()) for _ in range(30))
    rows = [(lang, write(lang)) for lang in endings for _ in range(60)]
    known = spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string")
    tagger = language.learn(known)
    new = [(lang, write(lang)) for lang in endings for _ in range(20)] + [("und", t) for t in (None, "", "123 !", "\n")]
    found = spark.createDataFrame(new, "lang string, text string").select("lang", language.identify(spark, F.col("text"), tagger).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0 <= r.f.score <= 1 for r in found)
    assert language.learn(known.limit(0)) is None


def test_network_gradients_equal_differences():
    tagger = language.ByteTagger(["a", "b"], hidden=3)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    codes, languages = np.array([[1, 2, 3], [3, 2, 2]]), np.array([0, 1])
    _, grads = tagger.loss_and_gradients(codes, languages)
    for name, at in (("fore_state", (1, 2)), ("back_state", (0, 7)), ("fore_in", (2, 4)), ("back_in", (2, 1)), ("out", (3, 1))):
        losses = []
        for step in (1e-3, -2e-3):
            tagger.weights[name][at] += step
            losses.append(tagger.loss_and_gradients(codes, languages)[0])
        tagger.weights[name][at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[name][at]) < 1e-5


def test_quality_is_right_on_new_texts(spark):
    rng = random.Random(4)
    good = lambda: invented(rng, rng.randrange(20, 200), 5000)
    bad = lambda: " ".join(w + "%$#"[rng.randrange(3)] * 3 for w in good().split())
    rows = [(f(), q) for f, q in ((good, 1), (bad, 0)) for _ in range(150)]
    model = quality.learn_quality(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, quality int"))
    new = spark.createDataFrame([(q, f()) for f, q in ((good, 1), (bad, 0)) for _ in range(40)], "doc_id long, text string")
    assert all((r.quality_score >= 0.7) == bool(r.doc_id) for r in quality.quality_scores(new, model).collect())
    odd = quality.quality_scores(frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) + 1 and all(0 <= r.quality_score <= 1 for r in odd)


def test_empty_tables(spark):
    rows = frame(spark, ["a"]).withColumn("source", F.lit("s")).limit(0)
    assert repeats.repeated_spans(rows).isEmpty()
    assert similar.similarity_groups(rows).isEmpty()
    assert boilerplate.remove_shared_lines(rows).isEmpty()
    assert private_data.personal_data(rows, private_data.learn_judge(rows)).isEmpty()
