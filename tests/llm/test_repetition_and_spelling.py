"""Periodic runs, piece ids and misspellings against brute force and the public tokenizer."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tarmac.llm import periods, pieces, queries, spelling

# Odd texts and random words, made up for the tests.
ODD = [None, "", " ", "\n\n", "a", "a " * 9, "é\U0001f600 ü", "a\x00b", "x" * 30_000, "\xa0 \x85 \x1c", "ab " * 4, "x y"]


def frame(spark, texts):
    """Rows (doc_id, text) with a missing id, a repeated row and columns named like results."""
    rows = [(i or None, text) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string").withColumns({"runs": F.lit(1), "word": F.lit("w")})


def runs_of(words, least=6):
    """All (start, length, period), by trying every period at every place."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            whole = words[start : start + size]
            if size >= max(least, 4 * period) and not any(whole[p:] == whole[:-p] for p in range(1, period)):
                found.append((start, size, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(1, 5)):
            unit = [f"w{rng.randrange(rng.choice([1, 2, 40]))}" for _ in range(rng.choice([1, 2, 6, 7, 8, 9, 15, 16, 17, 33]))]
            words += (unit * 9)[: rng.randrange(1, 150)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words * rng.choice([1, 1, 1, 4])))
    result = frame(spark, texts).select("text", periods.repetitions(spark, F.col("text")).alias("found")).collect()
    assert len(result) == len(texts) + 1
    assert sum(len(row.found.runs) for row in result) > 100
    for text, found in result:
        words = (text or "").encode().split()
        runs = runs_of(words)
        assert [tuple(run) for run in found.runs] == runs
        dropped = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert found.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_runs_of_no_rows(spark):
    assert frame(spark, ["a"]).where("false").select(periods.repetitions(spark, F.col("text")).alias("r")).collect() == []


def test_piece_ids_equal_the_public_library(spark):
    path = pieces.model_path()
    model, public = pieces.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    texts = [*ODD, "▁x▁", "<s> </s><unk><0x0A>", " " * 3_000, "ab" * 3_000, "Hello  wörld\r\n漢字"]
    texts += ["".join(rng.choice(list("aabeethin  \n;){}-=01é漢▁")) for _ in range(rng.randrange(50))) for _ in range(200)]
    texts += ["".join(rng.choices(list(model.pieces), k=8)) for _ in range(200)]
    ids = frame(spark, texts).select("text", pieces.encode(spark, F.col("text"), model).alias("ids"))
    for text, packed, decoded in ids.withColumn("back", pieces.decode(spark, F.col("ids"), model)).collect():
        want = public.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(packed, "<u4").tolist() == want
        assert decoded == public.decode(want)


def test_any_piece_ids_decode_as_in_the_public_library():
    path = pieces.model_path()
    decoder, public = pieces.Decoder(pieces.read_model(path)), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    for _ in range(3_000):
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(3, 259), rng.randrange(3)]) for _ in range(rng.randrange(7))]
        assert decoder.decode(np.array(ids, "<u4").tobytes()) == public.decode(ids)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups_equal_brute_force(spark):
    rng = random.Random(6)
    counts = Counter({"": 3, "a": 40, "aaaaaaa": 200, "aaaaaaaa": 3, "once": 1, "\U0001f600ab": 2})
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(3, 11)))
        counts[word] = rng.choice([2, 30, 300])
        for _ in range(4):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bé", word[at]]) + word[at + rng.randrange(2) :]
            counts[word] = rng.choice([2, 3, 20])
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)], "word string").withColumn("n", F.lit("n"))
    kept = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    best = {w: min(v, key=lambda x: (-kept[x], x.encode())) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if kept[v] >= 10 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    result = [tuple(row) for row in spelling.spelling_groups(words).collect()]
    assert len(result) == len(want) and set(result) == want
    assert any(v in form for v in form.values())
    assert spelling.spelling_groups(words.where("false")).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_groups(words, times=1)


def test_words_are_runs_of_latin_letters(spark):
    texts = frame(spark, [None, "", "Straße-ÉTUDE élan Łukasz abc12def"])
    found = {row.text: row.w for row in texts.select("text", spelling.words_in(F.col("text"), 3).alias("w")).collect()}
    assert found == {None: [], "": [], "Straße-ÉTUDE élan Łukasz abc12def": ["straße", "Étude", "élan", "ukasz", "abc", "def"]}


def test_piece_query_on_whole_tables(spark, data_root):
    """The registered query's digests, on tables with odd rows."""
    path, folder = pieces.model_path(), os.path.join(data_root, "odd")
    public = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    result = queries.piece_ids(spark, folder).collect()
    assert {r.doc_id for r in result} == set(texts)
    for row in result[:300]:
        ids = public.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        assert tuple(row)[1:] == (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(public.decode(ids).encode()))


def test_quality_query_is_right_on_held_out_labels(spark, sf001):
    scores = queries.text_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(scores) > 20
    assert sum(r.predicted == r.quality for r in scores) / len(scores) > 0.95
