"""The corpus pipeline on a small table with copies, shared passages and leaks."""

import random

import pytest

pytest.importorskip("tokenizers")

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(12)
    sounds = {"xa": "ka lo mi tu ra ne so", "xb": "schrö pfen gust elch wim ban"}

    def words(lang, n):
        return ["".join(rng.choices(sounds[lang].split(), k=rng.randint(2, 5))) for _ in range(n)]

    plain = [(i, " ".join(words(lang, 120)), lang) for i in range(200) for lang in ["xa" if i % 2 else "xb"]]
    passage, item = " ".join(words("xa", 60)), " ".join(words("xb", 30))
    copy = plain[5][1].split()
    copy[60] = "changed"
    rows = plain + [(300, " ".join(copy), "xa"), (301, plain[7][1], "xa"), (302, "?? 12 ...", "xa"), (303, None, "xa"),
                    (304, " ".join(words("xa", 50)) + " " + passage, "xa"), (305, " ".join(words("xa", 50)) + " " + passage, None),
                    (306, " ".join(words("xb", 90)) + " " + item, "xb")]
    spark.createDataFrame([(i, t, lang, "s", len(t or ""), "more") for i, t, lang in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == corpus_pipeline.COLUMNS
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen.append({r.doc_id: r.text for r in docs.collect()})
    clean = {i for i, *_ in plain}
    assert set(seen[0]) == clean | {300, 301, 304, 305, 306}
    assert set(seen[1]) == clean | {304, 305, 306}
    assert passage in seen[2][304] and passage[1:] not in seen[2][305] and len(seen[2][305]) > 100
    assert set(seen[3]) == clean | {304, 305}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(seen[3])


def test_empty_documents_pass_every_stage(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_only_long_passages_are_cut_in_whole_words(spark):
    phrase = "as everybody in the whole town already knew by that time"
    passage = "the river rose over the old bridge in the night and took the mill, the boats and both of the long wooden piers with it"
    rows = [(1, f"First {phrase} it rained. Xa{passage} yes"), (2, f"Second {phrase} it snowed."), (3, f"Before this Xb{passage} no more"),
            (4, "漢字" + "春夏秋冬東西南北" * 5 + "山"), (5, "仮名" + "春夏秋冬東西南北" * 5 + "川")]
    docs = spark.createDataFrame([(i, t, "x", "s", len(t), "") for i, t in rows], SCHEMA)
    out = {r.doc_id: r.text for r in corpus_pipeline.new_passages(spark, docs, "").collect()}
    assert out == dict(rows) | {3: "Before this Xbthe no more", 5: "仮名川"}


def test_unlabelled_and_mixed_texts_stay(spark):
    rng = random.Random(5)
    sounds = {"xa": "ka lo mi tu", "xb": "schrö pfen gust elch", "xc": "vyz dwo qin jub"}

    def words(lang, n):
        return " ".join("".join(rng.choices(sounds[lang].split(), k=3)) for _ in range(n))

    rows = [(i, words(lang, 40), lang) for i, lang in enumerate(list(sounds) * 40)]
    rows += [(500, " ".join(words(lang, 30) for lang in sounds), None), (501, "12 ... 7", None), (502, None, None)]
    for labelled in (True, False):
        docs = spark.createDataFrame([(i, t, lang if labelled else None, "s", 0, "") for i, t, lang in rows], SCHEMA)
        assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(range(120)) | {500}
