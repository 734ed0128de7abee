"""Each stage of the corpus pipeline, and all of them, over a small made-up table with odd rows."""

import random

import pytest

import corpus_pipeline

SOUNDS = {"aa": ["tho", "ren", "wha", "ing", "est", "ly"], "bb": ["que", "cio", "dad", "ños", "ito", "gar"]}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """400 clean texts in two invented languages, 60 of symbols, 5 copies of the first, and odd ones."""
    r, folder = random.Random(11), str(tmp_path_factory.mktemp("tables"))
    prose = lambda lang: " ".join("".join(r.choices(SOUNDS[lang], k=r.randint(1, 3))) for _ in range(60))
    rows = [(i, prose(lang), lang) for i, lang in enumerate(["aa", "bb"] * 200)]
    rows += [(i, " ".join(w + "##|" for w in prose("aa").split()), "aa") for i in range(400, 460)]
    rows += [(i, rows[0][1] + "  ", "aa") for i in range(500, 505)] + [(600, None, None), (601, "", "aa"), (602, "12 34 " * 30, None)]
    docs = spark.createDataFrame([(*x, len(x[1] or ""), 7, "kept") for x in rows], "doc_id long, text string, lang string, n_words int, fp int, kept_text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 400)) for i in range(460)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return {x.doc_id for x in df.select("doc_id").collect()}


def test_stages_drop_what_they_should_and_nothing_else(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = set(range(400))
    good = corpus_pipeline.keep_good_quality(spark, docs, tables)
    assert good.columns == docs.columns and clean <= ids(good) and not ids(good) & {*range(400, 460), 600, 601}
    known = corpus_pipeline.keep_clear_language(spark, docs, tables)
    assert known.columns == docs.columns and len(clean & ids(known)) >= 396 and not ids(known) & {600, 601, 602}
    one = corpus_pipeline.keep_one_of_near_copies(spark, docs, tables)
    assert one.columns == docs.columns and clean <= ids(one) and not ids(one) & {*range(501, 505), 500, 601}
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert ids(packed) == ids(docs) and max(x.offset + x.length for x in packed.collect()) <= 4096
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_the_whole_pipeline_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert len(ids(packed) & set(range(400))) >= 396 and ids(packed) <= set(range(400))
