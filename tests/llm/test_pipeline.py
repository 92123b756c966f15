"""The corpus pipeline on rows made up here."""

import random
import tempfile

import corpus_pipeline
import pytest

LETTERS = "etaoinshrdlu"


def sentence(draw, count):
    return " ".join("".join(draw.choices(LETTERS, k=draw.randrange(2, 9))) for _ in range(count))


def landing(spark, docs, labels, items):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows, schema in [
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string"),
            ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", items, "item_id long, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(4)
    texts = [sentence(draw, 80) for _ in range(240)]
    passage = sentence(draw, 15)
    texts[1] = " ".join([texts[1], passage, texts[2]])
    texts[3] = texts[4] + " one more"
    for i in range(200, 220):
        texts[i] = texts[i].replace(" ", " vilewretch ", 30)
    for i in range(220, 240):
        texts[i] = texts[i].replace(" ", "$$$ ")
    docs = [(i, t, "en", "web", len(t), f"s{i}", f"w{i}") for i, t in enumerate(texts)]
    labels = [(i, int(i < 220), int(200 <= i < 220)) for i in range(0, 240)]
    return docs, labels, passage, landing(spark, docs, labels, [(1, passage)])


def test_stages_keep_clean_documents_and_their_columns(spark, corpus):
    docs, _, passage, folder = corpus
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == set(range(200)) - {4}
    for doc_id, row in rows.items():
        assert (row.score, row.n_words) == (f"s{doc_id}", f"w{doc_id}")
        assert row.text == docs[doc_id][1] or doc_id == 1 and passage not in row.text
        assert row.n_tokens == len(row.ids)


def test_a_restart_repeats_unfinished_stages_only(spark, corpus, monkeypatch):
    folder, calls = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []

    def stage(name, fails=False):
        def apply(spark, docs, sf_dir):
            calls.append(name)
            if fails:
                raise OSError("lost")
            return docs.where(f"doc_id != {len(name)}")
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("bb", fails=True)])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, corpus[3], folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("bb")])
    assert corpus_pipeline.run(spark, corpus[3], folder).count() == 238
    assert calls == ["a", "bb", "bb"]


def test_empty_tables(spark, corpus):
    assert corpus_pipeline.run(spark, landing(spark, [], [], [])).collect() == []
    rows = corpus_pipeline.run(spark, landing(spark, corpus[0][:5], [], [])).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3}  # without labels nothing is known to be bad
