import corpus_pipeline
from ledgerlight.llm.queries import read
from tests.llm.test_classifiers import quality_texts
from tests.llm.texts import prose


def test_stages_on_stored_documents(spark, tmp_path):
    # Invented documents: good and poor ones, near copies and one made-up password.
    quality = quality_texts(5, 200)
    long = prose(77, 2000)
    texts = [t for _, t, _ in quality] + [long, long, long.replace("mill", "mill,", 1), prose(78) + " password=hunter2hunter2", None]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, y) for i, _, y in quality], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = read(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r for r in docs.collect()})
    good = {i for i, _, y in quality if y}
    assert len(good - set(kept[1])) <= 0.05 * len(good) and len(set(kept[1]) - good - set(range(200, 205))) <= 3
    assert {200, 201, 202} & set(kept[2]) == {200} and {200, 201, 202} <= set(kept[1])
    assert kept[3][203].text.endswith(" [secret]") and kept[3][203].n_chars == len(kept[3][203].text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept[3])


def test_stages_on_odd_rows(spark, tmp_path):
    # Invented documents whose other columns are named like the operators' own.
    quality = quality_texts(6, 120)
    spark.createDataFrame([(i, t) for i, t, _ in quality], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, y) for i, _, y in quality], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    schema = "score string, doc_id long, good string, text string, kept string, n_words string, secrets string, digest string, id string"
    long, other, third = next(t for _, t, y in quality if y), prose(91, 2000), prose(92, 2000)
    near = other.replace("mill", "mill,", 1)
    texts = [(None, None), (1, ""), (2, long), (2, long), (None, other), (None, near), (None, third), (7, third), (8, other + " " + third)]
    docs = spark.createDataFrame([("a", i, "b", t, "c", "d", "e", "f", "g") for i, t in texts], schema)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        done = stage(spark, docs, str(tmp_path))
        if name == "packing":
            continue
        assert done.columns == docs.columns
        rows = done.collect()
        assert {(r.score, r.good, r.kept, r.n_words, r.secrets, r.digest, r.id) for r in rows} <= {tuple("abcdefg")}
        if name == "near duplicates":
            left = sorted((str(r.doc_id), (r.text or "") in (other, near)) for r in rows)
            assert left == [("1", False), ("2", False), ("7", False), ("8", False), ("None", True)]
        if name == "secret scan":
            assert len(rows) == len(texts)
